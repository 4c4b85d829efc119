"""A hand-made set of raw tables covering the edge cases of the feature job.

All rows are made up for the tests.  Users: 1 is ordinary and hits the band
edges; 2 has a padded province, an ``00后`` age and a rating-only review;
3 has missing profile text, orders and no actions; 4 has an out-of-range
action type and a review of an unknown order; 5 has no activity and no
label; 99 acts without a profile.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from wayfare.sources.schemas import TABLES

PROFILES = [
    (1, "男", "上海", "80后"),
    (2, "女", " 北京 ", "00后"),
    (3, None, None, None),
    (4, "女", "上海", "60后"),
    (5, "NA", "广东", "90后"),
]

ACTIONS = [
    (1, 1, 1500000000),
    (1, 1, 1500000120),
    (1, 2, 1500000180),
    (1, 4, 1500000240),
    (1, 5, 1500000300),
    (1, 9, 1500000600),
    (2, 1, 1500000000),
    (2, 3, 1500000060),
    (4, 10, 1500000000),
    (99, 6, 1500000000),
]

ORDERS = [
    (1, 101, 1490000000, 1, "东京", "日本", "亚洲"),
    (1, 102, 1490000100, 0, "巴黎", "法国", "欧洲"),
    (1, 103, 1490000200, 0, "巴黎", "法国", "欧洲"),
    (2, 104, 1490000300, 0, "东京", "日本", "亚洲"),
    (3, 105, 1490000400, 0, "悉尼", "澳大利亚", "大洋洲"),
]

COMMENTS = [
    (1, 101, 5.0, "准时", "['很','好']"),
    (1, 102, 4.0, None, "['主动', '中']"),
    (2, 104, 3.0, None, None),
    (4, 999, 1.0, "a\\b", None),
]

LABELS = [(1, 1), (2, 0), (3, 1), (4, 0)]

EXPECTED_FEATURES = [
    # response, userid, province, age, bought1, bought0, ordnum, avgrt, cmtnum, maxact,
    # numactall, numact24, numact59, act59, ordrate24, ordrate59, ordrateall
    (1, 1, 0, 80, True, True, 3, 4.5, 2, 9, 6, 2, 2, True, 1.5, 1.5, 0.5),
    (0, 2, 1, 0, False, True, 1, 3.0, 1, 3, 2, 1, 0, False, 1.0, None, 0.5),
    (1, 3, -1, -1, False, False, 1, 0.0, 0, 0, 0, 0, 0, False, None, None, None),
    (0, 4, 0, 60, False, False, 0, 0.0, 0, 10, 1, 0, 0, True, None, None, 0.0),
    (0, 5, 2, 90, False, False, 0, 0.0, 0, 0, 0, 0, 0, False, None, None, None),
]

EXPECTED_RECENCY = [
    # userid, actionType, numact, avgtact, stdtact, mintact, maxtact (minutes)
    (1, 1, 2, 9.0, 1.0, 8.0, 10.0),
    (1, 2, 1, 7.0, 0.0, 7.0, 7.0),
    (1, 4, 1, 6.0, 0.0, 6.0, 6.0),
    (1, 5, 1, 5.0, 0.0, 5.0, 5.0),
    (1, 9, 1, 0.0, 0.0, 0.0, 0.0),
    (2, 1, 1, 1.0, 0.0, 1.0, 1.0),
    (2, 3, 1, 0.0, 0.0, 0.0, 0.0),
    (4, 10, 1, 0.0, 0.0, 0.0, 0.0),
    (99, 6, 1, 0.0, 0.0, 0.0, 0.0),
]


def write_fixture(spark: SparkSession, folder: str) -> str:
    """Write the fixture as raw Parquet tables of both splits under ``folder``."""
    data = {
        "user_profiles": PROFILES,
        "user_actions": ACTIONS,
        "order_history": ORDERS,
        "user_comments": COMMENTS,
        "future_orders": LABELS,
    }
    for name, rows in data.items():
        spec = TABLES[name]
        df = spark.createDataFrame(rows, spec.schema)
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
        if spec.has_test_split:
            df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}_test.parquet")
    return folder
