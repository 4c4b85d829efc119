"""App sessions against a plain walk over each user's actions, and against SQL."""

import random

from pyspark.sql import functions as F

from tests.compare import assert_same
from wayfare.operators.sessions import runs_by_slice, user_sessions
from wayfare.plans import feature_jobs


def test_sessions_equal_a_plain_walk(spark):
    draw = random.Random(1)
    rows = {(draw.randrange(5), draw.randrange(0, 20_000, 100)): draw.choice([None, *range(1, 10)]) for _ in range(300)}
    expected, last = [], None
    for (user, time), kind in sorted(rows.items()):
        if last is None or last[0] != user or time - last[2] > 300:
            last = [user, time, time, 0, 0, None]
            expected.append(last)
        last[2], last[3], last[4] = time, last[3] + 1, last[4] + (kind is not None and 5 <= kind <= 9)
        last[5] = kind if last[5] is None else max(last[5], kind or 0)
    frame = spark.createDataFrame([(u, k, t) for (u, t), k in rows.items()], "userid long, actionType int, actionTime long")
    for slice_seconds in (86_400, 1000, 100):
        found = user_sessions(frame.repartition(4), 300, slice_seconds).collect()
        assert sorted(map(tuple, found), key=lambda r: r[:2]) == list(map(tuple, expected))


def test_one_busy_account_is_spread_over_tasks(spark):
    """Forty days without a pause are one session, whose actions are read in several tasks."""
    actions = spark.range(0, 40 * 86_400, 60).selectExpr("7L AS userid", "1 AS actionType", "id AS actionTime")
    assert [tuple(r) for r in user_sessions(actions).collect()] == [(7, 0, 40 * 86_400 - 60, 57_600, 0, 1)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        runs = runs_by_slice(actions, 1800, 86_400).groupBy(F.spark_partition_id()).agg(F.sum("actions").alias("n"))
        tasks = [row.n for row in runs.collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(tasks) > 4 and max(tasks) < 57_600 / 2


def test_sessions_match_sql(spark, sf_small):
    assert_same(feature_jobs.user_sessions(spark, sf_small), sf_small, feature_jobs.USER_SESSIONS_SQL)
