"""Plan shape of the feature jobs: one scan per raw table, no Python in the plan."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from wayfare.operators.crawlers import action_peaks
from wayfare.operators.validate import clean_rows, violation_counts
from wayfare.plans import feature_jobs
from wayfare.plans.warehouse import warehouse_for
from wayfare.sources.raw import read_raw
from wayfare.sources.schemas import ACTIONS


def _final_plan(df) -> str:
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_flagship_scans_each_table_once(spark, sf_mid):
    plan = _final_plan(feature_jobs.user_features_frame(spark, sf_mid))
    scanned = re.findall(r"FileScan parquet \[[^\]]*\][^\n]*?/([a-z_]+)\.parquet", plan)
    assert sorted(scanned) == sorted(
        ["user_profiles", "user_actions", "order_history", "user_comments", "future_orders"]
    ), scanned
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_wide_table_scans_actions_once(spark, sf_mid):
    plan = _final_plan(feature_jobs.user_features_wide(spark, sf_mid))
    assert len(re.findall(r"/user_actions\.parquet", plan)) == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_action_statistics_shuffle_twice(spark, sf_mid):
    plan = _final_plan(feature_jobs.action_stats_by_user(spark, sf_mid))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 2


def test_actions_are_shuffled_before_they_are_combined(spark, sf_small):
    raw = read_raw(spark, sf_small, ACTIONS)
    for df, shuffles in ((clean_rows(raw, ACTIONS), 1), (violation_counts(raw, ACTIONS), 1), (action_peaks(raw), 3)):
        plan = _final_plan(df)
        assert len(re.findall(r"Exchange hashpartitioning", plan)) == shuffles
        assert "Aggregate" not in plan.rsplit("Exchange hashpartitioning", 1)[1]


def test_scoring_split_uses_the_stored_dictionary(spark, sf_small):
    codes = feature_jobs.province_codes(spark, sf_small)
    moved = codes.withColumn("code", (F.col("code") + 1000).cast("int"))
    warehouse_for(spark, sf_small).replace(moved, "train", "province_codes")
    try:
        known = feature_jobs.encode_profiles(spark, sf_small, "test").where("province >= 0")
        assert known.count() == known.where("province >= 1000").count() > 0
        known = feature_jobs.user_features_frame(spark, sf_small, "test").where("province >= 0")
        assert known.count() == known.where("province >= 1000").count() > 0
    finally:
        feature_jobs.province_codes(spark, sf_small)


def test_materialize_query(spark, sf_small, scratch_dir):
    from wayfare.plans.load import cleaned
    from wayfare.plans.warehouse import Warehouse

    cleaned(spark, sf_small, ACTIONS).createOrReplaceTempView("clean_actions_view")
    wh = Warehouse(spark, scratch_dir + "/tables")
    sql = "SELECT userid, max(actionTime) AS lstacttime FROM clean_actions_view GROUP BY userid"
    stored = wh.materialize(sql, "train", "last_action")
    assert stored.count() == spark.sql(sql).count()
