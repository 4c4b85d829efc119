"""Write modes of the table store and the jobs built on them."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from wayfare.plans import table_jobs
from wayfare.plans.load import cleaned
from wayfare.plans.warehouse import Warehouse
from wayfare.sources.schemas import ACTIONS, PROFILES


@pytest.fixture()
def wh(spark, scratch_dir):
    return Warehouse(spark, scratch_dir + "/tables")


def _rows(spark, n0, n):
    return spark.createDataFrame([(i, f"v{i}") for i in range(n0, n0 + n)], "id bigint, v string")


def test_modes_skip_replace_append(spark, wh):
    wh.replace(_rows(spark, 0, 3), "ns", "t")
    table, outcome = wh.write(_rows(spark, 10, 2), "ns", "t", "ignore")
    assert (table.count(), outcome) == (3, "skipped")
    table, outcome = wh.write(_rows(spark, 10, 2), "ns", "t", "append")
    assert (table.count(), outcome) == (5, "appended")
    table, outcome = wh.write(_rows(spark, 10, 2), "ns", "t", "replace")
    assert (table.count(), outcome) == (2, "replaced")
    with pytest.raises(ValueError):
        wh.write(_rows(spark, 0, 1), "ns", "t", "upsert")
    assert wh.read("ns", "t").count() == 2


def test_failed_replace_keeps_old_contents(spark, wh):
    wh.replace(_rows(spark, 0, 3), "ns", "t")
    failing = _rows(spark, 10, 50).withColumn(
        "v", F.when(F.col("id") == 42, F.raise_error(F.lit("write failed"))).otherwise(F.col("v"))
    )
    with pytest.raises(Exception):
        wh.replace(failing, "ns", "t")
    assert sorted(r["id"] for r in wh.read("ns", "t").collect()) == [0, 1, 2]
    assert len([name for name in os.listdir(f"{wh.root}/ns/t") if name.startswith("v-")]) == 1


def test_failed_append_adds_nothing(spark, wh):
    wh.replace(_rows(spark, 0, 3), "ns", "t")
    failing = _rows(spark, 10, 50).withColumn(
        "v", F.when(F.col("id") == 42, F.raise_error(F.lit("write failed"))).otherwise(F.col("v"))
    )
    with pytest.raises(Exception):
        wh.append(failing, "ns", "t")
    assert wh.read("ns", "t").count() == 3


def test_append_unique_refuses_clashes(spark, wh):
    wh.replace(_rows(spark, 0, 3), "ns", "t")
    table, clashes = wh.append_unique(_rows(spark, 2, 3), "ns", "t", ["id"])
    assert table.count() == 3 and [r["id"] for r in clashes.collect()] == [2]
    batch_with_repeat = _rows(spark, 10, 2).unionByName(_rows(spark, 10, 1))
    table, clashes = wh.append_unique(batch_with_repeat, "ns", "t", ["id"])
    assert table.count() == 3 and [r["id"] for r in clashes.collect()] == [10]
    table, clashes = wh.append_unique(_rows(spark, 20, 2), "ns", "t", ["id"])
    assert table.count() == 5 and clashes.count() == 0


def test_sink_if_absent_twice(spark, sf_small):
    first = table_jobs.sink_if_absent(spark, sf_small, "profiles_copy_test")
    expected = cleaned(spark, sf_small, PROFILES).count()
    assert first.count() == expected
    second = table_jobs.sink_if_absent(spark, sf_small, "profiles_copy_test")
    assert second.count() == expected


def test_append_actions_then_rerun(spark, sf_small):
    train = cleaned(spark, sf_small, ACTIONS).count()
    test = cleaned(spark, sf_small, ACTIONS, "test").count()
    after = table_jobs.append_actions(spark, sf_small, "action_log_test").count()
    assert after == train + test  # the two splits have disjoint users
    # The same batch again clashes with itself in the table: nothing is added.
    assert table_jobs.append_actions(spark, sf_small, "action_log_test").count() == after


def test_replace_table_staged_validates_mode_first(spark, sf_small):
    with pytest.raises(ValueError):
        table_jobs.replace_table_staged(spark, sf_small, "label_summary_test", mode="merge")
    out = table_jobs.replace_table_staged(spark, sf_small, "label_summary_test")
    assert out.columns == ["response", "userid", "ordnum"]
    assert out.count() == cleaned(spark, sf_small, PROFILES).count()


def test_raw_schema_mismatch_fails_before_reading(spark, scratch_dir):
    from wayfare.sources.raw import SchemaMismatch, read_raw

    # A made-up action table whose time column has the wrong type.
    spark.createDataFrame([(1, 2, "late")], "userid bigint, actionType int, actionTime string").write.parquet(
        f"{scratch_dir}/user_actions.parquet"
    )
    with pytest.raises(SchemaMismatch):
        read_raw(spark, scratch_dir, "user_actions")
    spark.createDataFrame([(1, 2)], "userid bigint, actionType int").write.parquet(
        f"{scratch_dir}/order_history.parquet"
    )
    with pytest.raises(SchemaMismatch):
        read_raw(spark, scratch_dir, "order_history")
