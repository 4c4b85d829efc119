"""The model jobs as they are called, with a few trees."""

import pytest
from pyspark.sql import functions as F
from wayfare.operators import importance
from wayfare.operators.drift import feature_drift

FEW = {"maxIter": 3}


def test_values_are_dealt_out_once(spark):
    rows = spark.range(50).select(F.col("id").alias("userid"), (F.col("id") % 7).alias("a"), F.lit(3).alias("b"), F.col("id").alias("c"))
    dealt = importance.dealt_anew(rows, ["a", "b", "c"], seed=1).collect()
    assert len(dealt) == 150
    plain = {r.userid: r for r in rows.collect()}
    for name in "abc":
        part = [r for r in dealt if r.feature == name]
        assert sorted(r[name] for r in part) == sorted(r[name] for r in plain.values())
        assert all(r[other] == plain[r.userid][other] for r in part for other in "abc" if other != name)
        assert name != "c" or all(r.c != r.userid for r in part)


def test_drift_of_small_tables(spark):
    def table(*values):
        return spark.createDataFrame([(v, None) for v in values], "x double, y boolean")

    first, second = table(1.0, 1.0, 2.0, None), table(2.0, 3.0)
    found = [tuple(r) for r in feature_drift(first, second, ["x", "y"]).orderBy("feature").collect()]
    assert found == [("x", 3, 2, 1, 0, pytest.approx(2 / 3)), ("y", 0, 0, 4, 2, None)]
    assert feature_drift(second, first, ["x"]).first().distance == pytest.approx(2 / 3)
    assert feature_drift(first, first, ["x"]).first().distance == 0
