"""How far the distributions of features in two tables lie apart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.operators.ranking import running_sum


def _values(df: DataFrame, features: Sequence[str], in_train: bool) -> DataFrame:
    """``(feature, value, train, test)``: rows per value, booleans as 0 and 1, NULL kept."""
    types = dict(df.dtypes)

    def number(c: str) -> Column:
        return (F.col(c).cast("int") if types[c] == "boolean" else F.col(c)).cast("double").alias(c)

    rows = df.select(F.lit(1).alias("_row"), *map(number, features)).unpivot("_row", list(features), "feature", "value")
    count, none = F.count(F.lit(1)), F.lit(0).cast("long")
    columns = [count.alias("train"), none.alias("test")] if in_train else [none.alias("train"), count.alias("test")]
    return rows.groupBy("feature", "value").agg(*columns)


def feature_drift(train: DataFrame, test: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature the greatest difference between the two tables' cumulative shares (Kolmogorov-Smirnov).

    ``distance`` compares the values that are not NULL; it is NULL if a table
    has none.  ``n_`` and ``null_`` columns count rows with and without a value.

    With ``a`` of ``A`` training and ``b`` of ``B`` other values up to some value,
    the shares differ by ``(a B - b A) / (A B)``.  The numerator is a running sum
    of whole numbers, so it is taken part by part and stays exact up to three
    billion rows a table.
    """
    counts = _values(train, features, True).union(_values(test, features, False))
    counts = counts.groupBy("feature", "value").agg(F.sum("train").alias("train"), F.sum("test").alias("test"))
    known = F.col("value").isNotNull()
    totals = counts.groupBy("feature").agg(
        *[F.sum(F.when(known, F.col(c)).otherwise(0)).alias(f"n_{c}") for c in ("train", "test")],
        *[F.sum(F.when(known, 0).otherwise(F.col(c))).alias(f"null_{c}") for c in ("train", "test")],
    )
    step = F.col("train") * F.col("n_test") - F.col("test") * F.col("n_train")
    steps = counts.where(known).join(F.broadcast(totals), "feature").select("feature", "value", step.alias("step"))
    sums = running_sum(steps, ["feature"], "value", "step", "before")
    greatest = sums.groupBy("feature").agg(F.max(F.abs(F.col("before") + F.col("step"))).alias("greatest"))
    names = train.sparkSession.createDataFrame([(name,) for name in features], "feature string")
    both = F.col("n_train").cast("double") * F.col("n_test")
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_train", "n_test", "null_train", "null_test")]
    return (
        names.join(totals, "feature", "left")
        .join(greatest, "feature", "left")
        .select("feature", *numbers, F.when(both > 0, F.col("greatest") / both).alias("distance"))
    )
