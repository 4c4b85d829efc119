"""Exact numbering and running sums over sorted values without a single-task window.

A global ``row_number() OVER (ORDER BY v)`` runs in one task.  Here the value
range is cut at a few split points, each part is numbered or summed on its
own, and a per-part offset turns local results into global ones.  A row's part
follows from its value alone, never from Spark's partitioning, so the rows and
the offsets agree however often and however differently their plans run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Values that the split points are chosen from; this many reach the driver.
SPLIT_SAMPLE = 2000


def value_part(df: DataFrame, column: str, parts: int | None = None) -> Column:
    """The part, from 0, in which a row's ``column`` lies; NULL values are not allowed.

    The split points are quantiles of the rows with the smallest hashes, a
    sample that depends on the data only.
    """
    parts = parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashed = df.select(column, F.xxhash64(*df.columns).alias("_hash"))
    sample = hashed.orderBy("_hash", column).limit(SPLIT_SAMPLE).select(F.sort_array(F.collect_list(column))).first()[0]
    points = sorted({sample[len(sample) * i // parts] for i in range(1, parts)}) if sample else []
    if not points:
        return F.lit(0)
    return F.size(F.filter(F.array(*map(F.lit, points)), lambda point: point <= F.col(column)))


def dense_codes(values: DataFrame, column: str, code: str = "code") -> DataFrame:
    """Number the distinct non-NULL values of ``column`` from 0 in ascending order.

    String order is Spark's binary UTF-8 order, which equals Unicode code
    point order.
    """
    distinct = values.select(column).where(F.col(column).isNotNull()).distinct().withColumn("_one", F.lit(1))
    return running_sum(distinct, [], column, "_one", "_before").select(column, F.col("_before").cast("int").alias(code))


def running_sum(
    df: DataFrame, group_cols: list[str], order_col: str, value: str, out: str, parts: int | None = None
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over earlier rows of the same group.

    ``df`` must hold one row per group and ``order_col`` value.  The table of
    part totals has at most parts × groups rows, so it is safe to broadcast.
    """
    placed = df.withColumn("_part", value_part(df, order_col, parts))
    before = Window.partitionBy("_part", *group_cols).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = placed.withColumn("_local", F.coalesce(F.sum(value).over(before), F.lit(0)))
    totals = placed.groupBy("_part", *group_cols).agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part", *group_cols, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset")
    )
    joined = local.join(F.broadcast(offsets), ["_part", *group_cols])
    return joined.withColumn(out, F.col("_offset") + F.col("_local")).drop("_part", "_local", "_offset")
