"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.session import shared_dir


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path for ``name`` under the shared folder; no two calls return the same one."""
    return f"{shared_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back.

    Later steps see one fixed set of rows, however often they read it and
    whichever executors are lost meanwhile.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Bits of the filter that ``likely_in`` sends to every task: 2 MB as a table.
FILTER_BITS = 1 << 23


def likely_in(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows of ``df`` whose ``column`` is in ``keys``, and a few others.

    A Bloom filter of fixed size, built from ``keys``, is broadcast, so that
    most rows without a partner are dropped before a join shuffles them.
    """
    place = F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))
    bit = F.expr("shiftleft(1L, cast(_place % 64 as int))")
    words = (
        keys.select(place.alias("_place"))
        .groupBy(F.expr("_place div 64").alias("_word"))
        .agg(F.bit_or(bit).alias("_bits"))
    )
    placed = df.withColumn("_place", place).withColumn("_word", F.expr("_place div 64"))
    return placed.join(F.broadcast(words), "_word").filter(bit.bitwiseAND(F.col("_bits")) != 0).select(df.columns)
