"""Validated ingest of a table that arrives as a stream of micro-batches.

State is three bucketed tables per input.  Actions are bucketed by slices of
their time and by user, orders and reviews by ranges of their orderid, which
grows with time.  So every row of a key shares a bucket, and a batch of new rows
leaves the files of older ones alone:

* ``seen``        – every distinct raw row received so far, with the rules it breaks;
* ``clean``       – the valid rows, cleaned, exactly as batch ingest keeps them;
* ``quarantine``  – the invalid distinct rows with the rules they break.

For each micro-batch, the touched buckets of ``seen`` become old ∪ batch,
judged by the same rules as in the batch job, and ``clean`` and ``quarantine``
of those buckets are copied from it.  As a bucket has all rows of its keys, one
shuffle by bucket and key serves to merge repeats, to judge and to write: it cuts
the sorted keys into ranges of similar size, so a large bucket takes several
tasks, and the rows that a task holds do not grow with the bucket.  Repeats and key
clashes therefore count across the whole stream whenever their rows arrive:
a key that clashes later leaves ``clean``.  Equal rows with a NULL key still meet.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfare.operators.ingest import clean_columns
from wayfare.operators.validate import RULE_LIST, judge_distinct
from wayfare.sources.schemas import TableSpec
from wayfare.streaming.buckets import BUCKET, BucketedTable, bucket_of

DEFAULT_BUCKETS = 1

# Slices before buckets are shared again.  It bounds the number of buckets
# whatever values arrive.
SLICES = 4096
# Seven days in seconds; ranges of ids.
SLICE_WIDTH = {"actionTime": 604_800, "orderid": 65_536}

# What one task merges and writes, roughly: a small batch makes few files, and a
# large one does not fill a task's memory.
TASK_ROWS = 500_000
TASK_BUCKETS = 16


def slice_of(column: str, width: int) -> Column:
    """The slice of a time or orderid, from 0 to ``SLICES`` - 1; 0 for NULL."""
    number = F.floor(F.col(column) / width)
    return F.coalesce(F.pmod(number, F.lit(SLICES)), F.lit(0)).cast("int")


@dataclass
class StreamedTable:
    """The stored state and outputs of one streamed input table.

    ``width`` is the width of a slice of the last key column.  Each slice has
    ``buckets`` buckets by hash of the first key column.
    """

    spec: TableSpec
    seen: BucketedTable
    clean: BucketedTable
    quarantine: BucketedTable
    buckets: int
    width: int

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        buckets: int = DEFAULT_BUCKETS,
        width: int | None = None,
    ) -> "StreamedTable":
        width = width or SLICE_WIDTH[spec.key[-1]]
        judged_schema = T.StructType(
            [*spec.schema.fields, T.StructField(RULE_LIST, T.ArrayType(T.StringType(), True), True)]
        )
        return cls(
            spec,
            BucketedTable(spark, f"{root}/{spec.name}_seen", judged_schema, SLICES * buckets, width),
            BucketedTable(spark, f"{root}/{spec.name}", spec.schema, SLICES * buckets, width),
            BucketedTable(spark, f"{root}/{spec.name}_quarantine", judged_schema, SLICES * buckets, width),
            buckets,
            width,
        )

    def with_bucket(self, df: DataFrame) -> DataFrame:
        within = bucket_of(self.spec.key[0], self.buckets, fallback=self.spec.columns)
        return df.withColumn(BUCKET, slice_of(self.spec.key[-1], self.width) * self.buckets + within)

    def merge(self, batch: DataFrame) -> list[int]:
        """Fold one micro-batch in; returns the buckets it touched."""
        rows = self.with_bucket(batch.select(*self.spec.columns))
        arrived = {r[BUCKET]: r["count"] for r in rows.groupBy(BUCKET).count().collect()}
        touched = sorted(arrived)
        if not touched:
            return []
        stored = self.seen.read(touched).drop(RULE_LIST)
        tasks = 1 + (stored.count() + sum(arrived.values())) // TASK_ROWS + len(touched) // TASK_BUCKETS
        merged = stored.unionByName(rows).repartitionByRange(tasks, BUCKET, *self.spec.key).distinct()
        self.seen.replace_buckets(judge_distinct(merged, self.spec, BUCKET), touched, gathered=True)

        # Its files hold one bucket each, and are copied as they are read.
        judged = self.seen.read(touched)
        valid = judged.where(F.size(RULE_LIST) == 0).select(*self.spec.columns)
        self.clean.replace_buckets(self.with_bucket(clean_columns(valid, self.spec)), touched, gathered=True)
        invalid = judged.where(F.size(RULE_LIST) > 0).select(*self.spec.columns, RULE_LIST)
        self.quarantine.replace_buckets(self.with_bucket(invalid), touched, gathered=True)
        return touched
