"""Streaming jobs over the action log, orders and reviews.

Each job reads its inputs with the file stream source, processes every
micro-batch with ``foreachBatch`` into bucketed tables (see
:mod:`wayfare.streaming.buckets`), and keeps its progress in a checkpoint
under the shared folder, so a stopped job resumes where it left off and a
replayed batch rewrites the same contents.  ``trigger(availableNow=True)``
processes everything that has arrived and stops; a long-running deployment
uses a processing-time trigger instead and the same batch logic.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfare.functions.time import DEFAULT_ZONE, local_date
from wayfare.operators.aggregates import (
    ORDER_BAND,
    action_stats,
    merged_action_stats,
    merged_order_stats,
    partial_order_stats,
)
from wayfare.operators.detail import orders_with_reviews
from wayfare.operators.features import SplitTables, features_from_stats
from wayfare.plans.load import cleaned, training_codes
from wayfare.plans.warehouse import warehouse_for
from wayfare.sources.raw import check_schema, table_path
from wayfare.sources.schemas import ACTIONS, COMMENTS, FEATURE_COLUMNS, LABELS, ORDERS, PROFILES, TableSpec
from wayfare.streaming.buckets import BUCKET, BucketedTable, bucket_of, stream_source_path
from wayfare.streaming.ingest import DEFAULT_BUCKETS, StreamedTable


def _stream_root(spark: SparkSession, source_dir: str, job: str) -> str:
    return f"{warehouse_for(spark, source_dir).root}/streams/{job}"


def read_stream(
    spark: SparkSession, source_dir: str, spec: TableSpec, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The split's raw table as a stream with the declared schema.

    The stored schema is checked first (a footer read), so a mismatch fails
    the job before it starts rather than inside a micro-batch.
    """
    path = table_path(source_dir, spec, "train")
    check_schema(spark.read.parquet(path).schema, spec, path)
    reader = spark.readStream.schema(spec.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(spark, path))


def _run(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_ingest_actions(
    spark: SparkSession,
    source_dir: str,
    buckets: int = DEFAULT_BUCKETS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the training action log into the validated action table.

    Returns the stored clean table once everything that has arrived is in.
    """
    root = _stream_root(spark, source_dir, "ingest_actions")
    actions = StreamedTable.at(spark, root, ACTIONS, buckets)
    _run(
        read_stream(spark, source_dir, ACTIONS, max_files_per_trigger),
        lambda batch, _epoch: actions.merge(batch),
        f"{root}/_checkpoint",
    )
    return actions.clean.rows()


ACTION_STATS_SCHEMA = T.StructType(
    [
        T.StructField("userid", T.LongType()),
        T.StructField("lstacttime", T.LongType()),
        T.StructField("maxact", T.IntegerType()),
        T.StructField("numactall", T.LongType()),
        T.StructField("numact24", T.LongType()),
        T.StructField("numact59", T.LongType()),
    ]
)


ORDER_STATS_SCHEMA = T.StructType(
    [
        T.StructField("userid", T.LongType()),
        T.StructField("ordnum", T.LongType()),
        T.StructField("n_type1", T.LongType()),
        T.StructField("n_type0_reviewed", T.LongType()),
        T.StructField("cmtnum", T.LongType()),
        T.StructField("avgrt", T.DoubleType()),
    ]
)

ORDER_PARTS_SCHEMA = T.StructType(
    [*ORDER_STATS_SCHEMA.fields[:-1], T.StructField("ratings", T.LongType()), T.StructField("rating_sum", T.DoubleType())]
)

# Buckets of tables with one row per user.
USER_BUCKETS = 16


class ActionStatistics:
    """Validated actions and, for each of their buckets, statistics per user.

    A batch recomputes those of the buckets it touches.  A user's totals are
    the sum over all buckets.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int, width: int | None = None):
        self.actions = StreamedTable.at(spark, root, ACTIONS, buckets, width)
        self.parts = BucketedTable(spark, f"{root}/action_stats_parts", ACTION_STATS_SCHEMA, self.actions.clean.buckets)

    def merge(self, batch: DataFrame) -> DataFrame:
        """Take in a batch; returns the users whose statistics it may change."""
        touched = self.actions.merge(batch)
        self.parts.replace_buckets(action_stats(self.actions.clean.read(touched), BUCKET), touched)
        return batch.where(F.col("userid").isNotNull()).select("userid").distinct()

    def totals(self, users: DataFrame | None = None) -> DataFrame:
        """The rows of ``action_stats``, of the given users or of all."""
        parts = self.parts.rows()
        return merged_action_stats(parts if users is None else parts.join(users, "userid", "left_semi"))


class OrderStatistics:
    """Validated orders and reviews and, for each range of orderid, statistics per user.

    An order and its review share a bucket, whichever comes first.  A batch
    recomputes the statistics of the buckets it touches from their valid rows,
    so an order or review that clashes later is taken back.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int):
        self.orders = StreamedTable.at(spark, root, ORDERS, buckets)
        self.comments = StreamedTable.at(spark, root, COMMENTS, buckets)
        self.parts = BucketedTable(spark, f"{root}/order_stats_parts", ORDER_PARTS_SCHEMA, self.orders.clean.buckets)

    def merge(self, orders: DataFrame, comments: DataFrame) -> DataFrame:
        """Take in a batch of both; returns the users whose statistics it may change."""
        touched = sorted({*self.orders.merge(orders), *self.comments.merge(comments)})
        reviews = self.comments.clean.read(touched).drop(BUCKET)
        reviewed = orders_with_reviews(self.orders.clean.read(touched), reviews)
        self.parts.replace_buckets(partial_order_stats(reviewed, BUCKET), touched)
        ids = orders.select("orderid").union(comments.select("orderid")).distinct()
        # Everyone who ever sent one of these orders: a clash takes it from its earlier user.
        senders = self.orders.seen.read(touched).join(ids, "orderid", "left_semi")
        return senders.where(F.col("userid").isNotNull()).select("userid").distinct()

    def totals(self, users: DataFrame | None = None) -> DataFrame:
        """The rows of ``order_stats``, of the given users or of all."""
        parts = self.parts.rows()
        return merged_order_stats(parts if users is None else parts.join(users, "userid", "left_semi"))


def stream_user_action_stats(
    spark: SparkSession,
    source_dir: str,
    buckets: int = DEFAULT_BUCKETS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per-user action statistics kept current as validated actions stream in.

    A later key clash that removes an earlier action corrects its user's row.
    """
    root = _stream_root(spark, source_dir, "user_action_stats")
    actions = ActionStatistics(spark, root, buckets)
    table = BucketedTable(spark, f"{root}/action_stats", ACTION_STATS_SCHEMA, USER_BUCKETS)

    def on_batch(batch: DataFrame, _epoch: int) -> None:
        users = actions.merge(batch)
        table.upsert(actions.totals(users), users)

    _run(read_stream(spark, source_dir, ACTIONS, max_files_per_trigger), on_batch, f"{root}/_checkpoint")
    return table.rows()


def _tagged_streams(
    spark: SparkSession, source_dir: str, specs: tuple[TableSpec, ...], max_files_per_trigger: int | None
) -> DataFrame:
    """Several tables as one stream, so that a batch is a consistent cut of all; ``_table`` names a row's table."""
    streams = [
        read_stream(spark, source_dir, spec, max_files_per_trigger).select(F.lit(spec.name).alias("_table"), *spec.columns)
        for spec in specs
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)


def _rows_of(batch: DataFrame, spec: TableSpec) -> DataFrame:
    return batch.where(F.col("_table") == spec.name).select(*spec.columns)


def stream_order_stats(
    spark: SparkSession,
    source_dir: str,
    buckets: int = DEFAULT_BUCKETS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per-user order and review statistics kept current as orders and reviews stream in.

    A review may come long before or after its order.  An order or review whose
    orderid clashes later is taken back, and a user left without orders goes.
    """
    root = _stream_root(spark, source_dir, "order_stats")
    orders = OrderStatistics(spark, root, buckets)
    table = BucketedTable(spark, f"{root}/order_stats", ORDER_STATS_SCHEMA, USER_BUCKETS)

    def on_batch(batch: DataFrame, _epoch: int) -> None:
        users = orders.merge(_rows_of(batch, ORDERS), _rows_of(batch, COMMENTS))
        table.upsert(orders.totals(users), users)

    stream = _tagged_streams(spark, source_dir, (ORDERS, COMMENTS), max_files_per_trigger)
    _run(stream, on_batch, f"{root}/_checkpoint")
    return table.rows()


DAILY_SCHEMA = T.StructType(
    [
        T.StructField("userid", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("actions", T.LongType()),
        T.StructField("actions59", T.LongType()),
    ]
)


def daily_counts(actions: DataFrame, zone: str = DEFAULT_ZONE, *within: str) -> DataFrame:
    """Actions per user and local calendar day (and value of ``within``), and those of types 5-9."""
    return actions.groupBy(*within, "userid", local_date("actionTime", zone).alias("day")).agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_if(F.col("actionType").between(*ORDER_BAND)).alias("actions59"),
    )


def stream_daily_action_counts(
    spark: SparkSession,
    source_dir: str,
    zone: str = DEFAULT_ZONE,
    buckets: int = DEFAULT_BUCKETS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Actions per user and local day as the log streams in.

    Late rows land in the day they happened: a day is recomputed whenever a row
    of it arrives, however late, so no watermark drops anything.  Actions are
    stored by slices of UTC days; a local day may add up its parts of two of them.
    """
    root = _stream_root(spark, source_dir, f"daily_action_counts_{zone.replace('/', '_')}")
    actions = StreamedTable.at(spark, root, ACTIONS, buckets)
    daily = BucketedTable(spark, f"{root}/daily_counts", DAILY_SCHEMA, actions.clean.buckets)

    def on_batch(batch: DataFrame, _epoch: int) -> None:
        touched = actions.merge(batch)
        daily.replace_buckets(daily_counts(actions.clean.read(touched), zone, BUCKET), touched)

    _run(read_stream(spark, source_dir, ACTIONS, max_files_per_trigger), on_batch, f"{root}/_checkpoint")
    return daily.rows().groupBy("userid", "day").agg(
        F.sum("actions").alias("actions"), F.sum("actions59").alias("actions59")
    )


FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("response", T.IntegerType()),
        T.StructField("userid", T.LongType()),
        T.StructField("province", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("bought1", T.BooleanType()),
        T.StructField("bought0", T.BooleanType()),
        T.StructField("ordnum", T.LongType()),
        T.StructField("avgrt", T.DoubleType()),
        T.StructField("cmtnum", T.LongType()),
        T.StructField("maxact", T.IntegerType()),
        T.StructField("numactall", T.LongType()),
        T.StructField("numact24", T.LongType()),
        T.StructField("numact59", T.LongType()),
        T.StructField("act59", T.BooleanType()),
        T.StructField("ordrate24", T.DoubleType()),
        T.StructField("ordrate59", T.DoubleType()),
        T.StructField("ordrateall", T.DoubleType()),
    ]
)


def stream_feature_upsert(
    spark: SparkSession,
    source_dir: str,
    buckets: int = DEFAULT_BUCKETS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the training feature table current as actions, orders and reviews stream in.

    Every batch recomputes the feature rows of the users it touches from their
    statistics.  Profiles, labels and the province dictionary are read whole when
    the job starts, and all rows are then brought up to date with them.  So the
    table has one row per profile, with or without activity.
    """
    wh = warehouse_for(spark, source_dir)
    root = _stream_root(spark, source_dir, "feature_upsert")
    ns = "streams/feature_upsert_inputs"
    profiles = wh.replace(cleaned(spark, source_dir, PROFILES), ns, "profiles")
    labels = wh.replace(cleaned(spark, source_dir, LABELS), ns, "labels")
    codes = wh.replace(training_codes(spark, source_dir), ns, "province_codes")

    actions = ActionStatistics(spark, root, buckets)
    orders = OrderStatistics(spark, root, buckets)
    table = BucketedTable(spark, f"{root}/user_features", FEATURE_SCHEMA, USER_BUCKETS)

    def features_of(users: DataFrame | None = None) -> DataFrame:
        chosen = profiles if users is None else profiles.join(users, "userid", "left_semi")
        tables = SplitTables(chosen, None, None, None, labels)
        return features_from_stats(tables, codes, orders.totals(users), actions.totals(users))

    table.replace_all(features_of().withColumn(BUCKET, bucket_of("userid", USER_BUCKETS)))

    def on_batch(batch: DataFrame, _epoch: int) -> None:
        acting = actions.merge(_rows_of(batch, ACTIONS))
        ordering = orders.merge(_rows_of(batch, ORDERS), _rows_of(batch, COMMENTS))
        users = acting.union(ordering).distinct()
        table.upsert(features_of(users), users)

    stream = _tagged_streams(spark, source_dir, (ACTIONS, ORDERS, COMMENTS), max_files_per_trigger)
    _run(stream, on_batch, f"{root}/_checkpoint")
    return table.rows().select(*FEATURE_COLUMNS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the final state of each stream, once
# every row has arrived: the same answers as the batch jobs.

def _stream_sql() -> dict[str, str]:
    from wayfare.plans import feature_jobs, ingest_jobs

    daily = ingest_jobs.with_cleaned_sql(f"""
SELECT userid,
       CAST(timezone('{DEFAULT_ZONE}', to_timestamp(actionTime)) AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS actions,
       CAST(count(CASE WHEN actionType BETWEEN 5 AND 9 THEN 1 END) AS BIGINT) AS actions59
FROM clean_actions
GROUP BY ALL
""")
    return {
        "ingest": ingest_jobs.INGEST_ACTIONS_SQL,
        "stats": feature_jobs.ACTION_STATS_BY_USER_SQL,
        "daily": daily,
        "features": feature_jobs.USER_FEATURES_SQL,
        "orders": feature_jobs.ORDER_STATS_BY_USER_SQL,
    }


STREAM_INGEST_ACTIONS_SQL = _stream_sql()["ingest"]
STREAM_USER_ACTION_STATS_SQL = _stream_sql()["stats"]
STREAM_DAILY_ACTION_COUNTS_SQL = _stream_sql()["daily"]
STREAM_FEATURE_UPSERT_SQL = _stream_sql()["features"]
STREAM_ORDER_STATS_SQL = _stream_sql()["orders"]
