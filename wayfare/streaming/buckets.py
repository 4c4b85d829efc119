"""Parquet tables hash-partitioned into buckets, replaced one bucket at a time.

Streaming jobs keep their state and results in such tables.  A micro-batch
touches some buckets; for those it recomputes the full contents from the
stored rows plus the batch and writes them to a new folder.  One manifest says
which folder holds which bucket (see :mod:`wayfare.plans.manifest`), so all
touched buckets change at once, or none does if the process ends half-way.
Because a bucket's new contents are a pure function of (stored rows ∪ batch),
replaying a batch rewrites the same contents: the update is idempotent, which
together with the stream checkpoint gives exactly-once results.

All rows of one bucket key share a bucket, so per-key work (deduplication,
key clashes, per-user statistics) can be done bucket by bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfare.plans.manifest import Versions

BUCKET = "bucket"


def bucket_of(column: str | Column, buckets: int, fallback: Sequence[str] = ()) -> Column:
    """Bucket number of a key value; rows whose key is NULL are spread by a hash
    of ``fallback`` columns (typically the whole row) instead of piling up."""
    col = F.col(column) if isinstance(column, str) else column
    by_key = F.pmod(F.xxhash64(col), F.lit(buckets))
    if not fallback:
        return by_key.cast("int")
    by_row = F.pmod(F.xxhash64(*[F.col(c) for c in fallback]), F.lit(buckets))
    return F.when(col.isNotNull(), by_key).otherwise(by_row).cast("int")


class BucketedTable:
    """A table in ``buckets`` buckets; ``width`` is that of the slices they stand for, if any."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, buckets: int, width: int = 0):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.buckets = buckets
        self.versions = Versions(spark, self.path)
        self.layout = {"buckets": buckets, "width": width}
        stored = self.versions.current() or self.layout
        if any(stored[name] != value for name, value in self.layout.items()):
            raise ValueError(f"{self.path} has {stored['buckets']} buckets of width {stored['width']}, not {self.layout}")

    @property
    def stored_schema(self) -> T.StructType:
        return T.StructType([*self.schema.fields, T.StructField(BUCKET, T.IntegerType(), True)])

    def exists(self) -> bool:
        return self.versions.current() is not None

    def _folders(self) -> dict[str, str]:
        """The folder of every bucket that has rows."""
        return (self.versions.current() or {"folders": {}})["folders"]

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """Rows of the given buckets (all when None), with the ``bucket`` column.

        Only the folders of these buckets are listed and read.
        """
        folders = self._folders()
        chosen = folders if buckets is None else {str(int(b)) for b in buckets} & folders.keys()
        if not chosen:
            return self.spark.createDataFrame([], self.stored_schema)
        return self.spark.read.schema(self.stored_schema).parquet(*(f"{self.path}/{folders[b]}" for b in sorted(chosen)))

    def rows(self) -> DataFrame:
        """The table's rows without the bucket column."""
        return self.read().drop(BUCKET)

    def gathered(self, df: DataFrame) -> DataFrame:
        """``df`` with all rows of a bucket in one partition.

        Their number is fixed: buckets are small and many, and adaptive
        execution would give them all to one writer.
        """
        return df.repartition(int(self.spark.conf.get("spark.sql.shuffle.partitions")), BUCKET)

    def replace_buckets(self, df: DataFrame, buckets: Sequence[int], gathered: bool = False) -> None:
        """Make the given buckets hold exactly the rows of ``df`` in those buckets.

        ``gathered`` says that few partitions of ``df`` have rows of the same
        bucket, so that they can be written without a shuffle.
        """
        buckets = sorted(set(int(b) for b in buckets))
        if not buckets:
            return
        rows = df.select(*[f.name for f in self.stored_schema.fields]).where(F.col(BUCKET).isin(buckets))
        version = self.versions.new_folder()
        try:
            split = (rows if gathered else self.gathered(rows)).withColumn("part", F.col(BUCKET))
            split.write.partitionBy("part").parquet(f"{self.path}/{version}")
            old = self._folders()
            folders = {b: folder for b, folder in old.items() if int(b) not in buckets}
            folders |= {str(b): f"{version}/part={b}" for b in buckets if self.versions.has(f"{version}/part={b}")}
            self.versions.publish({**self.layout, "folders": folders})
        except BaseException:
            self.versions.discard(version)
            raise
        for b in buckets:
            if str(b) in old:
                self.versions.discard(old[str(b)])

    def upsert(self, fresh: DataFrame, users: DataFrame) -> None:
        """Make ``fresh`` the rows of all ``users(userid)``; users without a row there lose theirs.

        For tables bucketed by userid; only the buckets of these users are written.
        The users are kept on disk meanwhile: ``fresh`` is usually made from them too, and
        finding them again would read the whole batch each time.
        """
        number = bucket_of("userid", self.buckets)
        users.persist(StorageLevel.DISK_ONLY)
        try:
            touched = [row[BUCKET] for row in users.select(number.alias(BUCKET)).distinct().collect()]
            kept = self.read(touched).join(users, "userid", "left_anti")
            self.replace_buckets(kept.unionByName(fresh.withColumn(BUCKET, number)), touched)
        finally:
            users.unpersist()

    def replace_all(self, df: DataFrame) -> None:
        self.replace_buckets(df, range(self.buckets))


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single
    file as a one-file glob (the source rejects plain file paths)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path
