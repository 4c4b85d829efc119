"""Stored tables: Parquet folders under one root, one namespace per split.

Every write goes to a new folder and becomes visible when the table's manifest
lists it (see :mod:`wayfare.plans.manifest`).  A write that fails, or a process
that ends half-way, therefore leaves the earlier contents in place:

* ``replace`` publishes a manifest with the new folder alone.
* ``create_if_absent`` writes only when the table does not exist.
* ``append`` publishes the old folders and the new one together.
* ``append_unique`` looks for key clashes first and then appends all or nothing.

Folders that a replacement leaves behind are deleted if this object wrote
them; those of earlier runs stay, as another process may still read them.  With
``keep_seconds``, replaced versions stay readable for that time, and are deleted
by later replacements.

File operations go through Hadoop's FileSystem API so the same code works
on HDFS, object stores and local disks.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.plans.manifest import Versions
from wayfare.session import shared_dir

REPLACE_MODES = ("replace", "ignore", "append")

# Version of the stored layout; tables written under another version are
# never read back.
LAYOUT_VERSION = "v3"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, keep_seconds: int = 0):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keep_seconds = keep_seconds
        self._versions: dict[str, Versions] = {}
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- tables ------------------------------------------------------------
    def versions(self, namespace: str, name: str) -> Versions:
        path = f"{self.root}/{namespace}/{name}"
        if path not in self._versions:
            self._versions[path] = Versions(self.spark, path)
        return self._versions[path]

    def paths(self, namespace: str, name: str) -> list[str]:
        """The folders that hold the current contents; none if there is no such table."""
        versions = self.versions(namespace, name)
        return [f"{versions.path}/{folder}" for folder in (versions.current() or {"folders": []})["folders"]]

    def exists(self, namespace: str, name: str) -> bool:
        return bool(self.paths(namespace, name))

    def read(self, namespace: str, name: str) -> DataFrame:
        paths = self.paths(namespace, name)
        if not paths:
            raise FileNotFoundError(f"there is no stored table {namespace}/{name} under {self.root}")
        return self.spark.read.parquet(*paths)

    def history(self, namespace: str, name: str) -> list[tuple[int, DataFrame]]:
        """The versions that are left, oldest first: when each was committed, and its rows."""
        versions = self.versions(namespace, name)
        return [
            (committed_at, self.spark.read.parquet(*(f"{versions.path}/{f}" for f in contents["folders"])))
            for committed_at, contents in versions.history()
            if all(versions.has(folder) for folder in contents["folders"])
        ]

    # -- writes ------------------------------------------------------------
    def _add(
        self, writer: Callable[[str], None], versions: Versions, earlier: list[str], committed_at: int | None = None
    ) -> str:
        """Write a new folder, then publish it together with ``earlier`` ones."""
        folder = versions.new_folder()
        try:
            writer(f"{versions.path}/{folder}")
            versions.publish({"folders": [*earlier, folder]}, committed_at)
        except BaseException:
            versions.discard(folder)
            raise
        return f"{versions.path}/{folder}"

    def replace(self, df: DataFrame, namespace: str, name: str, committed_at: int | None = None) -> DataFrame:
        """Replace the table with ``df``, as of ``committed_at``; on failure the earlier contents stay."""
        self.replace_with(lambda path: df.write.parquet(path), namespace, name, committed_at)
        return self.read(namespace, name)

    def replace_with(
        self, writer: Callable[[str], None], namespace: str, name: str, committed_at: int | None = None
    ) -> str:
        """Publish whatever ``writer(path)`` writes as ``name``; returns the path.

        Used for tables and for saved models alike.
        """
        versions = self.versions(namespace, name)
        old = (versions.current() or {"folders": []})["folders"]
        path = self._add(writer, versions, [], committed_at)
        if self.keep_seconds:
            versions.expire(self.keep_seconds, committed_at)
        else:
            for folder in old:
                versions.discard(folder)
        return path

    def write(self, df: DataFrame, namespace: str, name: str, mode: str = "replace") -> tuple[DataFrame, str]:
        """Write with an explicit mode, checked before anything is written.

        Returns the table read back and what happened: ``created``,
        ``replaced``, ``skipped`` or ``appended``.
        """
        if mode not in REPLACE_MODES:
            raise ValueError(f"unknown write mode {mode!r}; expected one of {REPLACE_MODES}")
        existed = self.exists(namespace, name)
        if mode == "ignore":
            if existed:
                return self.read(namespace, name), "skipped"
            return self.replace(df, namespace, name), "created"
        if mode == "append":
            return self.append(df, namespace, name), "appended" if existed else "created"
        return self.replace(df, namespace, name), "replaced" if existed else "created"

    def materialize(self, sql_text: str, namespace: str, name: str) -> DataFrame:
        """Run a SQL query over the session's views and store its result as a table."""
        return self.replace(self.spark.sql(sql_text), namespace, name)

    def create_if_absent(self, df: DataFrame, namespace: str, name: str) -> tuple[DataFrame, bool]:
        table, outcome = self.write(df, namespace, name, "ignore")
        return table, outcome == "created"

    def append(self, df: DataFrame, namespace: str, name: str) -> DataFrame:
        """Add the rows of ``df``: all of them once the call returns, none if it fails."""
        versions = self.versions(namespace, name)
        earlier = (versions.current() or {"folders": []})["folders"]
        if earlier:
            existing = self.read(namespace, name).schema.simpleString()
            if existing != df.schema.simpleString():
                raise ValueError(f"append schema {df.schema.simpleString()} differs from {existing}")
        self._add(lambda path: df.write.parquet(path), versions, earlier)
        return self.read(namespace, name)

    def append_unique(
        self, batch: DataFrame, namespace: str, name: str, key: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Append ``batch`` only if no key of it occurs twice in it or in the table.

        Returns the table afterwards and all clashing keys, which are also
        stored as ``<name>_clashes`` (empty on success).  Clashes are found
        with an aggregate and a semi-join, so only key columns are shuffled.
        """
        key = list(key)
        clashes = batch.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(*key)
        if self.exists(namespace, name):
            stored = self.read(namespace, name).select(*key)
            clashes = clashes.unionByName(batch.select(*key).join(stored, key, "left_semi")).distinct()
        clashes = self.replace(clashes, namespace, f"{name}_clashes")
        if clashes.isEmpty():
            return self.append(batch, namespace, name), clashes
        return (self.read(namespace, name) if self.exists(namespace, name) else batch.limit(0)), clashes

    # -- stage markers -----------------------------------------------------
    def _marks(self, stage: str) -> Versions:
        return self.versions("_stages", stage)

    def stage_done(self, stage: str, fingerprint: str) -> bool:
        return (self._marks(stage).current() or {}).get("fingerprint") == fingerprint

    def mark_stage(self, stage: str, fingerprint: str) -> None:
        self._marks(stage).publish({"stage": stage, "fingerprint": fingerprint})

    def source_fingerprint(self, paths: Sequence[str]) -> str:
        """Digest of the listed inputs' file names, sizes and modification times."""
        parts = []
        for p in paths:
            path = self._Path(p)
            fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
            it = fs.listFiles(path, True)
            while it.hasNext():
                st = it.next()
                parts.append(f"{st.getPath()}|{st.getLen()}|{st.getModificationTime()}")
        return hashlib.sha256(json.dumps(sorted(parts)).encode("utf-8")).hexdigest()


def warehouse_for(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse for tables derived from ``source_dir``, under the shared folder.

    Tables of different sources never mix: the folder is named by a digest
    of the source path.
    """
    digest = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return Warehouse(spark, f"{shared_dir(spark)}/wayfare-tables/{LAYOUT_VERSION}/{digest}")
