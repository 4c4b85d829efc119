"""Repeated lines across documents, found with levelled sorted runs of line hashes.

The index holds every distinct line once, in runs that are bucketed and sorted
by the line's hash.  A batch of documents is shuffled once into a run of its
own.  An anti-join merges it with all earlier runs, without shuffling these:
lines that none of them has become a new run, the others only add to the
number of documents.  When a level has collected ``fanout`` runs, they are
merged into one run of the next level, so the number of runs grows with the
logarithm of the number of batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.storage import scratch_path, stored


class LineRuns:
    """An index of distinct lines for batches added one after the other.

    ``line`` is a line's hash, ``holder`` the greatest document id of the first
    batch that has it, and ``documents`` the number of that batch's documents
    with the line.  The runs are external tables of the session; ``close``
    takes them out of the catalog again.
    """

    def __init__(self, spark: SparkSession, fanout: int = 3):
        self.spark = spark
        self.fanout = fanout
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[DataFrame]] = [[]]
        self.repeats: list[DataFrame] = []
        self._tables: list[str] = []

    def _sorted_run(self, rows: DataFrame) -> DataFrame:
        name = f"line_run_{uuid.uuid4().hex}"
        path = scratch_path(self.spark, "line-run")
        writer = rows.repartition(self.buckets, "line").write.bucketBy(self.buckets, "line").sortBy("line")
        writer.option("path", path).saveAsTable(name)
        self._tables.append(name)
        return self.spark.table(name)

    @property
    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, lines: DataFrame) -> None:
        """Add a batch: one row ``(line, doc_id)`` per document and distinct line of it."""
        batch = self._sorted_run(
            lines.groupBy("line").agg(F.max("doc_id").alias("holder"), F.count("*").alias("documents"))
        )
        if not self.runs:
            self.levels[0].append(batch)
            return
        fresh = reduce(lambda rows, run: rows.join(run.select("line"), "line", "left_anti"), self.runs, batch)
        fresh = self._sorted_run(fresh)
        known = batch.join(fresh.select("line"), "line", "left_anti")
        self.repeats.append(stored(known.select("line", "documents"), "known-lines"))
        self.levels[0].append(fresh)
        self._compact()

    def _compact(self) -> None:
        for level, runs in enumerate(self.levels):
            if len(runs) >= self.fanout:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(self._sorted_run(reduce(DataFrame.union, runs)))
                self.levels[level] = []

    def frequent(self, documents: int) -> DataFrame:
        """``(line, holder)`` of the lines that at least so many documents have."""
        again = [rows.select("line", F.lit(None).alias("holder"), "documents") for rows in self.repeats]
        rows = reduce(DataFrame.union, [*self.runs, *again])
        totals = rows.groupBy("line").agg(F.max("holder").alias("holder"), F.sum("documents").alias("documents"))
        return totals.filter(F.col("documents") >= documents).select("line", "holder")

    def close(self) -> None:
        for name in self._tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self._tables = []


def line_keys(text: bytes | None, shortest: int) -> list[bytes | None]:
    """For each line of the text a hash of its key, or None for keys of under ``shortest`` code points.

    The key is the line without ASCII white space at its ends, with A-Z as a-z.
    """
    keys: list[bytes | None] = []
    for line in (text or b"").split(b"\n"):
        key = line.strip().lower()
        # A code point takes one to four bytes.
        long = len(key) >= shortest and (
            len(key) >= 4 * shortest or len(key.decode("utf-8", "replace")) >= shortest
        )
        keys.append(xxhash.xxh3_128_digest(key) if long else None)
    return keys


def document_lines(docs: DataFrame, shortest: int) -> DataFrame:
    """``(line, doc_id)``: the distinct long lines of every row that has a ``doc_id``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [set(line_keys(text, shortest)) - {None} for text in batch.column("text").cast("binary").to_pylist()]
            rows = np.repeat(np.arange(len(found)), [len(keys) for keys in found])
            lines = pa.array([key for keys in found for key in keys], pa.binary())
            yield pa.RecordBatch.from_arrays([lines, batch.column("doc_id").take(pa.array(rows))], ["line", "doc_id"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    named = docs.select("doc_id", "text").filter("doc_id is not null and text is not null")
    return named.mapInArrow(hashed, f"line binary, doc_id {kind}")


def drop_repeated_lines(docs: DataFrame, shortest: int = 40, documents: int = 5, batches: int = 4) -> DataFrame:
    """Documents without the lines that many of them share.

    Lines whose keys (see :func:`line_keys`) have at least ``shortest`` code
    points and occur in at least ``documents`` documents stay only in the
    document with the greatest ``doc_id`` among those; all its copies of the
    line stay.  Returns one row per row of ``docs``: ``doc_id``, ``text``
    without the dropped lines, ``n_lines`` before dropping and ``n_dropped``.

    A null or empty text is one empty line.  Texts may be of any length.  Rows
    that share a ``doc_id`` count as documents of their own, and keep or lose a
    line together; rows without one keep all lines and are not counted.  Other
    columns of ``docs`` are not used.  ``doc_id`` must be a number.

    The index takes the documents in ``batches`` ranges of ``doc_id``, the
    greatest first, so a line's first batch is the one that keeps it.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    lines = stored(document_lines(docs, shortest), "lines")
    cuts = lines.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01) if batches > 1 else []
    bounds = [None, *sorted({int(cut) for cut in cuts}, reverse=True), None]
    runs = LineRuns(spark)
    for above, low in zip(bounds, bounds[1:]):
        part = lines if above is None else lines.filter(F.col("doc_id") < above)
        runs.add(part if low is None else part.filter(F.col("doc_id") >= low))
    frequent = stored(runs.frequent(documents), "frequent-lines")
    runs.close()
    dropped = (
        lines.join(frequent, "line")
        .filter(F.col("doc_id") < F.col("holder"))
        .groupBy("doc_id")
        .agg(F.collect_set("line").alias("dropped"))
    )

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, losses = [], [], []
            for text, gone in zip(batch.column("text").cast("binary").to_pylist(), batch.column("dropped").to_pylist()):
                text = text or b""
                total = text.count(b"\n") + 1
                if gone:
                    gone = set(gone)
                    kept = [line for line, key in zip(text.split(b"\n"), line_keys(text, shortest)) if key not in gone]
                    text = b"\n".join(kept)
                    losses.append(total - len(kept))
                else:
                    losses.append(0)
                texts.append(text)
                counts.append(total)
            columns = [
                batch.column("doc_id"),
                pa.array(texts, pa.binary()).cast(pa.string()),
                pa.array(counts, pa.int64()),
                pa.array(losses, pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_lines", "n_dropped"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    joined = docs.join(dropped, "doc_id", "left")
    return joined.mapInArrow(rest, f"doc_id {kind}, text string, n_lines long, n_dropped long")
