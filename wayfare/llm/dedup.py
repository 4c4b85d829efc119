"""Exact duplicates by an exchange of compressed fingerprints.

1. Every task sorts the fingerprints of its documents and sends each owner,
   who keeps one range of fingerprints, a Golomb-coded message.
2. Owners answer each message with a bitmap of the fingerprints that occur
   more than once.
3. Only the suspects' texts are shuffled and compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.llm.storage import likely_in, stored

#: Documents per message at most.
MESSAGE = 500_000


def golomb_encode(values: np.ndarray) -> bytes:
    """Sorted uint64 values as Golomb-Rice codes of their gaps.

    A gap is written as its quotient by 2**k in unary (that many 1 bits and a
    0), after the k low bits of all gaps.  The first 9 bytes hold the count
    and k, which fits the mean gap.
    """
    count = len(values)
    if not count:
        return bytes(9)
    gaps = np.diff(values, prepend=np.uint64(0))
    low = max(int(values[-1]) // count, 1).bit_length() - 1
    quotients = (gaps >> np.uint64(low)).astype(np.int64)
    bits = (gaps[:, None] >> np.arange(low, dtype=np.uint64)) & np.uint64(1)
    unary = np.ones(int(quotients.sum()) + count, np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 0
    head = count.to_bytes(8, "little") + bytes([low])
    return head + np.packbits(bits.astype(np.uint8).ravel()).tobytes() + np.packbits(unary).tobytes()


def golomb_decode(data: bytes) -> np.ndarray:
    """The values that ``golomb_encode`` was given."""
    count, low = int.from_bytes(data[:8], "little"), data[8]
    if not count:
        return np.empty(0, np.uint64)
    size = -(-count * low // 8)
    bits = np.unpackbits(np.frombuffer(data, np.uint8, size, 9), count=count * low).reshape(count, low)
    rest = bits.astype(np.uint64) @ (np.uint64(1) << np.arange(low, dtype=np.uint64))
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(data, np.uint8, offset=9 + size)) == 0)[:count]
    quotients = np.diff(ends, prepend=-1) - 1
    return np.cumsum((quotients.astype(np.uint64) << np.uint64(low)) + rest, dtype=np.uint64)


def fingerprints(digests: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The first 64 bits of each 32-byte digest."""
    return np.frombuffer(b"".join(digests.to_pylist()), ">u8").reshape(-1, 4)[:, 0].astype(np.uint64)


def _messages(digests: DataFrame, owners: int) -> DataFrame:
    """Per task and owner: the coded distinct fingerprints and, in their order, the documents."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, number = [], TaskContext.get().partitionId() << 32
        for batch in batches:
            held.append(batch)
            if sum(len(b) for b in held) >= MESSAGE:
                yield from sent(pa.Table.from_batches(held), number)
                held, number = [], number + 1
        if held:
            yield from sent(pa.Table.from_batches(held), number)

    def sent(table: pa.Table, number: int) -> Iterator[pa.RecordBatch]:
        if not len(table):
            return
        prints = fingerprints(table.column("digest"))
        order = np.argsort(prints, kind="stable")
        prints, table = prints[order], table.take(pa.array(order))
        owner = ((prints >> np.uint64(32)) * np.uint64(owners)) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
        offsets = pa.array(np.append(starts, len(prints)), pa.int32())
        rows = pa.StructArray.from_arrays(
            [table.column(name).combine_chunks() for name in table.column_names], table.column_names
        )
        floors = [-(-(int(o) << 32) // owners) << 32 for o in owner[starts]]  # least value of each range
        coded = [
            golomb_encode(np.unique(part) - np.uint64(floor))
            for part, floor in zip(np.split(prints, starts[1:]), floors)
        ]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.full(len(starts), number)),
                pa.array(owner[starts].astype(np.int64)),
                pa.array(coded, pa.binary()),
                pa.ListArray.from_arrays(offsets, rows),
            ],
            ["message", "owner", "prints", "rows"],
        )

    row = digests.schema.simpleString()
    return digests.mapInArrow(send, f"message long, owner long, prints binary, rows array<{row}>")


def _answers(messages: DataFrame) -> DataFrame:
    """For each message and owner, one bit per fingerprint: do other messages have it too?"""

    def answer(table: pa.Table) -> pa.Table:
        prints = [golomb_decode(data) for data in table.column("prints").to_pylist()]
        values, counts = np.unique(np.concatenate(prints), return_counts=True)
        repeated = values[counts > 1]
        bitmaps = [np.packbits(np.isin(part, repeated)).tobytes() for part in prints]
        return table.select(["message", "owner"]).append_column("bitmap", pa.array(bitmaps, pa.binary()))

    return (
        messages.select("message", "owner", "prints")
        .groupBy("owner")
        .applyInArrow(answer, "message long, owner long, bitmap binary")
    )


def exact_duplicates(docs: DataFrame, owners: int | None = None) -> DataFrame:
    """Groups of documents whose texts are equal apart from ASCII white space.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (of equal
    texts the one with the most code points as written, then the smallest
    ``doc_id``), ``group_size``, ``kept`` and ``text_sha256`` of the text
    without white space.  A null text counts as empty, and all empty texts are
    equal.  Rows that repeat a ``doc_id`` with one text are equal documents of
    which every row has the same ``kept``.  Other columns are not used.
    ``owners`` is the number of fingerprint ranges (by default the session's
    shuffle partitions); one range must fit into a task's memory.
    """
    spark = docs.sparkSession
    owners = owners or int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce("text", F.lit(""))
    plain = F.translate(text, " \t\n\x0b\f\r", "")
    texts = docs.select("doc_id", F.char_length(text).cast("long").alias("points"), plain.alias("plain"))
    digests = texts.select("doc_id", "points", F.unhex(F.sha2("plain", 256)).alias("digest"))
    messages = stored(_messages(digests, owners), "fingerprints")
    names = [*digests.columns, "suspect"]

    def flagged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bitmap, rows in zip(batch.column("bitmap").to_pylist(), batch.column("rows")):
                rows = rows.values
                _, place, counts = np.unique(
                    fingerprints(rows.field("digest")), return_inverse=True, return_counts=True
                )
                elsewhere = np.unpackbits(np.frombuffer(bitmap, np.uint8), count=len(counts)).astype(bool)
                bits = (elsewhere | (counts > 1))[place]
                yield pa.RecordBatch.from_arrays([*rows.flatten(), pa.array(bits)], names)

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in digests.schema)
    marked = stored(
        messages.select("message", "owner", "rows")
        .join(_answers(messages), ["message", "owner"])
        .select("rows", "bitmap")
        .mapInArrow(flagged, f"{columns}, suspect boolean"),
        "marked",
    )
    suspects = marked.filter("suspect")
    best = F.max(F.struct("points", (-F.col("doc_id")).alias("minus_id")))
    # Not a semi-join: Spark would move that one below the filter, and shuffle all texts.
    groups = (
        likely_in(texts, suspects, "doc_id")
        .join(suspects.select("doc_id").distinct(), "doc_id")
        .groupBy("plain")
        .agg(best.alias("best"), F.count("*").alias("group_size"))
        .select(F.unhex(F.sha2("plain", 256)).alias("digest"), (-F.col("best.minus_id")).alias("keep_id"), "group_size")
    )
    same = suspects.join(groups, "digest").select("doc_id", "keep_id", "group_size", "digest")
    alone = marked.filter("not suspect").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest"
    )
    return same.union(alone).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
