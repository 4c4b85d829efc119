"""Token files compressed by Re-Pair, a grammar of repeated id pairs.

A shard holds consecutive documents.  Its frequent pairs of neighbouring
symbols are replaced by new symbols, again and again; the file keeps the rules,
the number of ids that each new symbol stands for, and per document the place
of its first symbol and id.  So one document, or a span of its ids, is decoded
without the rest of the shard.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.storage import scratch_path
from wayfare.llm.tokens import token_cache

_MAGIC = b"RPTOK1\0\0"
#: Ids per shard, about; a longer document is a shard of its own.
SHARD_IDS = 1_000_000


@dataclass
class Shard:
    """A compressed shard: symbols below ``base`` are ids, the others number the rules."""

    base: int
    rules: np.ndarray  # (n, 2): what each new symbol is replaced by
    lengths: np.ndarray  # ids that each new symbol stands for
    symbols: np.ndarray
    doc_ids: np.ndarray
    symbol_starts: np.ndarray  # one more than documents
    first_id: int  # ids in all shards before this one
    id_starts: np.ndarray  # one more than documents

    def to_bytes(self) -> bytes:
        arrays = [self.rules.astype("<u4"), self.lengths.astype("<u4"), self.symbols.astype("<u4"), self.doc_ids.astype("<i8")]
        arrays += [self.symbol_starts.astype("<u8"), self.id_starts.astype("<u8")]
        head = struct.pack("<8s5Q", _MAGIC, self.base, self.first_id, len(self.rules), len(self.symbols), len(self.doc_ids))
        return head + b"".join(array.tobytes() for array in arrays)

    @classmethod
    def from_bytes(cls, data: bytes) -> Shard:
        magic, base, first_id, rules, symbols, docs = struct.unpack_from("<8s5Q", data)
        if magic != _MAGIC:
            raise ValueError("not a token shard")
        at, found = 48, []
        kinds = ("<u4", 2 * rules), ("<u4", rules), ("<u4", symbols), ("<i8", docs), ("<u8", docs + 1), ("<u8", docs + 1)
        for kind, count in kinds:
            found.append(np.frombuffer(data, kind, count, at))
            at += found[-1].nbytes
        pairs, lengths, text, doc_ids, symbol_starts, id_starts = found
        return cls(base, pairs.reshape(-1, 2), lengths, text, doc_ids, symbol_starts, first_id, id_starts)

    def sizes(self, symbols: np.ndarray) -> np.ndarray:
        """How many ids each of ``symbols`` stands for."""
        sizes = np.ones(len(symbols), np.int64)
        new = symbols >= self.base
        sizes[new] = self.lengths[symbols[new] - self.base]
        return sizes

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that ``symbols`` stand for."""
        sizes = self.sizes(symbols)
        places = np.cumsum(sizes) - sizes
        out = np.empty(int(sizes.sum()), "<u4")
        while len(symbols):
            new = symbols >= self.base
            out[places[~new]] = symbols[~new]
            left, right = self.rules[symbols[new] - self.base].T
            places = np.concatenate((places[new], places[new] + self.sizes(left)))
            symbols = np.concatenate((left, right))
        return out

    def document(self, index: int, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Ids ``start`` to ``stop`` of a document, expanding only the symbols that cover them."""
        symbols = self.symbols[int(self.symbol_starts[index]) : int(self.symbol_starts[index + 1])]
        ends = np.cumsum(self.sizes(symbols))
        stop = int(ends[-1]) if stop is None and len(ends) else stop or 0
        low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
        skipped = int(ends[low - 1]) if low else 0
        return self.expand(symbols[low:high])[start - skipped : stop - skipped]


def frequent(pairs: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The values that occur ``least`` times or more in ``pairs``, their places there, and which value each place has."""
    def slots(values: np.ndarray) -> np.ndarray:
        return ((values * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)

    # Values are first counted by a 20-bit hash, so that only the few that may be frequent are sorted.
    hashed = slots(pairs)
    likely = np.flatnonzero((np.bincount(hashed, minlength=1 << 20) >= least)[hashed])
    found = pairs[likely]
    ordered = np.sort(found)
    heads = np.flatnonzero(np.diff(ordered, prepend=~ordered[:1]))
    values = ordered[heads[np.diff(heads, append=len(ordered)) >= least]]
    if not len(values):
        return values, likely[:0], likely[:0]
    # The hash also finds each place's value; only where two values share a hash are they searched.
    by_slot = np.zeros(1 << 20, np.int64)
    by_slot[slots(values)] = np.arange(len(values))
    which = by_slot[hashed[likely]]
    other = np.flatnonzero(values[which] != found)
    which[other] = np.minimum(np.searchsorted(values, found[other]), len(values) - 1)
    hit = values[which] == found
    return values, likely[hit], which[hit]


def repair(ids: np.ndarray, ends: np.ndarray, base: int, least: int = 16):
    """Replace pairs that occur ``least`` times or more, round by round, until there are none.

    ``ends`` marks the last id of each document; no rule reaches across it.
    Returns rules, their lengths, the symbols and the marks of the symbols.
    """
    symbols, last = ids.astype(np.uint32), ends.copy()
    rules, lengths = [np.empty((0, 2), np.uint32)], np.empty(0, np.int64)
    fresh = 0  # the first symbol of the round before
    while True:
        # A round leaves no frequent pair of older symbols, so only pairs with a new one are counted again.
        new = symbols >= fresh
        open_ = np.flatnonzero((new[:-1] | new[1:]) & ~last[:-1])
        pairs = symbols[open_].astype(np.uint64) << np.uint64(32) | symbols[open_ + 1]
        values, where, rule = frequent(pairs, least)
        if not len(values):
            break
        where = open_[where]
        # Of overlapping places every second one is taken, from the left.
        heads = np.flatnonzero(np.diff(where, prepend=-2) != 1)
        run = np.arange(len(where)) - np.repeat(heads, np.diff(np.append(heads, len(where))))
        where, rule = where[run % 2 == 0], rule[run % 2 == 0]
        made = np.stack((values >> np.uint64(32), values & np.uint64(0xFFFFFFFF)), 1).astype(np.uint32)
        sizes = np.ones((len(made), 2), np.int64)
        sizes[made >= base] = lengths[made[made >= base] - base]
        fresh = base + len(lengths)
        symbols[where] = fresh + rule
        last[where] |= last[where + 1]
        keep = np.ones(len(symbols), bool)
        keep[where + 1] = False
        symbols, last = symbols[keep], last[keep]
        rules.append(made)
        lengths = np.concatenate((lengths, sizes.sum(1)))
    return np.concatenate(rules), lengths, symbols, last


def make_shard(doc_ids: list[int], texts: list[bytes], first_id: int, base: int) -> Shard:
    """Compress the documents' ids, given as little-endian uint32 bytes of at least one id each."""
    ids = np.frombuffer(b"".join(texts), "<u4")
    id_ends = np.cumsum([len(text) // 4 for text in texts])
    ends = np.zeros(len(ids), bool)
    ends[id_ends - 1] = True
    rules, lengths, symbols, last = repair(ids, ends, base)
    starts = np.concatenate(([0], np.flatnonzero(last) + 1))
    id_starts = np.concatenate(([0], id_ends))
    return Shard(base, rules, lengths, symbols, np.array(doc_ids, np.int64), starts, first_id, id_starts)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, shard_ids: int = SHARD_IDS) -> None:
    """Encode all documents in ascending ``doc_id`` order and write them as compressed shards to ``path``.

    Every document ends in ``end_id``; a null or empty text is that id alone.
    The shards are rows of Parquet files: ``part`` and ``shard`` give their
    order, ``n_ids`` their length and ``data`` the shard.  Rows that repeat a
    ``doc_id`` are all written, next to each other.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, end = token_cache(tokenizer), np.array(end_id, "<u4").tobytes()
        base = cache.tokenizer.get_vocab_size() + 1
        part, number, first, size = TaskContext.get().partitionId(), 0, 0, 0
        doc_ids: list[int] = []
        texts: list[bytes] = []

        def shard() -> pa.RecordBatch:
            data = make_shard(doc_ids, texts, first, base).to_bytes()
            columns = [[part], [number], [size], [data]]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "shard", "n_ids", "data"])

        for batch in batches:
            encoded = cache.encode(batch.column("text").to_pylist())
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded):
                doc_ids.append(doc_id)
                texts.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= shard_ids:
                    yield shard()
                    number, first, size, doc_ids, texts = number + 1, first + size, 0, [], []
        if texts:
            yield shard()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(shards, "part long, shard long, n_ids long, data binary").write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files at ``path``: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it.
    """
    files = spark.read.parquet(path)
    # One row per written partition comes to the driver.
    sizes = files.groupBy("part").agg(F.sum("n_ids").alias("ids")).orderBy("part").collect()
    before = np.cumsum([0, *(row.ids for row in sizes)])
    firsts = spark.createDataFrame(
        [(row.part, int(first)) for row, first in zip(sizes, before)], "part long, first long"
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data in zip(batch.column("first").to_pylist(), batch.column("data").to_pylist()):
                shard = Shard.from_bytes(data)
                ids, starts = shard.expand(shard.symbols), shard.id_starts.astype(np.int64)
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts[:-1], starts[1:])]
                columns = shard.doc_ids, first + shard.first_id + starts[:-1], np.diff(starts), np.array(sums, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"]
                )

    kind = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return files.join(F.broadcast(firsts), "part").select("first", "data").mapInArrow(decode, kind)


def token_file_index(docs: DataFrame, tokenizer: str, path: str | None = None) -> DataFrame:
    """Write ``docs`` as token files, to a new folder in the shared folder by default, and list what they hold."""
    path = path or scratch_path(docs.sparkSession, "tokens")
    write_token_files(docs, path, tokenizer)
    return read_token_files(docs.sparkSession, path)
