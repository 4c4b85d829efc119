"""Packing of tokenised documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared piece lengths, as attention stays within a document).  Pieces are
placed in order of falling length, each into the open sequence that it fits
best among those with room for it under every capacity.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.llm.tokens import token_cache

#: Documents that are packed together.  Each such lot leaves a few sequences part full.
LOT = 16_384


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds, and how its residual capacities are weighed.

    ``rule`` is ``norm`` (take the sequence whose residuals after the piece are
    smallest) or ``dot`` (take the one whose residuals have the largest
    weighted dot product with the piece's demand, both as shares of capacity).
    """

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.0, 0.0)
    rule: str = "norm"

    def __post_init__(self):
        if self.rule not in ("norm", "dot"):
            raise ValueError(f"unknown rule {self.rule!r}")
        if self.documents < 1 or self.attention < self.tokens**2:
            raise ValueError("a sequence must have room for one piece of its full length")


def best_fit(lengths: np.ndarray, capacity: Capacity) -> np.ndarray:
    """The sequence number of each piece; ``lengths`` must not rise."""
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    weights = np.array(capacity.weights, float)
    bins = np.empty(len(lengths), np.int64)
    full = int(np.searchsorted(-lengths, 1 - capacity.tokens))  # pieces that fill a sequence alone
    bins[:full] = np.arange(full)
    room = np.tile(limits, (len(lengths) - full + 1, 1))  # one row per sequence, opened or not
    used = 0
    for i in range(full, len(lengths)):
        demand = np.array([lengths[i], 1.0, float(lengths[i]) ** 2])
        left = room[:used] - demand
        if capacity.rule == "norm":
            score = ((left / limits) ** 2) @ weights
        else:
            score = -((room[:used] / limits) @ (weights * demand / limits))
        score[(left < 0).any(axis=1)] = np.inf
        best = int(score.argmin()) if used else 0
        if not used or score[best] == np.inf:
            best = used
            used += 1
        room[best] -= demand
        bins[i] = full + best
    return bins


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, longest: int) -> DataFrame:
    """Every document's ids and an end id, cut into pieces of at most ``longest`` ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, end = token_cache(tokenizer), np.array(end_id, "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), cache.encode(batch.column("text").to_pylist())):
                ids += end
                for piece, start in enumerate(range(0, len(ids), 4 * longest)):
                    part = ids[start : start + 4 * longest]
                    rows.append((doc_id, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            kinds = [batch.column("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    )


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: Capacity = Capacity(), lot: int = LOT
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity``.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (ids of the
    document before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset`` (its place in the sequence).  Only documents longer than a
    sequence are cut.  A null or empty text is its end id alone; repeated rows
    are packed as often as they occur; columns besides ``doc_id`` and ``text``
    are not used.  Pieces are dealt out by hash into lots of about ``lot``
    documents, so every task has the same mixture of lengths whatever one
    document or source contributes.
    """
    pieces = token_pieces(docs, tokenizer, end_id, capacity.tokens)
    lots = -(-max(docs.count(), 1) // lot)

    def place(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        bins = best_fit(frame["length"].to_numpy(), capacity)
        frame["sequence_id"] = frame["lot"] * 2**32 + bins
        frame["offset"] = frame.groupby(bins)["length"].cumsum() - frame["length"]
        return frame.drop(columns="lot")

    schema = f"{pieces.schema.simpleString()[7:-1].replace(':', ' ')}, sequence_id long, offset long"
    return (
        pieces.withColumn("lot", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(lots))).groupBy("lot").applyInPandas(place, schema)
    )
