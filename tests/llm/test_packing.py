"""Packed sequences hold every token once and stay within every capacity."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from wayfare.llm.packing import Capacity, best_fit, pack_documents
from wayfare.llm.tokens import tokenizer_file

FILE = "word_bpe_49k.json"
pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder")


def test_pieces_are_whole_and_gapless(spark):
    texts = [None, "", "  ", "a", "Hello <|endoftext|> world's\t3.14 é é ́x", "n\n" * 3000, "one two " * 40]
    docs = [(i, t) for i, t in enumerate(texts * 3)]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, piece int").repartition(3)
    rows = pack_documents(frame, tokenizer_file(FILE), capacity=Capacity(tokens=256), lot=10).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file(FILE))
    got = {}
    for row in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        got.setdefault(row.doc_id, []).append((row.piece, row.start, row.length, row.ids_crc32))
    for doc_id, text in docs:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        cuts = range(0, len(ids), 256)
        parts = [(k, i, len(ids[i : i + 256]), zlib.crc32(ids[i : i + 256].tobytes())) for k, i in enumerate(cuts)]
        assert got[doc_id] == parts
    ends = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 256
    assert pack_documents(frame.limit(0), tokenizer_file(FILE)).collect() == []


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_respects_every_capacity(rule):
    lengths = np.sort(np.random.default_rng(2).integers(1, 101, 3000))[::-1]
    capacity = Capacity(100, 4, 10_000, (1.0, 0.2, 0.2), rule)
    bins = best_fit(lengths, capacity)
    assert np.bincount(bins, lengths).max() <= 100
    assert np.bincount(bins).max() <= 4
    assert np.bincount(bins, lengths.astype(float) ** 2).max() <= 10_000
    assert len(bins) == len(lengths)


def test_best_fit_is_nearly_full():
    lengths = np.sort(np.random.default_rng(2).integers(1, 1500, 4000))[::-1]
    assert best_fit(lengths, Capacity()).max() + 1 <= -(-lengths.sum() // 2048) * 1.01
