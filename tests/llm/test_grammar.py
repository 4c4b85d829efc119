"""Compressed token files give back every id, whole or in part."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from wayfare.llm.grammar import Shard, make_shard, read_token_files, write_token_files
from wayfare.llm.tokens import TokenCache, tokenizer_file


def test_shard_round_trip_and_random_access():
    draw = np.random.default_rng(4)
    phrase = draw.integers(0, 50, 12)
    docs = [draw.integers(0, 50, n) for n in (1, 2, 3000)] + [np.tile(phrase, 200), np.zeros(501, int), np.zeros(1, int)]
    shard = make_shard([5, 6, 7, 8, 9, 9], [d.astype("<u4").tobytes() for d in docs], 0, 50)
    assert len(shard.symbols) < 3000 + 2900 / 4  # the random document does not shrink
    shard = Shard.from_bytes(shard.to_bytes())
    for index, doc in enumerate(docs):
        assert np.array_equal(shard.document(index), doc)
        for start, stop in ((0, 1), (len(doc) // 3, len(doc) // 2), (len(doc) - 1, len(doc)), (3, 3)):
            assert np.array_equal(shard.document(index, start, stop), doc[start:stop])
    with pytest.raises(ValueError):
        Shard.from_bytes(bytes(100))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder")
def test_files_hold_all_documents_in_order(spark, scratch_dir):
    path = tokenizer_file("word_bpe_49k.json")
    texts = [None, "", "the same line\n" * 300, "Ünïcode wörds, 123!", "x"] * 20
    docs = [(i * 37 % 101, text) for i, text in enumerate(texts)]
    frame = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, part int").repartition(4)
    write_token_files(frame, f"{scratch_dir}/tokens", path, shard_ids=2000)
    tokenizer, start, expected = Tokenizer.from_file(path), 0, []
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, read_token_files(spark, f"{scratch_dir}/tokens").collect())) == expected
    write_token_files(frame.limit(0), f"{scratch_dir}/none", path)
    assert read_token_files(spark, f"{scratch_dir}/none").collect() == []


def test_many_copies_shrink_to_long_symbols():
    doc = np.random.default_rng(5).integers(0, 5000, 700).astype("<u4")
    shard = make_shard(list(range(64)), [doc.tobytes()] * 64, 0, 5000)
    assert shard.lengths.max() > 8 and len(shard.symbols) < 64 * 700 / 100
    pairs = Counter(
        pair
        for a, b in zip(shard.symbol_starts[:-1].tolist(), shard.symbol_starts[1:].tolist())
        for pair in zip(shard.symbols[a : b - 1].tolist(), shard.symbols[a + 1 : b].tolist())
    )
    assert max(pairs.values(), default=0) < 16
    assert np.array_equal(shard.document(63), doc) and np.array_equal(shard.document(5, 100, 300), doc[100:300])


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder")
def test_cached_words_encode_like_whole_texts():
    cache = TokenCache(tokenizer_file("word_bpe_49k.json"))
    # Odd spellings, made up to cover case, punctuation, digits and letters outside Latin-1.
    texts = ["ÀÉ., Straße! İSTANBUL ΣΑΣ Σ. 0 a0 0a it's. a.'s can't, .. . , ,a e ́x", "<|endoftext|>. a<|endoftext|>b", "ÿ! Ÿ µ ª× x÷.", "Word word. WORD, 'word"]
    for text, ids in zip(texts * 2, cache.encode(texts) + cache.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == cache.tokenizer.encode(text, add_special_tokens=False).ids
