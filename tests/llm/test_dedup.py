"""Exact duplicates against plain grouping, and the fingerprint code's round trip."""

import hashlib
import random

import numpy as np

from wayfare.llm.dedup import exact_duplicates, golomb_decode, golomb_encode

GAPS = str.maketrans("", "", " \t\n\v\f\r")


def expected(docs):
    groups = {}
    for doc_id, text in docs:
        groups.setdefault((text or "").translate(GAPS), []).append((-len(text or ""), doc_id))
    return sorted(
        (doc_id, min(rows)[1], len(rows), doc_id == min(rows)[1], hashlib.sha256(plain.encode()).hexdigest())
        for plain, rows in groups.items()
        for _, doc_id in rows
    )


def test_groups_equal_plain_grouping(spark):
    draw = random.Random(3)
    texts = [None, "", " \n", " ", "a b", "ab ", "AB", "é\r\n", "é", "x" * 50_000, " " + "x" * 50_000]
    texts += ["".join(draw.choices("ab \n", k=draw.randint(0, 6))) for _ in range(400)] + ["hot copy"] * 300
    docs = [(i * 7 % 10_007 - 50, text) for i, text in enumerate(texts)]
    frame = spark.createDataFrame([(*row, "s") for row in docs], "doc_id long, text string, digest string")
    for owners in (None, 1, 3):
        rows = exact_duplicates(frame.repartition(6), owners).collect()
        assert sorted(map(tuple, rows)) == expected(docs)


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_golomb_round_trip():
    draw = np.random.default_rng(1)
    for count in (0, 1, 2, 9, 5000):
        for top in (1, 50, 2**40, 2**64 - 1):
            values = np.sort(draw.integers(0, top, count, np.uint64, endpoint=True))
            assert np.array_equal(golomb_decode(golomb_encode(values)), values)
    values = np.sort(draw.integers(0, 2**64, 100_000, np.uint64))
    assert len(golomb_encode(values)) < 100_000 * (64 - 16 + 2) / 8


def test_only_suspects_texts_are_shuffled(spark):
    """The filter that drops the other texts comes before the join that shuffles them."""
    docs = spark.createDataFrame([(i, f"text {i // 2 * 2 if i > 90 else i}") for i in range(100)], "doc_id long, text string")
    plan = exact_duplicates(docs)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan[: plan.index("translate(")].split("\n") if "Join" in line]
    assert "_word" in joins[-1]
