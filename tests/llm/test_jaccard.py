"""Similar-document groups against a comparison of all pairs."""

import random
import re

import numpy as np

from wayfare.llm import components, jaccard
from wayfare.llm.jaccard import linkable, shared_blocks, similar_documents, size_bands, sketch_keys
from wayfare.llm.shingles import mixed, shingle_set

WORDS = [f"w{i}" for i in range(400)]


def brute(docs, width, percent):
    """Component and set size per doc_id, from plain Python sets and all pairs."""
    sets = {}
    for doc_id, text in docs:
        for gap in "\t\n\v\f\r":
            text = (text or "").replace(gap, " ")
        words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text).split(" ") if w]
        span = min(width, len(words))
        sets[doc_id] = {tuple(words[i : i + span]) for i in range(len(words) - span + 1)} if words else set()
    low = {doc_id: doc_id for doc_id in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                union = len(sets[a]) + len(sets[b]) - both
                if union and 100 * both >= percent * union and low[a] != low[b]:
                    low[a] = low[b] = min(low[a], low[b])
                    changed = True
    return {doc_id: (len(found), low[doc_id]) for doc_id, found in sets.items()}


def edited(draw, words, edits):
    words = list(words)
    for _ in range(edits):
        at = draw.randrange(len(words))
        words[at : at + draw.randint(0, 1)] = [draw.choice(WORDS)]
    return words


def corpus(seed):
    draw = random.Random(seed)
    texts = [None, "", " \t\n", "one", "One\vtwo", "one two", "ONE  TWO\n", "é É", "É é"]
    for size in (5, 12, 40, 90, 200, 600):
        base = draw.choices(WORDS, k=size)
        texts += [" ".join(edited(draw, base, edits)) for edits in range(0, max(2, size // 8)) for _ in range(2)]
        chain = base
        for _ in range(6):  # each text is close to the one before it only
            chain = edited(draw, chain, max(1, size // 50))
            texts.append("\n".join(chain))
    return [(i * 3 % 1009, text) for i, text in enumerate(texts)]


def test_groups_equal_all_pairs(spark, monkeypatch):
    docs = corpus(1)
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    for width, percent, task in ((4, 85, 2_000_000), (5, 80, 3_000)):
        monkeypatch.setattr(jaccard, "TASK_SHINGLES", task)
        rows = similar_documents(frame, width, percent).collect()
        assert {row.doc_id: (row.n_shingles, row.component_id) for row in rows} == brute(docs, width, percent)
        assert len(rows) == len(docs)


def test_empty_table_and_extra_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, node string, label int")
    assert similar_documents(empty).collect() == []
    odd = spark.createDataFrame([(1, None, "x"), (2, None, "x")], "doc_id long, text string, component_id string")
    assert sorted(map(tuple, similar_documents(odd).collect())) == [(1, 0, 1), (2, 0, 2)]


def test_linked_sets_share_a_key():
    draw = np.random.default_rng(5)
    for percent in (80, 85):
        bounds = size_bands(percent)
        for size in [*range(5, 60), 300, 3000]:
            base = mixed(draw.integers(0, 2**63, size, np.uint64))
            for _ in range(5):
                grown = mixed(draw.integers(0, 2**63, draw.integers(0, size // 8 + 2), np.uint64))
                other = np.sort(np.concatenate((base[draw.integers(0, size // 12 + 1) :], grown)))
                both = len(np.intersect1d(base, other))
                if len(base) != both and 100 * both >= percent * (len(base) + len(other) - both):
                    (keys, least), (others, most) = (sketch_keys(np.sort(found), percent, bounds) for found in (base, other))
                    assert len(np.intersect1d(keys, others)) >= max(least, most) > 0


def test_shingles_ignore_gaps_and_ascii_case():
    assert np.array_equal(shingle_set(b"A b\tC d e", 4), shingle_set(b"  a B c\n\nD e ", 4))
    assert len(shingle_set(b"a b c", 4)) == 1
    assert not np.array_equal(shingle_set(b"ab c", 4), shingle_set(b"a bc", 4))
    assert len(shingle_set(b"x" * 200_000, 4)) == 1


def test_only_similar_sets_share_sketch_blocks():
    draw = np.random.default_rng(4)
    bounds = size_bands(80)
    for size in (100, 150, 300, 900):
        sets = [np.unique(draw.integers(0, 2**64, size, np.uint64)) for _ in range(40)]
        keys = np.concatenate([np.unique(sketch_keys(found, 80, bounds)[0]) for found in sets])
        assert len(np.unique(keys)) == len(keys)
        for found in sets:
            changed = size // 9  # (size - changed) / (size + changed) is 80 % or more
            other = np.unique(np.concatenate((found[changed:], draw.integers(0, 2**64, changed, np.uint64))))
            assert len(np.intersect1d(sketch_keys(found, 80, bounds)[0], sketch_keys(other, 80, bounds)[0]))


def test_a_common_phrase_joins_no_texts(spark):
    """Texts of their own words around one shared line keep no block in common, near copies keep theirs."""
    draw = random.Random(3)
    line = " ".join(f"common{i}" for i in range(14))
    texts = [" ".join(f"{i}x{draw.random()}" for _ in range(draw.randrange(150, 300))) + " " + line for i in range(300)]
    texts += [texts[0] + " more", texts[1][5:]]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    shared = shared_blocks(frame, 5, 80)
    assert shared.select("node").distinct().count() > 50
    assert linkable(shared).select("node").distinct().count() <= 6
    groups = {r.doc_id: r.component_id for r in similar_documents(frame).collect()}
    assert {a: b for a, b in groups.items() if a != b} == {300: 0, 301: 1}


def test_node_tables_are_not_built_in_the_driver(spark, monkeypatch):
    """However small a stored table looks, only the filter of fixed size is broadcast before a result is stored."""
    joined = []

    def recorded(df, name, stored=jaccard.stored):
        joined.extend(re.findall(r"(\w+Join) \[(\w+?)#", df._jdf.queryExecution().executedPlan().toString()))
        return stored(df, name)

    monkeypatch.setattr(jaccard, "stored", recorded)
    monkeypatch.setattr(components, "stored", recorded)
    draw = random.Random(3)
    texts = [" ".join(draw.choices(WORDS, k=120)) for _ in range(20)]
    rows = [(i, texts[i % 20] + (" end" if i >= 20 else "")) for i in range(40)]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85)
    assert {row.doc_id: row.component_id for row in found.collect()} == {i: i % 20 for i in range(40)}
    assert ("SortMergeJoin", "a") in joined
    assert {key for kind, key in joined if kind.startswith("Broadcast")} == {"_word"}
