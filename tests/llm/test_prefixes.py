"""The prefix tree against plain grouping of every prefix, and the trie's search."""

import hashlib
import random

import pytest

from wayfare.llm.prefixes import HELD_TURNS, gathered_turns, prefix_tree, two_fattest

SCHEMA = "conv_id long, turns array<struct<role string, text string>>, depth string"


def expected(conversations):
    members = {}
    for conv_id, turns in conversations:
        turns = tuple((role or "", text or "") for role, text in turns or ())
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append((conv_id, len(turns)))
    children, leaves, saved = {}, {}, {}
    for node in members:
        if node:
            children[node[:-1]] = children.get(node[:-1], 0) + 1
    for node, found in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] = leaves.get(node[:depth], 0) + (node not in children)
            own = (len(found) - 1) * len(node[-1][1]) if node else 0
            saved[node[:depth]] = saved.get(node[:depth], 0) + own
    rows = []
    for node, found in members.items():
        ends = ",".join(str(conv_id) for conv_id, length in sorted(found) if length == len(node))
        parent = min(members[node[:-1]])[0] if node else None
        rows.append((
            min(found)[0], len(node), parent, len(found), children.get(node, 0), leaves[node], saved[node],
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("held", [HELD_TURNS, 20])
def test_equals_plain_grouping(spark, held):
    draw = random.Random(2)
    # Made-up turns.
    turns = [("user", "hi"), ("user", "é" * 30), ("assistant", "hi"), (None, None), ("", ""), ("userh", "i"), ("user", None)]
    found = [(i * 7 % 501 - 9, draw.choices(turns[: draw.choice([2, 7])], k=draw.randrange(9))) for i in range(400)]
    found += [(1000, None), (1001, []), (1002, [("user", "x")] * 3000), (1003, [("user", "x")] * 2999 + [("user", "y")])]
    found += [(2000 + i, [("user", "hot"), ("assistant", str(i % 3))]) for i in range(300)]
    frame = spark.createDataFrame([(*row, "x") for row in found], SCHEMA).repartition(5)
    short = [row for row in found if len(row[1] or ()) < 100]
    small = spark.createDataFrame([(*row, "x") for row in short], SCHEMA).repartition(5)
    assert sorted((tuple(row) for row in prefix_tree(small, held).collect()), key=repr) == expected(short)
    rows = prefix_tree(frame, held).filter("depth in (2998, 2999, 3000)").collect()
    assert {(r.conv_id, r.depth, r.n_convs, r.n_leaves, r.saved_tokens) for r in rows} == {
        (1002, 2998, 2, 2, 2), (1002, 2999, 2, 2, 1), (1002, 3000, 1, 1, 0), (1003, 3000, 1, 1, 0)
    }


def test_gathered_turns_follow_their_order(spark):
    rows = [(1, 2, "b", "2"), (1, None, "a", "0"), (1, 1, None, "1"), (2, 0, None, None), (None, 0, "a", "b")]
    found = gathered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in found.collect()} == {
        1: [("a", "0"), (None, "1"), ("b", "2")], 2: [(None, None)]
    }


def test_empty_table(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).collect() == []


def test_two_fattest():
    for high in range(1, 70):
        for low in range(high):
            best = max(range(low + 1, high + 1), key=lambda i: i & -i)
            assert two_fattest(low, high) == best
