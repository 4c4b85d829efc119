"""Dropped lines against a plain count over all documents, and the levels of the index."""

import random

import pytest

from wayfare.llm.lines import LineRuns, drop_repeated_lines


def expected(docs, shortest, least):
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\v\f\r"))

    holders = {}
    for row, (doc_id, text) in enumerate(docs):
        for line in set(map(key, (text or "").split("\n"))) if doc_id is not None else ():
            if len(line) >= shortest:
                holders.setdefault(line, []).append(doc_id)
    found = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [
            line for line in lines
            if doc_id is None or len(holders.get(key(line), ())) < least or max(holders[key(line)]) == doc_id
        ]
        found.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(found, key=repr)


@pytest.mark.parametrize("batches", [1, 4, 9])
def test_drops_what_a_plain_count_drops(spark, batches):
    draw = random.Random(5)
    lines = ["é" * 6, "É" * 6, "ab cd ef", " AB cd EF\r", "ab cd ef\t", "short", "", "ÀÀÀÀÀ", "ÀÀÀÀÀÀ", "x" * 30_000]
    texts = ["\n".join(draw.choices(lines + [f"line no {i}"], k=draw.randrange(9))) for i in range(150)]
    texts += [None, "", "\n", "\n\n", "ab cd ef"] + ["hot line\nown"] * 60
    docs = [(i * 13 % 1009 - 40, text) for i, text in enumerate(texts)]
    docs += docs[:7] + [(None, "ab cd ef\nhot line"), (None, None), (2_000, "ab cd ef\nab cd ef")]
    frame = spark.createDataFrame([(*row, "s") for row in docs], "doc_id long, text string, line string")
    rows = drop_repeated_lines(frame.repartition(5), shortest=6, documents=5, batches=batches).collect()
    assert sorted(map(tuple, rows), key=repr) == expected(docs, 6, 5)


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_runs_are_disjoint_and_merge_into_levels(spark):
    runs = LineRuns(spark, fanout=2)
    for batch in range(5):
        lines = [(bytes([i]), 100 - batch) for i in range(batch, batch + 3)]
        runs.add(spark.createDataFrame(lines, "line binary, doc_id long"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    held = [row.line for run in runs.runs for row in run.collect()]
    assert sorted(held) == sorted(set(held)) and len(held) == 7
    assert {(bytes(r.line), r.holder) for r in runs.frequent(3).collect()} == {(bytes([i]), 102 - i) for i in (2, 3, 4)}
    plan = runs.runs[0].join(runs.runs[1].select("line"), "line", "left_anti")
    assert "Exchange" not in plan._jdf.queryExecution().executedPlan().toString().replace("BroadcastExchange", "")
    runs.close()
