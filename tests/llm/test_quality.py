"""Text measures against plain Python, and limits that follow their group."""

import random
import re
from collections import Counter

from wayfare.llm.quality import judge_quality, measures

WORD = r"[^\x20\x09-\x0D]+"


def plain_measures(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    symbols = sum(text.count(c) for c in "#*$%&|<>") if words else 0
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside), len(lines)


def test_measures_equal_plain_python():
    draw = random.Random(8)
    texts = [None, "", " \n", "a", "a b c a b c", "A b c a b c", "é　ü x", "x\ny\n x\nx\n\n", "a a a a", "#" * 9000]
    texts += ["".join(draw.choices("ab# \nB\té", k=draw.randint(1, 60))) for _ in range(500)]
    for text in texts:
        assert measures(None if text is None else text.encode()) == plain_measures(text), text


def test_limits_follow_language_and_source(spark):
    draw = random.Random(2)

    def text(symbol_share, words=80):
        return " ".join(f"w{draw.randrange(9999)}" + "#" * (draw.random() < symbol_share) for _ in range(words))

    docs = [(i, text(0.02), "en", "plain") for i in range(200)]
    docs += [(1000 + i, text(0.3 + 0.3 * (i % 2)), "en", "code") for i in range(200)]
    odd = [(2000, text(0.9), "en", "plain"), (2001, text(0.6), "en", "code"), (2002, None, None, None)]
    odd += [(2003, text(0.02), None, "new"), (2004, text(0.9), None, "new"), (2005, "same words here " * 40, "en", "code")]
    frame = spark.createDataFrame([(*d, 1) for d in docs + odd], "doc_id long, text string, lang string, source string, n long")
    rows = {row.doc_id: row for row in judge_quality(frame.repartition(3)).collect()}
    assert len(rows) == len(docs + odd)
    assert all(rows[doc_id].kept for doc_id, *_ in docs)
    assert [rows[2000 + i].kept for i in range(6)] == [False, True, False, True, True, False]
    assert [rows[2000 + i].base_failed for i in range(6)] == [False, False, True, False, False, True]
    assert judge_quality(frame.limit(0)).collect() == []


def test_junk_does_not_lift_the_limits_of_its_source(spark):
    draw = random.Random(5)

    def text(mark="", length=5):
        return " ".join("".join(draw.choices("abcdefgh", k=length)) + mark for _ in range(80))

    # Deliberately corrupted texts, made up for the test: a third of one source, most of another.
    docs = [(i, text("#" if i % 3 == 0 else ""), "en", "third") for i in range(150)]
    docs += [(1000 + i, text("" if i % 5 == 0 else "#$%"), "en", "most") for i in range(150)]
    docs += [(2000 + i, text(), "en", "clean") for i in range(60)] + [(3000, text(length=11), "en", "clean")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string")
    kept = {row.doc_id for row in judge_quality(frame).filter("kept").collect()}
    assert kept == {doc_id for doc_id, words, *_ in docs if "#" not in words and doc_id != 3000}
