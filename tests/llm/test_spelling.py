"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from wayfare.llm.spelling import spelling_variants

SCHEMA = "doc_id long, text string, word string"


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts, shortest, least, factor):
    words = Counter()
    for text in texts:
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        words.update(w for w in re.findall("[a-zÀ-ÿ]+", lowered) if len(w) >= shortest)
    words = {w: n for w, n in words.items() if n >= least}
    forms, rows = {}, []
    for word, n in words.items():
        near = sorted((-words[other], other) for other in words if one_edit(word, other))
        if near and -near[0][0] >= factor * n:
            forms[word] = near[0][1]
        rows.append((word, forms.get(word), n, len(near), words.get(forms.get(word))))
    for i, (word, form, *rest) in enumerate(rows):
        root = word
        while root in forms:
            root = forms[root]
        rows[i] = (word, form, root, *rest)
    return sorted(rows)


@pytest.mark.parametrize("index_words", [4096, 40])
def test_equals_all_pairs(spark, index_words):
    draw = random.Random(7)
    base = ["".join(draw.choices("abé÷", k=draw.randrange(4, 9))) for _ in range(250)]
    base += ["aaaaaa", "aaaaaaa", "aaaaaaaa", "z" * 3000, "z" * 3001, "Écoles", "écoles"]
    texts = [" ".join([word] * draw.choice([1, 2, 3, 11, 60])) for word in base]
    texts += [None, "", "...", "ABBA-abbaab_ABBAAB", texts[0], texts[0]]
    frame = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], SCHEMA).repartition(4)
    rows = spelling_variants(frame, shortest=4, least=2, factor=5, index_words=index_words).collect()
    assert sorted(map(tuple, rows)) == expected(texts, 4, 2, 5)
    assert max(row.n_near for row in rows) > 3 and any(row.root != row.form for row in rows if row.form)


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).collect() == []
