"""Quality rules whose thresholds adapt to each language and source.

Fixed base rules reject very short and very repetitive texts.  The other
limits come from the corpus: mergeable quantile sketches (KLL) of each measure
per language and source, from which an upper fence is read; documents are then
joined with their group's fences.  The fences rest on the lower half of a group,
so junk in up to half of its documents does not lift them out of reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.llm.shingles import windows, word_hashes
from wayfare.llm.storage import stored

_SYMBOLS = b"#*$%&|<>"
_GAPS = b" \t\n\x0b\x0c\r"

#: Measures in parts per thousand: how far above the usual value a limit lies at least.
MEASURES = {
    "symbols": ("1000 * n_symbols div greatest(n_words, 1)", 80),
    "dup_lines": ("1000 * n_dup_lines div greatest(n_lines, 1)", 400),
    "repeats": ("1000 * n_repeat_words div greatest(n_words, 1)", 400),
    "word_length": ("1000 * word_chars div greatest(n_words, 1)", 3_000),
}
#: Symbols per thousand words that no group's limit exceeds, even if most of its documents do.
MOST_SYMBOLS = 2_000
#: Documents of a group below which the whole corpus sets the limits.
LEAST_GROUP = 30


def measures(text: bytes | None) -> tuple[int, int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines, repeated words and lines with a word.

    Words are runs of characters other than ASCII white space.  A repeated
    line equals an earlier one; repeated words lie in windows of three words
    that occur twice or more.
    """
    text = text or b""
    words = word_hashes(text) if text else np.empty(0, np.uint64)
    if not len(words):
        return 0, 0, 0, 0, 0, 0
    chars = len(text.translate(None, _GAPS + bytes(range(0x80, 0xC0))))  # continuation bytes start no character
    symbols = len(text) - len(text.translate(None, _SYMBOLS))
    lines = [line for line in text.split(b"\n") if line.translate(None, _GAPS)]
    found = exact_windows(text, words)
    return len(words), chars, symbols, len(lines) - len(set(lines)), found, len(lines)


def exact_windows(text: bytes, folded: np.ndarray) -> int:
    """How many words lie in a window of three words that the text holds more than once.

    ``folded`` are the words' hashes without regard to case; only if those
    repeat are the words themselves compared.
    """
    if len(folded) < 4 or len(np.unique(windows(folded, 3))) == len(folded) - 2:
        return 0
    number: dict[bytes, int] = {}
    words = np.array([number.setdefault(word, len(number)) for word in text.split()], np.int64)
    _, code = np.unique(words[:-2] * len(number) + words[1:-1], return_inverse=True)
    _, code, counts = np.unique(code * len(number) + words[2:], return_inverse=True, return_counts=True)
    again = counts[code] > 1
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[shift : shift + len(again)] |= again
    return int(inside.sum())


def document_measures(docs: DataFrame) -> DataFrame:
    """The measures of every whole text, with its language and source."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measures(text) for text in batch.column("text").cast(pa.binary()).to_pylist()]
            values = np.array(found, np.int64).reshape(-1, len(names)).T
            kept = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in kept), *map(pa.array, values)], [*kept, *names]
            )

    keys = docs.select("doc_id", F.col("lang").cast("string"), F.col("source").cast("string"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    longs = ", ".join(f"{name} long" for name in names)
    return keys.mapInArrow(measure, f"doc_id {kind}, lang string, source string, {longs}")


def fences(measured: DataFrame) -> DataFrame:
    """Per language and source, the upper limit of each measure.

    The limit lies four times as far above the median as that lies above the
    10 % quantile, but at least the measure's own distance above it.  The row
    without a language and source, ``whole``, holds those of the corpus.  They
    start from the 75 % quantile, as the corpus mixes groups of different kinds.
    """
    sketches = measured.filter("n_words > 0").groupBy("lang", "source").agg(
        F.count("*").alias("n"),
        *(F.kll_sketch_agg_bigint(F.expr(value)).alias(name) for name, (value, _) in MEASURES.items()),
    )
    merged = sketches.agg(F.sum("n").alias("n"), *(F.kll_merge_agg_bigint(name).alias(name) for name in MEASURES))

    def limits(sketched: DataFrame, usual: float, *keys: str) -> DataFrame:
        columns = []
        for name, (_, least) in MEASURES.items():
            low, middle = (F.kll_sketch_get_quantile_bigint(name, F.lit(q)) for q in (0.1, usual))
            limit = middle + F.greatest(4 * (middle - low), F.lit(least))
            columns.append((F.least(limit, F.lit(MOST_SYMBOLS)) if name == "symbols" else limit).alias(name))
        return sketched.select(*keys, *columns)

    own = limits(sketches.filter(F.col("n") >= LEAST_GROUP), 0.5, "lang", "source").withColumn("whole", F.lit(False))
    whole = limits(merged.filter("n > 0"), 0.75).select(
        F.lit(None).cast("string").alias("lang"), F.lit(None).cast("string").alias("source"), "*", F.lit(True).alias("whole")
    )
    return own.unionByName(whole)


def judge_quality(docs: DataFrame) -> DataFrame:
    """Measures and verdict for every row of ``docs(doc_id, text, lang, source)``.

    ``base_failed`` marks texts of fewer than 50 words, or with more than half
    of the words in repeated windows.  ``kept`` is false for these and for
    documents above a limit of their language and source.  A null language or
    source forms a group like any other; null and blank texts have no words
    and fail.
    """
    measured = stored(document_measures(docs), "measures")
    limits = stored(fences(measured), "fences")
    whole = limits.filter("whole").first() or {name: least for name, (_, least) in MEASURES.items()}
    own = limits.filter("not whole").select("lang", "source", *(F.col(name).alias(f"most_{name}") for name in MEASURES))
    within = F.lit(True)
    for name, (value, _) in MEASURES.items():
        within &= F.expr(value) <= F.coalesce(f"most_{name}", F.lit(whole[name]))
    same = F.col("all.lang").eqNullSafe(F.col("own.lang")) & F.col("all.source").eqNullSafe(F.col("own.source"))
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return (
        measured.alias("all")
        .join(own.alias("own"), same, "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & within)
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
        )
    )
