"""Language identification with averaged embeddings of hashed subwords.

A text is the mean of the embeddings of its byte n-grams, followed by a linear
softmax.  The model is trained in numpy on a bounded sample of labelled rows
and applied to every whole text.  A held-back part of the sample calibrates the
probabilities (temperature scaling) and sets the score below which a
prediction is rejected.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Labelled rows that training uses at most, chosen by hash.
SAMPLE = 4000
_BUCKET_BITS = 16
_WIDTHS = (2, 3, 4)
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[:65] = True  # digits, punctuation and gaps all count as one blank
_SPACE[[*range(91, 97), *range(123, 128)]] = True


def subwords(text: bytes) -> np.ndarray:
    """Bucket numbers of the n-grams over the text's letters, runs of others being one blank."""
    data = _FOLD[np.frombuffer(text, np.uint8)]
    blank = _SPACE[data]
    data = np.where(blank, np.uint8(32), data)[~(blank & np.concatenate(([False], blank[:-1])))]
    data = data.astype(np.uint32)
    grams = []
    for width in _WIDTHS:
        count = len(data) - width + 1
        if count > 0:
            code = np.full(count, width, np.uint32)
            for shift in range(width):
                code = code * np.uint32(0x01000193) ^ data[shift : shift + count]
            grams.append(code * np.uint32(0x9E3779B1) >> np.uint32(32 - _BUCKET_BITS))
    return np.concatenate(grams) if grams else np.empty(0, np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Embeddings already multiplied by the softmax weights: one row per language, one logit per bucket."""

    languages: tuple[str, ...]
    logits: np.ndarray
    bias: np.ndarray
    temperature: float
    least_score: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its probability; ``und`` and 0 without any letter."""
        if not text or not any(map(str.isalpha, text)) or not self.languages:
            return "und", 0.0
        grams = subwords(text.encode("utf-8", "surrogatepass"))
        total = np.array([row.take(grams).sum(dtype=float) for row in self.logits])
        shares = softmax((total / max(len(grams), 1) + self.bias) / self.temperature)
        best = int(shares.argmax())
        return self.languages[best], float(shares[best])


def softmax(values: np.ndarray) -> np.ndarray:
    powers = np.exp(values - values.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)


def train(
    texts: list[str], labels: list[str], width: int = 16, epochs: int = 6, rate: float = 20.0, reject: float = 0.001
) -> LanguageModel:
    """Fit embeddings and softmax by stochastic gradient descent.

    Every tenth text only calibrates.  ``reject`` is the share of correctly
    predicted calibration texts that would be turned away.
    """
    languages = tuple(sorted(set(labels)))
    if not languages:
        return LanguageModel((), np.zeros((1, 1)), np.zeros(1), 1.0, 0.0)
    draw = np.random.default_rng(7)
    target = np.array([languages.index(label) for label in labels])
    # Each text by its distinct buckets and their shares.
    bags = []
    for text in texts:
        found, counts = np.unique(subwords(text.encode("utf-8", "surrogatepass")), return_counts=True)
        bags.append((found, (counts / max(counts.sum(), 1)).astype(np.float32)))
    embeddings = draw.normal(0, 0.1, (1 << _BUCKET_BITS, width)).astype(np.float32)
    weights = draw.normal(0, 0.1, (width, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    fitted = np.array([i for i in range(len(texts)) if i % 10 or len(texts) < 20])
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in draw.permutation(fitted):
            found, shares = bags[i]
            mean = shares @ embeddings[found]
            error = softmax(mean @ weights + bias)
            error[target[i]] -= 1
            back = weights @ error
            weights -= 0.01 * step * np.outer(mean, error)
            bias -= 0.001 * step * error
            embeddings[found] -= step * shares[:, None] * back
    logits = np.ascontiguousarray((embeddings @ weights).T)
    held = [i for i in range(len(texts)) if i % 10 == 0 or len(texts) < 20]
    scores = np.array([logits[:, bags[i][0]] @ bags[i][1] + bias for i in held])
    truth = target[held]

    def loss(temperature: float) -> float:
        return -np.log(softmax(scores / temperature)[np.arange(len(held)), truth] + 1e-12).mean()

    temperature = min(np.geomspace(1, 10, 21), key=loss)
    shares = softmax(scores / temperature)
    right = shares.max(1)[shares.argmax(1) == truth]
    least = float(np.quantile(right, reject)) / 2 if len(right) else 0.0
    return LanguageModel(languages, logits, bias, float(temperature), least)


def held_out(doc_id: str) -> Column:
    """True for the fifth of the documents, by id, that training never sees."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def fit_languages(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Train on up to ``sample`` labelled rows of ``docs(doc_id, text, lang)`` that are not held out.

    The sample takes the smallest hashes of ``doc_id`` within each language, so
    it does not depend on partitions, and rare languages are learnt too.
    """
    labelled = docs.filter(~held_out("doc_id") & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    keyed = labelled.select("lang", F.xxhash64("doc_id").alias("place"), "doc_id", "text")
    counts = keyed.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(sample).collect()
    if not counts:
        return train([], [])
    each = max(sample // len(counts), 1)
    # Hashes below a language's bound are those of somewhat more than ``each`` rows.
    bounds = [
        (row.lang, min(int(min((1.2 * each + 50) / row["count"], 1.0) * 2**64) - 2**63, 2**63 - 1)) for row in counts
    ]
    limits = docs.sparkSession.createDataFrame(bounds, "lang string, bound long")  # at most ``sample`` rows
    near = keyed.join(F.broadcast(limits), "lang").filter("place <= bound")
    order = F.row_number().over(Window.partitionBy("lang").orderBy("place", "doc_id"))
    rows = near.withColumn("rank", order).filter(F.col("rank") <= each).orderBy("lang", "rank").select("lang", "text").collect()
    return train([row.text for row in rows], [row.lang for row in rows])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred``, ``score`` and ``accepted`` for every row of ``docs``.

    The prediction uses the text alone.  ``lang_pred`` is ``und`` when the text
    is null or has no letter; ``accepted`` is false for those and for scores
    below the model's calibrated bound.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 2**16 logits per language

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            found = [fitted.predict(text) for text in batch.column("text").to_pylist()]
            ids = batch.column("doc_id")
            yield pa.RecordBatch.from_arrays(
                [
                    ids,
                    pa.array([zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in ids.to_pylist()], pa.bool_()),
                    pa.array([language for language, _ in found], pa.string()),
                    pa.array([score for _, score in found], pa.float64()),
                    pa.array([language != "und" and score >= fitted.least_score for language, score in found], pa.bool_()),
                ],
                ["doc_id", "held_out", "lang_pred", "score", "accepted"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        predict, f"doc_id {kind}, held_out boolean, lang_pred string, score double, accepted boolean"
    )
