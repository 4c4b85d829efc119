"""Groups of spelling variants, found with a bit-sliced position index.

The index holds, for each position and letter, the set of words with that
letter there, one bit per word.  A query word is read letter by letter, and a
few operations on whole machine words keep four sets up to date for 64 words
at a time: words that agree so far, and words that differ by one replaced, one
additional or one missing letter, whose positions are shifted by one from there on.

One difference leaves the first or the second half of a word as it is.  So words
are compared only with those that share a half; each such group fits an index.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.llm.storage import stored

#: Distinct words that a task counts before it passes the counts on.
HELD_WORDS = 500_000
#: Words of one index; larger groups are compared tile by tile, each pair of tiles in its own task.
INDEX_WORDS = 4096
#: Letters of one index, which bounds its size where words are long.
INDEX_LETTERS = 1 << 18


def word_counts(docs: DataFrame, shortest: int) -> DataFrame:
    """``(word, n)``: how often each word of at least ``shortest`` code points occurs in ``text``."""
    words = re.compile(f"[a-zÀ-ÿ]{{{shortest},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text").cast("binary").to_pylist():
                found.update(words.findall((text or b"").lower().decode("utf-8", "replace")))
                if len(found) > HELD_WORDS:
                    yield counted(found)
                    found.clear()
        yield counted(found)

    def counted(found: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"]
        )

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def halves(vocabulary: DataFrame, shortest: int) -> DataFrame:
    """``(band, head, half, word, n)``: the groups in which each word is compared.

    Group ``band`` compares words of ``band`` letters with each other and with
    those of one letter more; ``half`` is the part that its words share: their
    first ``band`` / 2 letters (``head``) or the rest.
    """
    size = F.char_length("word")
    bands = vocabulary.withColumn("band", F.explode(F.array(size, size - 1))).filter(F.col("band") >= shortest)
    cut = F.expr("band div 2")
    parts = F.array(
        F.struct(F.lit(True).alias("head"), F.substring("word", F.lit(1), cut).alias("half")),
        F.struct(F.lit(False).alias("head"), F.expr("right(word, band - band div 2)").alias("half")),
    )
    return bands.select("band", F.explode(parts).alias("part"), "word", "n").select("band", "part.*", "word", "n")


def tiled(groups: DataFrame, index_words: int) -> DataFrame:
    """``groups`` with the pair of tiles ``(mine, other)`` in which a row asks, is asked, or both.

    Only groups above ``index_words`` have several tiles.  Their number is at most
    four times the vocabulary's size by ``index_words``, so their table is small.
    """
    key = ["band", "head", "half"]
    tiles = F.ceil(F.count("*") / index_words).cast("int").alias("tiles")
    large = F.broadcast(groups.groupBy(*key).agg(tiles).filter("tiles > 1"))
    tile = F.expr("cast(pmod(xxhash64(word), tiles) as int)")
    places = F.expr(
        """if(tiles = 1, array(struct(0 as mine, 0 as other, true as asks, true as asked)), concat(
             transform(sequence(0, tiles - 1), t -> struct(tile as mine, t as other, true as asks, t = tile as asked)),
             transform(filter(sequence(0, tiles - 1), t -> t <> tile),
                       t -> struct(t as mine, tile as other, false as asks, true as asked))))"""
    )
    placed = groups.join(large, key, "left").withColumn("tiles", F.coalesce("tiles", F.lit(1))).withColumn("tile", tile)
    return placed.select(*key, "word", "n", F.explode(places).alias("place")).select(*key, "word", "n", "place.*")


class PositionIndex:
    """The words of some groups as one bit each, in order; a query sees its own group only."""

    def __init__(self, words: list[str], groups: np.ndarray, asked: np.ndarray):
        self.lengths = np.array([len(word) for word in words])
        self.codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.groups = groups
        owner = np.repeat(np.arange(len(words)), self.lengths)
        position = np.arange(len(self.codes)) - self.starts[owner]
        self.slices, row = np.unique(self._slice(position, self.codes), return_inverse=True)
        # One more row, for letters that no word has at a position, stays empty.
        bits = np.zeros((len(self.slices) + 1, len(words)), bool)
        bits[row, owner] = True
        self.table = self._packed(bits)
        members = np.zeros((groups[-1] + 1, len(words)), bool)
        members[groups, np.arange(len(words))] = asked
        self.members = self._packed(members)

    @staticmethod
    def _slice(position: np.ndarray, letter: np.ndarray) -> np.ndarray:
        return (position << 21) + letter

    @staticmethod
    def _packed(bits: np.ndarray) -> np.ndarray:
        width = -(-bits.shape[1] // 64) * 64
        padded = np.pad(bits, ((0, 0), (0, width - bits.shape[1])))
        return np.packbits(padded, axis=1, bitorder="little").view("<u8")

    def _with(self, letters: np.ndarray, position: int) -> np.ndarray:
        """For each query, the words with its letter at ``position``."""
        wanted = self._slice(np.int64(position), letters)
        row = np.searchsorted(self.slices, wanted)
        row[self.slices[np.minimum(row, len(self.slices) - 1)] != wanted] = len(self.slices)
        return self.table[row]

    def near(self, queries: np.ndarray, length: int, band: int, head: bool) -> np.ndarray:
        """Per query of ``length`` letters the words with exactly one difference that its group has to find."""
        agree = self.members[self.groups[queries]]
        replaced, longer, shorter = (np.zeros_like(agree) for _ in range(3))
        same_head = agree
        for i in range(length):
            if i == band // 2:
                same_head = agree
            letters = self.codes[self.starts[queries] + i]
            here = self._with(letters, i)
            shorter = (shorter & self._with(letters, i - 1) if i else shorter) | agree
            longer = (longer | agree) & self._with(letters, i + 1)
            replaced = (replaced & here) | (agree & ~here)
            agree = agree & here
        size = self._packed(np.stack([self.lengths == length + shift for shift in (-1, 0, 1)]))
        if length == band:
            found = (replaced & size[1]) | ((longer | agree) & size[2])
        else:
            found = shorter & size[0]
        # Words that share the first half too are found in that half's group.
        return found if head else found & ~same_head


def _index_rows(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """The near words of each asking row; rows are ordered by group, then by falling count and word."""
    table = {name: rows.column(name).to_numpy(zero_copy_only=False) for name in rows.column_names if name != "word"}
    words = rows.column("word").to_pylist()
    changes = np.zeros(len(words), bool)
    for name in ("band", "head", "half", "mine", "other"):
        changes[1:] |= table[name][1:] != table[name][:-1]
    groups = np.cumsum(changes)
    index = PositionIndex(words, groups, table["asked"].astype(bool))
    kinds: dict[tuple[int, int, bool], list[int]] = {}
    for i in np.flatnonzero(table["asks"]):
        kinds.setdefault((int(index.lengths[i]), int(table["band"][i]), bool(table["head"][i])), []).append(i)
    step = max((1 << 15) // index.table.shape[1], 1)
    for kind, asking in kinds.items():
        for start in range(0, len(asking), step):
            queries = np.array(asking[start : start + step])
            found = index.near(queries, *kind)
            counts = np.bitwise_count(found).sum(1, dtype=np.int64)
            queries, found, counts = queries[counts > 0], found[counts > 0], counts[counts > 0]
            if not len(queries):
                continue
            place = (found != 0).argmax(1)
            first = found[np.arange(len(found)), place]
            # Groups are in order, so the first word found is the most frequent one.
            best = 64 * place + np.bitwise_count((first & (~first + np.uint64(1))) - np.uint64(1))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([words[i] for i in queries], pa.string()),
                    pa.array(counts),
                    pa.array([words[i] for i in best], pa.string()),
                    pa.array(table["n"][best]),
                ],
                ["word", "n_near", "near", "near_n"],
            )


def near_words(vocabulary: DataFrame, shortest: int, index_words: int = INDEX_WORDS) -> DataFrame:
    """``(word, n_near, near, near_n)``: the number of near words and the most frequent one, where there are any."""
    group = ["band", "head", "half", "mine", "other"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Whole groups are collected until they fill an index."""
        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            while True:
                letters = np.cumsum([len(word) for word in held.column("word").to_pylist()])
                if len(held) <= index_words and (not len(held) or letters[-1] <= INDEX_LETTERS):
                    break
                edges = np.zeros(len(held), bool)
                for name in group:
                    values = held.column(name).to_numpy()
                    edges[1:] |= values[1:] != values[:-1]
                edges = np.flatnonzero(edges)
                if not len(edges):
                    break  # one group only, which may go on in the next batch
                fit = min(index_words, int(np.searchsorted(letters, INDEX_LETTERS, "right")))
                cut = int(edges[max(np.searchsorted(edges, fit, "right") - 1, 0)])
                yield from _index_rows(held.slice(0, cut))
                held = held.slice(cut).combine_chunks()
        if held is not None and len(held):
            yield from _index_rows(held)

    ordered = (
        tiled(halves(vocabulary, shortest), index_words)
        .repartition(*group)
        .sortWithinPartitions(*group, F.desc("n"), "word")
    )
    found = ordered.mapInArrow(search, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best")
    return (
        found.groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), best)
        .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.minus_n")).alias("near_n"))
    )


def roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for ``forms(word, form)``: the last word that forms lead to.

    Each pass doubles the steps that a row has taken.  A form is several times
    as frequent as its word, so there are few steps.
    """
    found = stored(forms.toDF("word", "root"), "roots")
    while True:
        further = stored(
            found.join(found.toDF("root", "next"), "root", "left").select(
                "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
            ),
            "roots",
        )
        found = further.select("word", "root")
        if further.filter("moved").isEmpty():
            return found


def spelling_variants(
    docs: DataFrame, shortest: int = 6, least: int = 5, factor: int = 5, index_words: int = INDEX_WORDS
) -> DataFrame:
    """The words of ``text`` with the more usual form that each is a variant of.

    Words are runs of ASCII and Latin-1 letters (code points C0 to FF) with A-Z
    as a-z; those of at least ``shortest`` code points that occur ``least``
    times or more count.  Two words are near if one inserted, deleted or
    replaced code point turns one into the other.  A word's ``form`` is its most
    frequent near word (of equal ones the first in code-point order), if that
    is at least ``factor`` times as frequent as the word.

    Returns ``word``, ``n`` (occurrences), ``form`` and ``form_n`` (null if there
    is none), ``root`` (the last word that forms lead to; the word itself if it
    has no form) and ``n_near`` (near words).  Null and empty texts have no
    words; repeated rows count each time; texts and words may be of any length;
    an empty table gives no rows; other columns of ``docs`` are not used.
    ``index_words`` bounds the words of one index and does not change the result.
    """
    vocabulary = stored(word_counts(docs, shortest).filter(F.col("n") >= least), "vocabulary")
    near = vocabulary.join(near_words(vocabulary, shortest, index_words), "word", "left")
    usual = F.col("near_n") >= factor * F.col("n")
    formed = stored(
        near.select(
            "word",
            "n",
            F.when(usual, F.col("near")).alias("form"),
            F.when(usual, F.col("near_n")).alias("form_n"),
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        ),
        "forms",
    )
    ends = roots(formed.filter("form is not null").select("word", "form"))
    return formed.join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
