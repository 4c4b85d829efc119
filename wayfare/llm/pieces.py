"""SentencePiece models as weighted finite-state transducers.

The model file is compiled into a normaliser (spaces become a visible mark, one
is put in front) and a transducer with an arc for every piece and, for
characters that no piece covers, for their bytes.  Composing it with a text
gives a lattice, and the text's pieces are the lattice's shortest path in the
tropical semiring.  For unigram models an arc weighs its piece's negative log
probability.  For merge models (BPE) all arcs weigh the same, but two pieces may
follow each other only if merging their joined text gives these two again; just
one path through the lattice meets that, and it is the model's own result.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_MARK = "▁"
_INFINITE = float("inf")


class PieceTransducer:
    """Encoder and decoder compiled from a SentencePiece model file."""

    def __init__(self, path: str, limit: int = 1_000_000):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules, trainer = model.normalizer_spec, model.trainer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only models that keep characters and spaces as they are can be compiled")
        if trainer.model_type not in (1, 2) or trainer.treat_whitespace_as_suffix:
            raise ValueError("only unigram and BPE models with leading space marks can be compiled")
        self.prefix = _MARK if rules.add_dummy_prefix else ""
        self.merges = trainer.model_type == 2
        self.texts = [
            bytes([int(p.piece[3:5], 16)]) if p.type == 6 else b"" if p.type == 3 else p.piece.encode() for p in model.pieces
        ]
        normal = {p.piece: (i, -p.score) for i, p in enumerate(model.pieces) if p.type in (1, 4)}
        self.codes = {text: np.array(number, "<u4").tobytes() for text, (number, _) in normal.items()}
        self.cost = {text: cost for text, (_, cost) in normal.items()}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == 6}
        self.unknown = next(i for i, p in enumerate(model.pieces) if p.type == 2)
        self.heads: dict[str, list[tuple[str, float, float]]] = {}
        self.tails: dict[str, list[tuple[str, float, float]]] = {}
        self.arcs = ahocorasick.Automaton()
        for text in sorted(normal, key=len):
            if not self.merges or self._add_edges(text):
                self.arcs.add_word(text, text)
        self.arcs.make_automaton()
        self.letters = frozenset(text for text in normal if len(text) == 1)
        # Where no piece can lie across, a text is cut; the parts recur, and are encoded once.
        inner = any(_MARK in text.lstrip(_MARK) for text in normal)
        self.parts = re.compile(r"(?s).+" if inner else rf"(?s){_MARK}*[^{_MARK}]+|{_MARK}+")
        self.known: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.limit = limit

    def _halves(self, text: str) -> tuple[str, str] | None:
        """The two symbols that the last merge of a piece's characters joins; None if merging does not give the piece."""
        symbols = list(text)
        while len(symbols) > 2:
            costs = [self.cost.get(a + b, _INFINITE) for a, b in zip(symbols, symbols[1:])]
            if (best := min(costs)) == _INFINITE:
                return None
            at = costs.index(best)
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols[0], symbols[1]

    def _add_edges(self, text: str) -> bool:
        """Note which symbols stand at the piece's two ends while it is merged, from when and until when.

        Merges happen in the order of their costs, so these serve as times.
        """
        if len(text) == 1:
            self.heads[text] = self.tails[text] = [(text, -_INFINITE, _INFINITE)]
            return True
        halves = self._halves(text)
        if halves is None:
            return False
        for edges, half in ((self.heads, halves[0]), (self.tails, halves[1])):
            inner = edges.get(half) or [(half, -_INFINITE, _INFINITE)]
            made = max(self.cost[text], inner[0][1])
            edges[text] = [(text, made, _INFINITE), (half, inner[0][1], made), *inner[1:]]
        return True

    def may_follow(self, left: str, right: str) -> bool:
        """Whether merging the characters of both, best piece first, ends in these two pieces."""
        pair = left, right
        if pair not in self.pairs:
            if len(self.pairs) >= self.limit:
                self.pairs.clear()
            self.pairs[pair] = self._stay_apart(left, right)
        return self.pairs[pair]

    def _stay_apart(self, left: str, right: str) -> bool:
        """True if no merge joins a symbol at the end of ``left`` with one at the beginning of ``right``."""
        alone = -_INFINITE, _INFINITE
        for tail, tail_made, tail_gone in self.tails.get(left) or [(left, *alone)]:
            for head, head_made, head_gone in self.heads.get(right) or [(right, *alone)]:
                cost = self.cost.get(tail + head)
                if cost is not None:
                    time = max(cost, tail_made, head_made)
                    # Of equal merges the left one comes first.
                    if time < tail_gone and time <= head_gone:
                        return False
        return True

    def shortest_path(self, text: str) -> bytes:
        """The ids of a normalised text as little-endian uint32 bytes."""
        arcs = self.arcs.iter(text)  # by their ends
        if not self.letters.issuperset(text):
            # A character without a piece passes as its bytes, at a weight above any piece's.
            others = [(at, char) for at, char in enumerate(text) if char not in self.letters]
            arcs = sorted([*arcs, *others], key=itemgetter(0))
        last: list[str | None] = ["", *[None] * len(text)]  # the piece that ends at each place of the best path
        if self.merges:
            pairs = self.pairs
            for at, piece in arcs:
                if last[at + 1] is not None:
                    continue  # there is one such path only
                before = last[at + 1 - len(piece)]
                if before is None:
                    continue
                apart = not before or pairs.get((before, piece))
                if apart or (apart is None and self.may_follow(before, piece)):
                    last[at + 1] = piece
        else:
            weights = [0.0, *[_INFINITE] * len(text)]
            for at, piece in arcs:
                weight = weights[at + 1 - len(piece)] + self.cost.get(piece, 1e6)
                if weight < weights[at + 1]:
                    weights[at + 1], last[at + 1] = weight, piece
        codes, end = [], len(text)
        while end:
            piece = last[end]
            codes.append(self.codes.get(piece) or self._spelled(piece))
            end -= len(piece)
        return b"".join(reversed(codes))

    def _spelled(self, char: str) -> bytes:
        """The ids of a character that has no piece: those of its bytes, or the unknown one."""
        ids = [self.bytes[byte] for byte in char.encode("utf-8", "surrogatepass")] if self.bytes else [self.unknown]
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian uint32 bytes; none for a null or empty text."""
        if not text:
            return b""
        parts = self.parts.findall(self.prefix + text.replace(" ", _MARK))
        if len(self.known) > self.limit:
            self.known.clear()
        for part in parts:
            if part not in self.known:
                self.known[part] = self.shortest_path(part)
        return b"".join(map(self.known.__getitem__, parts))

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids."""
        data = b"".join(map(self.texts.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        text = data.decode("utf-8", "replace").replace(_MARK, " ")
        return text[1:] if self.prefix and text.startswith(" ") else text


_compiled: dict[str, PieceTransducer] = {}


def transducer(path: str) -> PieceTransducer:
    """This worker's transducer for the model file, kept from task to task."""
    if path not in _compiled:
        _compiled[path] = PieceTransducer(path)
    return _compiled[path]


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``ids`` (array), ``n_pieces``, ``ids_crc32`` and ``decoded`` for every row of ``docs``.

    ``ids_crc32`` covers the ids as little-endian unsigned 32-bit integers, and
    ``decoded`` is the text made from the ids again: the same as the input,
    except that the mark character itself comes back as a space.  A null or
    empty text has no ids and decodes to an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(model)
        for batch in batches:
            coded = [machine.encode(text) for text in batch.column("text").to_pylist()]
            offsets = np.cumsum([0, *(len(ids) // 4 for ids in coded)])
            flat = np.frombuffer(b"".join(coded), "<u4").astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat)),
                    pa.array(np.diff(offsets)),
                    pa.array([zlib.crc32(ids) for ids in coded], pa.int64()),
                    pa.array([machine.decode(ids) for ids in coded], pa.string()),
                ],
                ["doc_id", "ids", "n_pieces", "ids_crc32", "decoded"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, ids array<int>, n_pieces long, ids_crc32 long, decoded string"
    )
