"""The transducer's pieces are those of the SentencePiece library."""

import os
import random
import zlib

import numpy as np
import pytest

from wayfare.llm.pieces import PieceTransducer, encode_pieces
from wayfare.llm.tokens import tokenizer_file

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder")
TEXTS = ["", " ", "a", "  two  spaces ", "\nline\tend\n", "naïve café 東京 🙂 ​", "aaaaaaaaaaaaaaa", "</s><0x41><s>", "x" * 300]


def texts():
    draw = random.Random(6)
    words = "the thing interesting nation ing er übermäßig Wörter 12345 !!! 漢字 qzx".split()
    for _ in range(300):
        yield "".join(draw.choice([draw.choice(words), " ", draw.choice("abcdetions \n")]) for _ in range(40))


def test_ids_equal_the_library(sf_small):
    import pyarrow.parquet as pq
    import sentencepiece

    path = tokenizer_file("piece_bpe_32k.model")
    library, machine = sentencepiece.SentencePieceProcessor(model_file=path), PieceTransducer(path)
    stored = pq.read_table(f"{sf_small}/documents.parquet", columns=["text"]).column(0).to_pylist()
    for text in [*TEXTS, *texts(), *stored[:60]]:
        ids = machine.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, num_threads=1), text[:80]
        assert machine.decode(ids) == text


def test_unigram_model_takes_the_best_path(tmp_path):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    path = tokenizer_file("piece_bpe_32k.model")
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = 1  # the same pieces, with made-up log probabilities
    draw = random.Random(1)
    for piece in model.pieces:
        piece.score = -draw.uniform(5, 15) if piece.type == 1 else 0.0
    (tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    library = sentencepiece.SentencePieceProcessor(model_file=str(tmp_path / "unigram.model"))
    machine = PieceTransducer(str(tmp_path / "unigram.model"))
    for text in texts():
        paths = np.frombuffer(machine.encode(text), "<u4").tolist(), library.encode(text, num_threads=1)
        # Two orders of the same pieces weigh the same.
        assert sorted(paths[0]) == sorted(paths[1])
        assert machine.decode(machine.encode(text)) == text


def test_rows(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate([None, *TEXTS])], "doc_id long, text string, ids int")
    for row in encode_pieces(docs, tokenizer_file("piece_bpe_32k.model")).collect():
        assert row.decoded == ([None, *TEXTS][row.doc_id] or "")
        assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes()) and row.n_pieces == len(row.ids)
