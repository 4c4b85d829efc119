"""Jobs over a folder of source tables, each a function of the session and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.dedup import exact_duplicates
from wayfare.llm.extract import extract_text
from wayfare.llm.grammar import token_file_index
from wayfare.llm.jaccard import similar_documents
from wayfare.llm.language import fit_languages, identify_languages
from wayfare.llm.lines import drop_repeated_lines
from wayfare.llm.packing import pack_documents
from wayfare.llm.pieces import encode_pieces
from wayfare.llm.quality import judge_quality
from wayfare.llm.tokens import tokenizer_file
from wayfare.llm.warc import archive_pages

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def pack_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return pack_documents(_table(spark, source_dir, "documents"), tokenizer_file(WORD_TOKENIZER))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return similar_documents(_table(spark, source_dir, "documents"), width=4, percent=85)


def token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents written as compressed token files, and the index that these give back."""
    return token_file_index(_table(spark, source_dir, "documents"), tokenizer_file(WORD_TOKENIZER))


def duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that are equal but for white space."""
    return exact_duplicates(_table(spark, source_dir, "documents"))


def web_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """All pages written as web archives, and the index of their records."""
    return archive_pages(_table(spark, source_dir, "pages"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, from a model trained on those that are not held out."""
    docs = _table(spark, source_dir, "documents")
    return identify_languages(docs, fit_languages(docs))


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and checksum of every document's SentencePiece ids, and of the text decoded from them."""
    pieces = encode_pieces(_table(spark, source_dir, "documents"), tokenizer_file(PIECE_MODEL))
    return pieces.select("doc_id", "n_pieces", "ids_crc32", F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge_quality(_table(spark, source_dir, "documents"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(_table(spark, source_dir, "pages"))


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """What remains of every document without the lines that five or more documents share."""
    kept = drop_repeated_lines(_table(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
