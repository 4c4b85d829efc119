"""From raw documents to packed training sequences, stage by stage.

Every stage takes the documents that the one before it kept.  Its result is
written to the cluster's shared folder and read back, so a lost executor never
costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfare.llm.dedup import exact_duplicates
from wayfare.llm.jaccard import similar_documents
from wayfare.llm.jobs import WORD_TOKENIZER
from wayfare.llm.language import fit_languages, identify_languages
from wayfare.llm.packing import pack_documents
from wayfare.llm.quality import judge_quality
from wayfare.llm.storage import stored
from wayfare.llm.tokens import tokenizer_file


def _only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``chosen``, with all their columns."""
    return docs.join(chosen.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents within the quality limits of their language and source."""
    return _only(docs, judge_quality(docs).filter("kept"))


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose language is recognised with enough certainty."""
    return _only(docs, identify_languages(docs, fit_languages(docs)).filter("accepted"))


def unique_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of equal texts; repeated rows of it are one."""
    return _only(docs, exact_duplicates(docs).filter("kept")).dropDuplicates(["doc_id"])


def distinct_contents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates: five-word shingles, 80 % alike."""
    return _only(docs, similar_documents(docs, width=5, percent=80).filter("doc_id = component_id"))


def packed_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The places of all documents in training sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file(WORD_TOKENIZER))


STAGES = [
    ("quality rules", good_quality),
    ("language identification", known_language),
    ("exact deduplication", unique_texts),
    ("near-duplicate removal", distinct_contents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages in turn over the ``documents`` table of ``source_dir``; the last one's result."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
