"""Held-out accuracy of the language model, and texts without a language."""

from pyspark.sql import functions as F

from wayfare.llm.language import fit_languages, identify_languages, train


def test_held_out_accuracy(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    found = identify_languages(docs, fit_languages(docs)).join(docs.select("doc_id", "lang"), "doc_id")
    unseen = found.filter("held_out and lang is not null and lang_pred <> 'und'")
    right, scores, accepted = unseen.agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.avg(F.col("accepted").cast("int"))
    ).first()
    assert right > 0.97
    assert scores > 0
    assert accepted > 0.97
    assert found.count() == docs.count()


def test_texts_without_letters_and_without_labels(spark):
    rows = [(i, text, lang) for i, (text, lang) in enumerate([(None, "en"), ("", None), ("12 $", "en"), ("été", None)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_languages(docs, train(["the cat and the dog"] * 30 + ["le chat et un été"] * 30, ["en"] * 30 + ["fr"] * 30))
    assert [row.lang_pred for row in found.orderBy("doc_id").collect()] == ["und", "und", "und", "fr"]
    nothing = identify_languages(docs, fit_languages(docs.filter("lang is null")))
    assert {row.lang_pred for row in nothing.collect()} == {"und"}
    assert identify_languages(docs.limit(0), train([], [])).collect() == []
