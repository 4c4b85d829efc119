"""All stages of the corpus pipeline, over odd rows and over none."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def corpus():
    draw = random.Random(8)
    rows = []
    for i in range(120):
        lang, letters = draw.choice([("en", "thandoe"), ("de", "schünrg")])
        words = ["".join(draw.choices(letters, k=draw.randrange(2, 8))) for _ in range(90)]
        rows.append((i, " ".join(words), lang, "web" if i % 3 else None))
    rows += [(200 + i, rows[0][1].replace(" ", "  "), "en", "web") for i in range(5)]
    rows += [(300, rows[1][1] + " tail", "en", "web"), (400, None, None, None), (401, "", "en", "web"), (402, "# " * 80, None, "x")]
    rows += [rows[2], (500, "word " * 60_000, "en", "web")]
    return [(*row, len(row[1] or "")) for row in rows]


@pytest.mark.parametrize("rows", [corpus(), []], ids=["odd", "empty"])
def test_every_stage(spark, scratch_dir, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, scratch_dir)
        assert kept.columns == docs.columns, name
        assert kept.join(docs, "doc_id", "left_anti").isEmpty(), name
    packed = corpus_pipeline.run(spark, scratch_dir)
    places = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert places.filter("n > 2048 or n <> end").isEmpty()
    ids = {row.doc_id for row in packed.select("doc_id").distinct().collect()}
    if rows:
        assert len(ids) > 80 and len(ids & {0, *range(200, 205)}) == 1 and len(ids & {1, 300}) == 1
        assert packed.filter("doc_id = 2").groupBy("piece").count().filter("count > 1").isEmpty()
    else:
        assert not ids
