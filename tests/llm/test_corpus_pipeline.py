"""The stages of the pipeline, one after another."""

from __future__ import annotations

import os

import corpus_pipeline
from pyspark.sql import functions as F
from tests.llm.rows import documents, frame


def test_stages_keep_columns_and_take_effect(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = frame(spark, documents(n=200))
    columns, counts = docs.columns, [docs.count()]
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, root)
        assert out.columns[: len(columns)] == columns
        assert i == len(corpus_pipeline.STAGES) - 1 or out.columns == columns
        out.write.parquet(f"{scratch_dir}/{i}")
        docs = spark.read.parquet(f"{scratch_dir}/{i}")
        counts.append(docs.count())
    languages, copies, passages, mixed, shards = counts[1:]
    assert counts[0] > languages > copies >= passages > 0 and mixed == shards
    assert docs.filter("text IS NULL").count() == 0


def test_short_texts_with_letters_have_a_language(spark, data_dir):
    docs = frame(spark, documents(n=200) + [(5000, "A.", None, None, None), (5001, "1.", None, None, None)])
    kept = corpus_pipeline.keep_known_languages(spark, docs, os.path.join(data_dir, "sf0.001"))
    assert [r.doc_id for r in kept.filter("doc_id >= 5000").collect()] == [5000]


def test_whole_run_and_no_documents(spark, data_dir):
    assert {"doc_id", "text", "shard", "slot"} <= set(corpus_pipeline.run(spark, os.path.join(data_dir, "sf0.001")).columns)
    docs = frame(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, os.path.join(data_dir, "sf0.001"))
    assert docs.count() == 0


def test_columns_of_any_name_come_through(spark, data_dir):
    names = ["row", "key", "id", "times", "text_", "_text", "_size", "_row", "lang_pred", "score", "target", "epochs", "fingerprint", "spans", "a.b", "d"]
    docs = frame(spark, documents(n=30)).select("*", *[F.lit(f"value of {n}").alias(n) for n in names]).checkpoint()
    for _, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, os.path.join(data_dir, "sf0.001"))
        assert out.columns[: len(docs.columns)] == docs.columns
        kept = out.select(F.array(*[F.col(f"`{n}`") for n in names]).alias("values")).distinct().collect()
        assert [r["values"] for r in kept] == [[f"value of {n}" for n in names]]
