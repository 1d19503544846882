"""The corpus pipeline as a whole, on a small built corpus. All texts are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from facetflow.llm.sequences import read_from

CLASHING = {"score": "1.5", "items": "'a'", "n_words": "'many'", "longest": "-1", "lang_pred": "'none'", "document": "3", "size": "'s'", "component_id": "7", "taken": "0"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    draw = random.Random(6)
    vocabulary = {"en": ["river", "stone", "quiet", "field", "moved"], "fr": ["rivière", "pierre", "calme", "forêt", "été"]}

    def text(lang, n=40):
        return " ".join(draw.choice(vocabulary[lang]) + draw.choice("abcdefgh") for _ in range(n))

    leaked, copied = text("en", 15), text("fr")
    rows = [(k, text("en" if k % 2 else "fr"), None if k % 9 == 0 else "en" if k % 2 else "fr", f"s{k % 3}" if k % 7 else None) for k in range(120)]
    rows += [(200, f"{text('en')} {leaked} {text('en')}", "en", "s1"), (201, copied, "fr", "s1"), (202, copied, "fr", "s2"), (203, f"{copied} fin", None, None)]
    rows += [(204, None, None, "s1"), (205, "", "en", "s1"), (206, "12 ... !", "en", "s1")]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    path = str(tmp_path_factory.mktemp("corpus"))
    docs.withColumns({c: F.expr(x) for c, x in CLASHING.items()}).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_decide_and_keep_all_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, gone = docs.columns, [{204, 205, 206}, {202, 203}, {200}]
    extra = docs.select(*CLASHING).distinct().collect()
    for (_, stage), dropped in zip(corpus_pipeline.STAGES, gone, strict=False):
        kept = stage(spark, docs, folder)
        before, after = ({r[0] for r in x.select("doc_id").collect()} for x in (docs, kept))
        assert before - after == dropped and after <= before
        assert kept.columns == columns and kept.select(*CLASHING).distinct().collect() == extra
        docs = corpus_pipeline.stored(kept)
    assert docs.filter("lang is null").count() == 0
    mixed = corpus_pipeline.mix_sources(spark, docs, folder)
    assert mixed.columns == columns and mixed.select(*CLASHING).distinct().collect() == extra
    assert mixed.join(docs.select("doc_id", F.col("text").alias("same")), "doc_id").filter("text <> same").count() == 0


def test_run_gives_every_slot_once(spark, folder):
    index = corpus_pipeline.run(spark, folder)
    assert sorted(r["slot"] for r in index.collect()) == list(range(index.count()))
    read = list(read_from(index))
    assert len(read) == index.count() > 0 and {len(x) for x in read} == {2048}


def test_run_on_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
