from __future__ import annotations

import os

import corpus_pipeline
import numpy as np


def test_each_stage_takes_effect_and_clean_documents_stay(spark, sf0001, scratch):
    benchmark = spark.read.parquet(os.path.join(sf0001, "benchmark.parquet"))
    benchmark.write.parquet(os.path.join(scratch, "benchmark.parquet"))
    item = benchmark.where("length(text) > 100").first().text
    clean = [(i, " ".join(f"word{(i * 7919 + k * k) % 99_991}" for k in range(60)), "en", "s", 0) for i in range(20)]
    rows = [*clean, (100, clean[3][1].upper(), "en", "s", 0), (101, f"before {item} after", None, "s", 0), (102, None, None, None, None),
            (103, "12 34", "en", "s", 0), (104, "a word", None, "s", 0),
            (105, "seen twice", "en", "s", 0), (105, "seen twice", "en", "s", 0), (None, "no number here", "en", "s", 0),
            (None, f"{item} once more", "en", "s", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        os.path.join(scratch, "documents.parquet"))
    kept = corpus_pipeline.run(spark, scratch).collect()
    got = {r.doc_id: r for r in kept}
    assert len(kept) == len(got)
    assert set(got) == {*range(20), 104, 105, None}
    assert all(r.intact and r.n_tokens == len(np.frombuffer(r.token_ids, "<u4")) > 0 for r in got.values())
    assert got[104].lang == "en"


def test_a_wrong_language_is_corrected(spark):
    words = {"en": "the of and to in that was with for this from have", "de": "der die und das nicht mit von den ist auch werden eine"}
    rows = [(i, f"{words[lang]} {i}", lang) for i, lang in enumerate(["en", "de"] * 20)]
    docs = spark.createDataFrame([*rows, (100, words["de"], "en"), (101, words["en"], None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang for r in corpus_pipeline.identified(spark, docs, "").collect()}
    assert got == {**{i: lang for i, _, lang in rows}, 100: "de", 101: "en"}


def test_very_short_benchmark_items_drop_nothing(spark, documents, scratch):
    items = [(1, "Yes"), (2, "one two three four"), (3, "five words make an item")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    docs = documents([(1, "yes it is"), (2, "one two three four five"), (3, "here five words make an item too"), (4, "other")])
    assert {r.doc_id for r in corpus_pipeline.without_benchmark(spark, docs, scratch).collect()} == {1, 2, 4}


def test_stages_accept_an_empty_table(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).count() == 0
