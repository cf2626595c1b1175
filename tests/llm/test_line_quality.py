from __future__ import annotations

import os

import numpy as np
import pytest
from clickstar.llm import jobs
from clickstar.llm.line_quality import _messages, document_quality, fit_quality


def test_messages_give_the_chances_of_a_full_enumeration():
    rng = np.random.default_rng(3)
    first, stay = np.array([0, 4, 4, 5, 11]), 1.3
    scores = rng.normal(size=11)
    forward, backward = _messages(scores, first, stay)
    for a, b in zip(first, first[1:]):
        weight = {p: np.exp(sum(s for s, good in zip(scores[a:b], p) if good) + stay * sum(x == y for x, y in zip(p, p[1:])))
                  for p in np.ndindex(*[2] * (b - a))}
        for i in range(a, b):
            good = sum(w for p, w in weight.items() if p[i - a])
            odds = good / (sum(weight.values()) - good)
            assert np.exp(forward[i] + scores[i] + backward[i]) == pytest.approx(odds)


def test_odd_texts_have_a_score(spark, documents):
    good = [(i, f"A plain line of text, number {i}.\nAnother line follows here.") for i in range(30)]
    bad = [(i, "BUY!! NOW!! ###\nBUY!! NOW!! ###\n$$$ *** %%%") for i in range(30, 50)]
    labels = spark.createDataFrame([(i, int(i < 30)) for i in range(50)] + [(99, None)], "doc_id long, quality int")
    docs = documents(good + bad)
    model = fit_quality(docs, labels)
    odd = documents([(1, None), (2, ""), (3, "\n\n"), (4, "x"), (5, "word " * 30_000), (6, good[0][1]), (7, bad[0][1])])
    got = {r.doc_id: r.q for r in odd.select("doc_id", document_quality(model, odd["text"]).alias("q")).collect()}
    assert all(0 <= q.score <= 1 for q in got.values())
    assert got[1].score == got[2].score == got[3].score == pytest.approx(0.6) and got[1].lines == []
    assert got[6].score > 0.8 > 0.2 > got[7].score and len(got[7].lines) == 3
    unlabelled = fit_quality(docs, labels.limit(0))
    assert {r[0] for r in odd.select(document_quality(unlabelled, odd["text"])["score"]).collect()} == {0.5}


def accuracy(rows, truth):
    return np.mean([truth[i] == p for i, p in rows if i in truth])


def test_held_out_documents_are_judged_well(spark, sf001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(os.path.join(sf001, "labels.parquet")).collect()}
    got = jobs.quality_scores(spark, sf001).collect()
    held = [(r.doc_id, r.predicted) for r in got if r.held_out]
    assert len(got) == 1000 and accuracy(held, labels) > 0.95
    langs = {r.doc_id: r.lang for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect() if r.lang}
    got = jobs.document_languages(spark, sf001).collect()
    assert len(got) == 1000 and accuracy([(r.doc_id, r.lang_pred) for r in got if r.held_out], langs) > 0.97
