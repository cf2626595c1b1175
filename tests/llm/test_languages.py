from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from clickstar.llm.languages import SWITCH_PENALTY, fit_languages, language_spans
from clickstar.llm.words import PUNCTUATION, Words

# Made-up sentences from frequent words of each language.
WORDS = {"en": "the of and to in that was with for this from have which were their would".split(),
         "de": "der die und das nicht mit von den ist auch werden eine sich durch über für".split(),
         "ru": "и в не на что это как по из его для она был все также только".split()}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(" ".join(rng.choices(ws, k=50)), lang) for lang, ws in WORDS.items() for _ in range(20)]
    return fit_languages(spark.createDataFrame([*rows, (None, "en"), ("x", None), ("", "de")], "text string, lang string"))


def test_languages_spans_and_odd_texts(model, documents):
    mixed = " ".join(WORDS["en"] * 2 + WORDS["de"][:12])
    rows = [(1, mixed), (2, " ".join(WORDS["ru"])), (3, None), (4, ""), (5, "123 !? 45"), (6, "日本語"), (7, "Über DIE 7 und nicht"),
            (8, "the of and " * 9_000)]
    docs = documents(rows)
    got = {r.doc_id: r.p for r in docs.select("doc_id", language_spans(model, docs["text"]).alias("p")).collect()}
    assert [got[i].lang for i in (1, 2, 3, 4, 5, 7, 8)] == ["en", "ru", "und", "und", "und", "de", "en"]
    assert got[6].lang in model.languages
    assert [tuple(s) for s in got[1].spans] == [("en", 0, 32), ("de", 32, 12)]
    assert 0.5 < got[1].score < 0.8 and got[2].score == 1 and got[3].spans == []


def test_paths_are_the_best_of_all(model):
    rng = random.Random(2)
    everything = sum(WORDS.values(), [])
    texts = [" ".join(rng.choices(everything, k=k)) for k in (0, 1, 5, 6, 6, 3)]
    words = Words.of(pa.array(texts), PUNCTUATION, lower=True)
    scores, path = model.word_scores(words), model.paths(words)
    worth = lambda p, s: sum(s[i][k] for i, k in enumerate(p)) - SWITCH_PENALTY * sum(a != b for a, b in zip(p, p[1:]))
    for a, b in zip(words.first, words.first[1:]):
        every = np.ndindex(*[len(model.languages)] * (b - a))
        assert worth(path[a:b], scores[a:b]) == pytest.approx(max(worth(p, scores[a:b]) for p in every), abs=1e-2)


def test_a_rare_language_at_the_end_of_the_table_is_learned(spark, documents):
    rng = random.Random(3)
    made = lambda lang, n: [(" ".join(rng.choices(WORDS[lang], k=30)), lang) for _ in range(n)]
    rows = [*made("en", 3_000), *[("the same text", "en")] * 500, *made("de", 20)]
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string").coalesce(1))
    docs = documents([(1, " ".join(WORDS["de"])), (2, " ".join(WORDS["en"])), (3, "...x")])
    got = {r.doc_id: r.lang for r in docs.select("doc_id", language_spans(model, docs["text"])["lang"].alias("lang")).collect()}
    assert model.languages == ["de", "en"] and model.languages[model.usual] == "en"
    assert (got[1], got[2]) == ("de", "en")


def test_nothing_to_learn_from(spark, documents):
    unlabelled = fit_languages(spark.createDataFrame([("x", None)], "text string, lang string"))
    docs = documents([(1, "x"), (2, "7")])
    got = docs.select("doc_id", language_spans(unlabelled, docs["text"])["lang"].alias("lang")).collect()
    assert {r.doc_id: r.lang for r in got} == {1: None, 2: "und"}
