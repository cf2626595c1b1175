from __future__ import annotations

import math
import random
import re
from collections import Counter

from clickstar.llm import lexical_search
from clickstar.llm.lexical_search import rank_documents

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, top):
    held = [(i, Counter(terms(text))) for i, text in docs]
    n_docs, n_terms = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in held:
            m = 10 + 90 * c.total() * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(terms(text)) if c[t])
            if score > 0:
                scores.append((-score, math.inf if i is None else i))
        out += [(item, k + 1, None if i == math.inf else i, -s) for k, (s, i) in enumerate(sorted(scores)[:top])]
    return Counter(out)


def corpus(seed, n):
    rng = random.Random(seed)
    words = ["the", "of", "Ünder", "x1"] + [f"w{i}" for i in range(60)]
    text = lambda: rng.choice([" ", "-", ". "]).join(rng.choices(words, [40, 20, 5, 5] + [1] * 60, k=rng.randrange(60)))
    return [(i, text()) for i in range(n)], [(i, text()) for i in range(12)]


def check(documents, spark, docs, items, top=10):
    found = rank_documents(documents(docs).repartition(5), spark.createDataFrame(items, "item_id long, text string"), top)
    assert Counter(tuple(r) for r in found.collect()) == plain(docs, items, top)


def test_equals_scoring_every_document(documents, spark):
    docs, items = corpus(1, 300)
    odd = [(900, None), (901, ""), (902, "!?"), (903, "THE " * 5000), (904, docs[0][1]), (905, docs[0][1]), (None, "w1 w2 w3")]
    check(documents, spark, docs + odd, items + [(50, None), (51, ""), (52, "nowhere"), (53, "The the THE")])


def test_many_slices_and_bundles(documents, spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "DOCUMENTS_AT_ONCE", 20)
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 3)
    monkeypatch.setattr(lexical_search, "COUNTS_AT_ONCE", 10)
    monkeypatch.setattr("clickstar.llm.words.BYTES_AT_ONCE", 500)
    docs, items = corpus(2, 200)
    check(documents, spark, docs, items, top=3)


def test_empty_tables(documents, spark):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert rank_documents(documents([]), items).count() == 0
    assert rank_documents(documents([(1, "a b")]), items.limit(0)).count() == 0
