from __future__ import annotations

import random
import re
from collections import Counter

from clickstar.llm import decontamination
from clickstar.llm.decontamination import find_benchmark_passages


def plain(docs, items, least=0.8):
    """Best similarity of any window as long as the item, by comparing all of them."""
    split = lambda t: re.findall("[0-9a-z\x80-\U0010ffff]+", (t or "").lower())
    out = {}
    for d, text in docs:
        words = split(text)
        for i, item in items:
            own = split(item)
            k = min(5, len(own))
            shingles = lambda ws: Counter(tuple(ws[j:j + k]) for j in range(len(ws) - k + 1))
            found = [(shingles(words[s:s + len(own)]) & shingles(own)).total() for s in range(len(words) - len(own) + 1)]
            if own and found:
                n = len(own) - k + 1
                similarity = max(found) / (2 * n - max(found))
                if similarity >= least:
                    out[d, i] = similarity
    return out


def test_finds_what_a_full_comparison_finds(spark, documents, monkeypatch):
    rng = random.Random(8)
    fresh = lambda k: [f"W{rng.randrange(400)}" for _ in range(k)]
    items = [(i, " ".join(fresh(rng.randrange(15, 60)))) for i in range(40)]
    items += [(50, "only Three words"), (51, ""), (52, None), (53, "na na na na na na na na")]
    rows = [(900, None), (901, ""), (902, "na " * 9_000), (903, "here ONLY three words, stand")]
    for d in range(200):
        passage = rng.choice(items[:40])[1].split()
        for _ in range(rng.choice([0, 0, 1, 2, 5])):
            passage[rng.randrange(len(passage))] = "other"
        rows.append((d, ", ".join(fresh(rng.randrange(80)) + (passage if d % 2 else []) + fresh(9))))
    want = plain(rows, items)
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    for at_once in (2_000, 15):
        monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", at_once)
        got = {(r.doc_id, r.item_id): r.similarity for r in find_benchmark_passages(documents(rows), benchmark).collect()}
        assert set(got) <= set(want) and len(got) >= 0.98 * len(want) > 30
        assert all(abs(got[k] - want[k]) < 1e-9 or got[k] >= 0.8 for k in got)
        assert {k for k, s in want.items() if s == 1} <= set(got)


def test_no_rows(spark, documents):
    benchmark = spark.createDataFrame([(1, "a b c")], "item_id int, text string")
    assert find_benchmark_passages(documents([]), benchmark).count() == 0
    assert find_benchmark_passages(documents([(1, "a b c")]), benchmark.limit(0)).count() == 0


def test_more_groups_of_items_than_bits(spark, documents, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", 2)
    items = [(i, " ".join(f"w{i}x{j}" for j in range(8))) for i in range(180)]
    rows = [(i, f"before it {text} behind it {text}") for i, text in items] + [(999, "nothing of that kind stands in here")]
    got = find_benchmark_passages(documents(rows), spark.createDataFrame(items, "item_id int, text string")).collect()
    # Of two equally good places the first is given.
    assert sorted(map(tuple, got)) == [(i, i, 2, 8, 1.0) for i in range(180)]
