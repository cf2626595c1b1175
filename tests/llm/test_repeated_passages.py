from __future__ import annotations

import random
import re

from clickstar.llm import repeated_passages
from clickstar.llm.repeated_passages import remove_repeated_passages


def plain(rows, window):
    words = {i: re.findall("[^\x20\x09-\x0D]+", text or "") for i, text in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k:k + window]), i)
    out = {}
    for i, own in words.items():
        gone = {k + j for k in range(len(own) - window + 1) if first[tuple(own[k:k + window])] < i for j in range(window)}
        out[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    return out


def passages(seed, n):
    rng = random.Random(seed)
    fresh = lambda k: [f"w{rng.randrange(300)}" for _ in range(k)]
    shared = [fresh(rng.randrange(10, 40)) for _ in range(6)]
    rows = []
    for i in range(n):
        text = fresh(rng.randrange(30))
        for _ in range(rng.randrange(4)):
            text += rng.choice(shared) + fresh(rng.randrange(5)) + rng.choice([[], ["same"] * rng.randrange(40)])
        rows.append((i * 3 + 1, rng.choice([" ", "\n", " \t ", "\x0b"]).join(text)))
    return rows


def check(documents, rows, window=13):
    got = remove_repeated_passages(documents(rows).repartition(6), window)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got.collect()} == plain(rows, window)


def test_equals_a_plain_removal(documents):
    odd = [(2000, None), (2001, ""), (2002, "a\xa0b c\x1cd"), (2003, "one " * 9_000), (2004, "x " + "one " * 9_000)]
    check(documents, passages(1, 200) + odd)


def test_common_minimisers_change_no_result(documents, monkeypatch):
    monkeypatch.setattr(repeated_passages, "COMMON_SHARE", 0)
    check(documents, passages(2, 150))


def test_full_buckets_change_no_result(documents, monkeypatch):
    monkeypatch.setattr(repeated_passages, "WINDOWS_AT_ONCE", 3)
    check(documents, passages(4, 150))


def test_repeated_and_null_identifiers_and_no_rows(documents):
    text = " ".join(map(str, range(15)))
    got = remove_repeated_passages(documents([(None, text), (4, text), (4, text), (5, "y " + text)])).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (4, 0), (4, 0), (5, 15)]
    assert remove_repeated_passages(documents([])).count() == 0
