from __future__ import annotations

import hashlib
import random

import pytest
from clickstar.llm.content_sort import distinct_documents, exact_duplicates


def expected(rows, pick):
    fold = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    groups = {}
    for i, text in rows:
        groups.setdefault(fold(text), []).append(i)
    return sorted((i, pick(groups[fold(t)]), len(groups[fold(t)]), i == pick(groups[fold(t)]),
                   hashlib.sha256(fold(t).encode()).hexdigest()) for i, t in rows)


@pytest.mark.parametrize("keep, pick", [("smallest", min), ("largest", max)])
def test_equals_a_plain_grouping(documents, keep, pick):
    rng = random.Random(3)
    header = "one header that many texts share, longer than what splitters see "
    texts = ["hot copy", "Hot Copy", "É x", "é x", "", None, "a", "A ", "b" * 50_000]
    texts += [header + str(n) for n in range(40)]
    rows = [(i, "hot copy" if i % 3 == 0 else rng.choice(texts)) for i in range(600)]
    got = exact_duplicates(documents(rows).repartition(5), keep=keep)
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, got.collect())) == expected(rows, pick)


def test_null_and_repeated_identifiers_and_no_rows(documents):
    got = exact_duplicates(documents([(None, "a"), (None, "a"), (7, "b"), (7, "b"), (8, "b")]))
    assert sorted((r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in got.collect()) == [
        (0, None, 2, True), (0, None, 2, True), (7, 7, 3, True), (7, 7, 3, True), (8, 7, 3, False)]
    assert exact_duplicates(documents([])).count() == 0


def test_unknown_choice_is_an_error(documents):
    with pytest.raises(ValueError):
        exact_duplicates(documents([]), keep="newest")


def test_distinct_documents_are_whole_rows(spark):
    rng = random.Random(5)
    rows = [(i if i % 7 else None, rng.choice(["hot", "Hot", "hot", None, "", "É", "é", "b" * 9000]), i) for i in range(1, 500)]
    rows += [(900, "twice", 1), (900, "twice", 1), (900, "another", 2), (None, "unnamed", 3), (None, "unnamed", 4)]
    # Column names that the sort uses itself must not clash.
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest long").repartition(4)
    got = distinct_documents(docs)
    assert got.columns == docs.columns
    want = {}
    for i, text, _ in rows:
        fold = (text or "").replace("H", "h")
        want[fold] = min(want.get(fold, 10**9), i or 10**9)
    assert sorted(((r.text or "").replace("H", "h"), r.doc_id or 10**9) for r in got.collect()) == sorted(want.items())
    assert distinct_documents(docs.limit(0)).count() == 0
