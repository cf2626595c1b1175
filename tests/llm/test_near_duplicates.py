from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
import xxhash
from clickstar.llm.components import connected_components
from clickstar.llm.near_duplicates import close_pairs, near_duplicates


def reach(nodes, linked):
    """Smallest node reachable from each, by plain search."""
    smallest = {}
    for start in sorted(nodes):
        todo = [start] if start not in smallest else []
        while todo:
            n = todo.pop()
            if n not in smallest:
                smallest[n] = start
                todo += [m for m in nodes if m not in smallest and linked(n, m)]
    return smallest


def plain_fingerprint(text):
    words = [w for w in (text or "").encode().lower().split()]
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def test_groups_equal_a_plain_search(documents):
    rng = random.Random(2)
    base = [" ".join(f"w{rng.randrange(5000)}" for _ in range(400)) for _ in range(12)]
    rows = [(i, None if i == 50 else "" if i == 51 else "one two" if i == 52 else
             " ".join(w if rng.random() > 0.002 else "CHANGED" for w in rng.choice(base).split(" ")))
            for i in range(240)]
    prints = {i: plain_fingerprint(t) for i, t in rows}
    want = reach(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    got = near_duplicates(documents(rows).repartition(4), shingle_words=4, max_bits=4).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {
        i: (f"{prints[i]:016x}", want[i]) for i in prints}
    assert 12 < len(set(want.values())) < 240


def test_repeated_and_null_identifiers_and_no_rows(documents):
    got = near_duplicates(documents([(None, "a"), (3, "a"), (3, "b"), (4, "A")]), 4, 4).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, 3), (3, 3), (3, 3), (4, 3)]
    assert near_duplicates(documents([]), 4, 4).count() == 0


def test_close_documents_without_an_identifier(documents):
    words = [f"w{i}" for i in range(3000)]
    rows = [(None, " ".join(words)), (None, " ".join([*words, "more"])), (None, "other"), (9, " ".join(["less", *words])), (9, "words")]
    got = near_duplicates(documents(rows), 4, 4).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 9), (0, 9), (9, 9), (9, 9)]


@pytest.mark.parametrize("batch_rows, crowded", [(7, 50_000), (10_000, 50_000), (7, 20), (50, 100), (10_000, 1)])
@pytest.mark.parametrize("max_bits", [3, 4])
def test_a_dense_group_is_joined_by_few_links(spark, batch_rows, crowded, max_bits):
    rng = random.Random(4)
    bits = {sum(1 << b for b in rng.sample(range(64), rng.randrange(6))) for _ in range(600)}
    signed = [b - (1 << 64) if b >> 63 else b for b in sorted(bits)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        links = [tuple(r) for r in close_pairs(spark.createDataFrame(
            list(enumerate(signed)), "node long, fingerprint long"), max_bits, crowded).collect()]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    close = lambda a, b: ((signed[a] ^ signed[b]) & (1 << 64) - 1).bit_count() <= max_bits
    assert all(close(a, b) for a, b in links)
    pairs = {frozenset(p) for p in links}
    assert reach(range(len(signed)), lambda a, b: frozenset((a, b)) in pairs) == reach(range(len(signed)), close)


def test_many_fingerprints_under_one_key(spark):
    """Made-up fingerprints that agree in their low 28 bits: pairs one bit apart, and nothing else close."""
    rng = np.random.default_rng(6)
    high = np.unique(rng.integers(0, 1 << 34, 60_000)) << 29
    bits = np.concatenate([high, high | 1 << 28])
    frame = spark.createDataFrame(pd.DataFrame({"node": bits, "fingerprint": bits}))
    links = {(min(r), max(r)) for r in close_pairs(frame, 1).collect()}
    assert {(int(h), int(h | 1 << 28)) for h in high} <= links
    assert all((a ^ b).bit_count() <= 1 for a, b in links)


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(5, 5), (2, 3), (3, 2)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in range(7, 60)}, 2: 2, 3: 2}
