from __future__ import annotations

import random

import pytest

from clickstar.llm import source_mix
from clickstar.llm.source_mix import mix_sources


def schedule(spark, curves):
    return spark.createDataFrame([(s, float(at), float(w)) for s, points in curves.items() for at, w in points],
                                 "source string, at double, weight double")


def rows(spark, sizes):
    return spark.createDataFrame([(i, s, n, "x", 0) for i, (s, n) in enumerate(sizes)],
                                 "doc_id long, source string, size long, part string, target int").repartition(6)


def shared(sizes, weights, share, repeats):
    """Targets by sharing out again and again what full sources can't take."""
    total = share * sum(sizes.values())
    full = set()
    while True:
        rest = {s: w for s, w in weights.items() if s not in full and sizes.get(s)}
        rate = (total - sum(repeats * sizes[s] for s in full)) / sum(rest.values()) if rest else 0
        more = {s for s, w in rest.items() if w * rate > repeats * sizes[s]}
        if not more:
            return {s: repeats * sizes[s] if s in full else weights.get(s, 0) * rate if sizes[s] else 0 for s in sizes}
        full |= more


def test_sources_meet_their_targets(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "PARTS", 7)
    rng = random.Random(3)
    sizes = [(rng.choice(["a", "a", "a", "b", "c", None, "unweighted"]), rng.choice([0, 1, 5, 90, 3000])) for _ in range(400)]
    sizes += [("tiny", 10), ("empty", 0), ("a", None), ("b", -4)]
    curves = {"a": [(0, 1), (1, 1)], "b": [(0, 4), (1, 2)], "c": [(0, 0), (0.5, 4), (1, 0)], None: [(0, 1), (1, 1)],
              "tiny": [(0, 9), (1, 9)], "empty": [(0, 5), (1, 5)]}
    docs, plan = rows(spark, sizes), schedule(spark, curves)
    got = mix_sources(docs, plan, share=1.5, repeats=2).collect()
    by_source = {s: sum(max(n or 0, 0) for o, n in sizes if o == s) for s, _ in sizes}
    want = shared(by_source, {"a": 1, "b": 3, "c": 2, None: 1, "tiny": 9, "empty": 5}, 1.5, 2)
    assert len(got) == len(sizes)
    for s in by_source:
        own = [r for r in got if r.source == s]
        assert {r.source_size for r in own} == {by_source[s]}
        assert own[0].target == pytest.approx(want[s])
        assert sum(r.taken for r in own) == pytest.approx(want[s], abs=0.51)
    assert all(r.taken <= 2 * r.size and r.taken == sum(x.words for x in r.readings) for r in got)
    assert sorted(got, key=str) == sorted(mix_sources(docs.repartition(3), plan, share=1.5, repeats=2).collect(), key=str)


def test_positions_follow_the_weights(spark):
    curves = {"early": [(0, 2), (1, 0)], "late": [(0, 0), (1, 2)], "steps": [(0, 1), (0.5, 1), (0.5, 3), (1, 3)]}
    got = mix_sources(rows(spark, [(s, 1) for s in curves for _ in range(1000)]), schedule(spark, curves)).collect()
    first = [r.readings[0].position for r in got if r.readings]
    assert first == sorted(first) and 0 <= first[0] and first[-1] <= 1
    before_half = {s: sum(r.source == s and r.readings[0].position < 0.5 for r in got if r.readings) for s in curves}
    taken = {s: sum(r.taken for r in got if r.source == s) for s in curves}
    assert before_half["early"] / taken["early"] == pytest.approx(0.75, abs=0.01)
    assert before_half["late"] / taken["late"] == pytest.approx(0.25, abs=0.01)
    assert before_half["steps"] / taken["steps"] == pytest.approx(0.25, abs=0.01)


def test_no_rows(spark):
    assert mix_sources(rows(spark, []), schedule(spark, {"a": [(0, 1), (1, 1)]})).count() == 0
