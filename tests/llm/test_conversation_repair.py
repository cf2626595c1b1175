from __future__ import annotations

import hashlib
import itertools
import random
import re

from clickstar.llm import conversation_repair
from clickstar.llm.conversation_repair import cheapest_edits, repair_conversations

GOOD = re.compile("(s?(ua)+)?")


def plain(turns):
    """Try every sequence of edits, with up to two insertions at any place."""
    best = None
    for kinds in itertools.product("KRD", repeat=len(turns)):
        cost = 0
        for (role, fault), kind in zip(turns, kinds):
            if kind != "D" and fault in ("blank", "duplicate"):
                break
            cost += {"K": 0, "R": 3, "D": 4}[kind] + (3 if kind != "D" and fault == "truncated" else 0)
        else:
            for inserted in itertools.product(range(3), repeat=len(turns) + 1):
                total = cost + 3 * sum(inserted)
                if best and total > best[0]:
                    continue
                audit = "".join("I" * inserted[i] + (kinds[i] if i < len(turns) else "") for i in range(len(turns) + 1))
                roles, rest = "", iter(turns)
                for edit in audit:
                    role = next(rest)[0] if edit != "I" else ""
                    if edit != "D":
                        roles += role if edit == "K" else "a" if roles[-1:] == "u" else "u"
                if GOOD.fullmatch(roles):
                    best = min(best or (total, audit), (total, audit))
    return best


def test_edits_are_the_cheapest_of_all():
    rng = random.Random(5)
    for n in (0, 1, 2, 3, 4, 4, 4) * 12:
        turns = [(rng.choice("ssuuaax"), rng.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(n)]
        assert cheapest_edits(turns) == plain(turns), turns


def made_up_chat(rng, n):  # invented turns, damaged for the test
    return [(rng.choice([None, *range(n)]), rng.choice(["system", "user", "user", "assistant", "assistant", None, ""]),
             rng.choice(["Yes.", "No!", "maybe", " \n", None, "", f"é{rng.randrange(9)}? "])) for _ in range(n)]


def expected(turns):
    rows = sorted(((t is not None, t or 0, r if r is not None else " ", x if x is not None else " ") for t, r, x in turns))
    seen, light, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
    for _, _, role, text in rows:
        last = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "" if last[0] in ".!?" else "truncated"
        seen.add((role, text))
        light.append((role[:1], fault))
        if fault:
            counts[fault] += 1
    counts["illegal"] = sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(light, light[1:]))
    cost, audit = cheapest_edits(light)
    out, rest = [], iter(rows)
    for edit in audit:
        _, _, role, text = next(rest) if edit != "I" else (0, 0, "", "")
        if edit != "D":
            out.append((role if edit == "K" else "assistant" if out and out[-1][0][0] == "u" else "user") + ":" + text)
            out[-1] = (out[-1].split(":")[0], out[-1].split(":", 1)[1])
    known = {t for t, _, _ in turns if t is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    return {**counts, "gaps": gaps, "cost": cost, "audit": audit, "turns": out,
            "sha256": hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()}


def check(spark, chats):
    rows = [(c, *turn, "x") for c, turns in chats.items() for turn in turns]
    got = repair_conversations(spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string, part string").repartition(5)).collect()
    for c, turns in chats.items():
        parts = sorted((r for r in got if r.conv_id == c), key=lambda r: r.part)
        want = expected(turns)
        assert [(t.role, t.text) for p in parts for t in p.turns] == want.pop("turns")
        assert {name: parts[-1][name] for name in want} == want
        assert all(p.cost is None for p in parts[:-1])


def test_repaired_conversations(spark):
    rng = random.Random(7)
    check(spark, {c: made_up_chat(rng, rng.randrange(1, 12)) for c in [None, *range(40)]})


def test_long_conversations_pass_in_parts(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "TURNS_AT_ONCE", 4)
    rng = random.Random(8)
    check(spark, {c: made_up_chat(rng, rng.randrange(1, 60)) for c in range(25)})


def test_no_rows(spark):
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
