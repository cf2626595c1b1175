"""Repair of conversations whose turns are missing, repeated, cut off or out of turn."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

#: What an edit costs. A turn that is cut off costs ``CUT_OFF`` more if it stays.
RENAME, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: Turns of one conversation that are searched, and held in memory, together.
TURNS_AT_ONCE = 512

_SPACE = "\t\n\v\f\r "
#: The initial of the role last written, and what may follow: a system turn only opens a conversation.
_KEPT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
_NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
_ROLES = {"u": "user", "a": "assistant"}
_FAR = 1 << 60


def _edits(turn: tuple[str, str], last: str) -> Iterator[tuple[str, int, str]]:
    """Edits that use up a turn (its role's initial and its fault): initial, cost, role last written then."""
    role, fault = turn
    yield "D", DELETE, last
    if fault not in ("blank", "duplicate"):
        extra = CUT_OFF if fault == "truncated" else 0
        if (last, role) in _KEPT:
            yield "K", extra, role
        yield "R", RENAME + extra, _NEXT[last]


def cheapest_edits(turns: list[tuple[str, str]], start: str = "", ends: tuple[str, ...] = ("", "a")) -> tuple[int, str] | None:
    """Cost and initials of the cheapest edits that make ``turns`` alternate; of equal ones the least text.

    Depth first with branch and bound. A bound for each place and role last written says what the
    rest costs at least. The best complete repair so far, and the best way known to each place,
    cut off every branch that can't beat them; the search ends when none is left. ``start`` is the role
    written before the turns, ``ends`` are the roles they may end with. None if there is no way.
    """
    bounds = [dict.fromkeys(_NEXT, _FAR) for _ in range(len(turns) + 1)]
    bounds[-1].update(dict.fromkeys(ends, 0))
    for i in range(len(turns), -1, -1):
        bound = bounds[i]
        if i < len(turns):
            for last in _NEXT:
                bound[last] = min(cost + bounds[i + 1][then] for _, cost, then in _edits(turns[i], last))
        for _ in _NEXT:  # any number of insertions may come first
            for last, then in _NEXT.items():
                bound[last] = min(bound[last], INSERT + bound[then])
    best, known = (_FAR, ""), {}
    open_nodes = [(0, start, 0, "")]
    while open_nodes:
        i, last, cost, audit = open_nodes.pop()
        way = (cost, audit)
        if (cost + bounds[i][last], audit) >= best or known.get((i, last), (_FAR,)) <= way:
            continue
        known[i, last] = way
        if i == len(turns) and last in ends:
            best = min(best, way)
        steps = [(i, _NEXT[last], cost + INSERT, audit + "I")]
        if i < len(turns):
            steps += [(i + 1, then, cost + more, audit + edit) for edit, more, then in _edits(turns[i], last)]
        open_nodes += sorted(steps, key=lambda s: s[3], reverse=True)  # the least text is tried first
    return best if best[0] < _FAR else None


def _repaired(turns: list[tuple[str, str]], audit: str, last: str) -> tuple[list[dict], str]:
    """The turns (role and text) after the edits, and the role last written."""
    out, rest = [], iter(turns)
    for edit in audit:
        role, text = next(rest) if edit != "I" else ("", "")
        if edit == "D":
            continue
        if edit != "K":
            role = _ROLES[_NEXT[last]]
        last = role[:1]
        out.append({"role": role, "text": text})
    return out, last


class _Conversation:
    """One conversation read turn by turn; parts of it are written as soon as their edits are certain."""

    def __init__(self, ident: object):
        self.ident, self.part, self.audit = ident, 0, []
        self.turns: list[tuple[str, str]] = []
        self.faults: list[str] = []
        self.earlier: list[tuple[list, dict]] = []  # turns searched, and for each end role its start role and edits
        self.costs = {"": (0, "")}  # for each role last written: the cost, and the edits not yet certain
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.first = self.last_turn = None
        self.distinct, self.before, self.written = 0, None, ""
        self.digest, self.between = hashlib.sha256(), ""

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        seen = text.rstrip(_SPACE)
        fault = "blank" if not seen else "duplicate" if repeated else "truncated" if seen[-1] not in ".!?" else ""
        if fault:
            self.counts[fault] += 1
        if self.before is not None and self.before + role[:1] not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.before = role[:1]
        if turn is not None and turn != self.last_turn:
            self.first = turn if self.first is None else self.first
            self.last_turn, self.distinct = turn, self.distinct + 1
        self.turns.append((role, text))
        self.faults.append(fault)

    def search(self, ends: tuple[str, ...]) -> None:
        """Find the cheapest edits of the waiting turns for every role they may end with."""
        light = [(role[:1], fault) for (role, _), fault in zip(self.turns, self.faults)]
        ways = {}
        for end in ends:
            found = ((start, cost, audit, cheapest_edits(light, start, (end,))) for start, (cost, audit) in self.costs.items())
            some = [(cost + more[0], audit + more[1], start, more[1]) for start, cost, audit, more in found if more]
            if some:
                ways[end] = min(some)
        self.costs = {end: way[:2] for end, way in ways.items()}
        self.earlier.append((self.turns, {end: way[2:] for end, way in ways.items()}))
        self.turns, self.faults = [], []

    def certain(self, final: bool = False) -> Iterator[dict]:
        """Parts whose edits no longer depend on what follows."""
        ends = {min(self.costs, key=self.costs.get)} if final else set(self.costs)
        edits: list[str] = []  # of the turns whose best edits are the same for every end, earliest last
        for _, ways in reversed(self.earlier):
            if len(ends) == 1:
                edits.append(ways[min(ends)][1])
            ends = {ways[end][0] for end in ends}
        for (turns, _), audit in zip(self.earlier, reversed(edits)):
            written, self.written = _repaired(turns, audit, self.written)
            for turn in written:
                self.digest.update(f"{self.between}{turn['role']}:{turn['text']}".encode())
                self.between = "\n"
            self.audit.append(audit)
            yield {"id": self.ident, "part": self.part, "turns": written}
            self.part += 1
        self.earlier = self.earlier[len(edits):]
        done = sum(map(len, edits))
        self.costs = {end: (cost, audit[done:]) for end, (cost, audit) in self.costs.items()}

    def finish(self) -> Iterator[dict]:
        self.search(("", "a"))
        cost = min(self.costs.values())[0]
        *parts, last = self.certain(final=True)
        yield from parts
        gaps = self.last_turn - self.first + 1 - self.distinct if self.distinct else 0
        yield {**last, **self.counts, "gaps": gaps, "cost": cost, "audit": "".join(self.audit), "sha256": self.digest.hexdigest()}


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """The cheapest edits that turn every conversation into one a model can learn from.

    A repaired conversation may open with a system turn; then user and assistant alternate, and the assistant
    has the last word. A turn is kept, given the other role, or deleted; empty turns may be inserted. Blank turns, and
    turns whose role and text an earlier one has, must go; texts without a final mark cost extra if they stay.

    Turns are taken in order of ``turn_col``, nulls first, then role and text. A conversation of any length passes
    through its task in order, ``TURNS_AT_ONCE`` turns at a time: what later turns can't change is written at once.

    Returns ``id_col``, part (from 0), turns (role and text after repair); one row for every
    ``TURNS_AT_ONCE`` turns. The last part of a conversation also has gaps (turn numbers missing), the counts
    blank, duplicate, truncated and illegal (neighbours whose roles don't fit), cost, audit (initials of keep, rename,
    delete and insert, in order) and sha256 (of ``role:text`` after repair, joined by newlines); other parts have nulls there.
    Null roles and texts count as a space. Null identifiers form one conversation. An empty table gives an empty result.
    """
    id_type = turns.schema[id_col].dataType
    space = F.lit(" ")
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"),
                        F.coalesce(F.col(role_col), space).alias("role"), F.coalesce(F.col(text_col), space).alias("text"))
    copy = F.row_number().over(Window.partitionBy("id", "role", "text").orderBy(F.asc_nulls_first("turn")))
    ordered = (rows.withColumn("copy", copy).repartition("id")
               .sortWithinPartitions("id", F.asc_nulls_first("turn"), "role", "text", "copy"))
    kinds = {"gaps": "long", "blank": "long", "duplicate": "long", "truncated": "long", "illegal": "long", "cost": "long",
             "audit": "string", "sha256": "string"}
    turn_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    schema = pa.schema([("id", to_arrow_type(id_type)), ("part", pa.int64()), ("turns", turn_type),
                        *((name, pa.int64() if kind == "long" else pa.string()) for name, kind in kinds.items())])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now: _Conversation | None = None
        for batch in batches:
            out: list[dict] = []
            for ident, turn, role, text, copy in zip(*(c.to_pylist() for c in batch.columns)):
                if now is None or ident != now.ident:
                    out += now.finish() if now else ()
                    now = _Conversation(ident)
                elif len(now.turns) == TURNS_AT_ONCE:
                    now.search(tuple(_NEXT))
                    out += now.certain()
                now.add(turn, role, text, copy > 1)
            yield pa.RecordBatch.from_pylist(out, schema)
        if now:
            yield pa.RecordBatch.from_pylist(list(now.finish()), schema)

    columns = ", ".join(f"{name} {kind}" for name, kind in kinds.items())
    return ordered.mapInArrow(repair, f"id {id_type.simpleString()}, part long, turns array<struct<role:string,text:string>>, "
                                      f"{columns}").withColumnRenamed("id", id_col)
