"""Sessions over several triggers: emitted once, when closed; corrected by late rows."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from clickstar.streaming import sessions
from clickstar.streaming.sessions import current_sessions, update_sessions

START = datetime(2024, 1, 1, 23, 0, tzinfo=timezone.utc)


@pytest.fixture
def trigger(spark, scratch):
    """Feed made-up rows (user, minutes after 23:00, event type, price) as one trigger; return what it closed."""
    def run(batch_id, *rows):
        batch = spark.createDataFrame([(u, START + timedelta(minutes=m), kind, price) for u, m, kind, price in rows],
                                      "user_id string, event_time timestamp, event_type string, price double")
        update_sessions(batch, batch_id, scratch)
        return seen(spark.read.parquet(scratch).where(f"closed = 'true' AND batch_id = {batch_id}"))
    return run


def seen(sessions):
    minute = lambda t: (t.astimezone(timezone.utc) - START).total_seconds() / 60
    return sorted((r.user_id, minute(r.session_start), minute(r.session_end), r.events, r.purchases, r.revenue_cents)
                  for r in sessions.collect())


@pytest.mark.parametrize("fold_after", [50, 2, 1])
def test_sessions_are_emitted_once_closed_and_corrected_when_late_rows_come(spark, scratch, trigger, monkeypatch, fold_after):
    monkeypatch.setattr(sessions, "FOLD_AFTER", fold_after)
    # Exactly 30 minutes stay together, also over midnight; one microsecond more would not.
    assert trigger(0, ("a", 0, "view", 1.0), ("a", 30, "purchase", 2.5), ("b", 10, "view", 1.0)) == []
    assert trigger(1, ("a", 60, None, 1.0), ("c", 75, "view", 1.0)) == [("b", 10, 10, 1, 0, 0)]
    first = [("a", 0, 60, 3, 1, 250), ("c", 75, 75, 1, 0, 0)]
    assert trigger(2, ("d", 400, "view", 1.0)) == first
    assert trigger(3, ("d", 401, "view", 1.0)) == []
    # A late row joins two sessions of b; nobody else's are emitted again.
    assert trigger(4, ("b", 70, "view", 1.0)) == [("b", 70, 70, 1, 0, 0)]
    joined = ("b", 10, 70, 3, 1, 99)
    assert trigger(5, ("b", 40, "purchase", 0.99)) == [joined]
    want = sorted([*first, joined, ("d", 400, 401, 2, 0, 0)])
    assert seen(current_sessions(spark, scratch)) == want
    # The last trigger again, as after a crash.
    assert trigger(5, ("b", 40, "purchase", 0.99)) == [joined]
    assert seen(current_sessions(spark, scratch)) == want


def test_a_snapshot_that_was_stopped_is_written_anew(spark, scratch, trigger):
    for n in range(4):
        trigger(n, ("a", 100 * n, "view", 1.0), ("b", 10 * n, "view", 1.0))
    want = seen(current_sessions(spark, scratch))
    # Files of a stopped run lie there, but the list doesn't name them.
    spark.createDataFrame([], sessions._SCHEMA).write.parquet(f"{scratch}.snapshots/upto=3")
    assert seen(current_sessions(spark, scratch)) == want
    sessions.fold_triggers(spark, scratch, 3)
    assert seen(current_sessions(spark, scratch)) == want
    read = sessions._emitted(spark, scratch).inputFiles()
    assert read and all(".snapshots/upto=3" in path for path in read)


def test_a_little_more_than_the_gap_parts_sessions(spark, scratch, trigger):
    trigger(0, ("a", 0, "view", 1.0), ("a", 30 + 1 / 60_000_000 * 2, "view", 1.0))
    assert len(seen(current_sessions(spark, scratch))) == 2
