"""Rows that arrive in a later month's export reach their own month, once."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from clickstar.plans.late_events import recover_late_events
from clickstar.schemas import EVENT_COLUMNS


def test_late_rows_join_their_month_once(spark, scratch):
    # Made-up events: (month, day, type, price, file).
    rows = [
        (1, 5, "purchase", 10.10, "2024-Jan.csv"),
        (1, 6, None, 5.0, "2024-Jan.csv"),
        (1, 5, "purchase", 10.10, "2024-Feb.csv"),  # the lake holds it already
        (1, 6, None, 5.0, "2024-Feb.csv"),  # so too, without a type
        (1, 31, "purchase", 7.05, "2024-Feb.csv"),  # late
        (1, 31, "purchase", 7.05, "2024-Mar.csv"),  # the same once more
        (3, 1, "purchase", 9.0, "2024-Feb.csv"),  # dated ahead
        (1, 31, "view", float("nan"), "2024-Feb.csv"),  # incomplete
        (2, 2, "view", 1.0, "2024-Mar.csv"),  # February has a file but no row of its own
    ]
    events = [(datetime(2024, m, d, 12, tzinfo=timezone.utc), kind, "1", "2", "a.b", "c", price, "u", "s", file)
              for m, d, kind, price, file in rows]
    events.append((datetime(2023, 12, 31, tzinfo=timezone.utc), "view", "1", "2", "a.b", "c", 1.0, "u", "s",
                   "2024-Jan.csv"))  # December has no file
    tables, lake = os.path.join(scratch, "tables"), os.path.join(scratch, "lake")
    kinds = ["timestamp", *["string"] * 5, "double", *["string"] * 3]
    spark.createDataFrame(events, ", ".join(f"{c} {k}" for c, k in zip((*EVENT_COLUMNS, "source_file"), kinds))
                          ).write.parquet(os.path.join(tables, "shop_events.parquet"))
    expected = [(2024, 1, 2, 1, 10.1, 7.05), (2024, 2, 0, 1, 0.0, 0.0), (2024, 3, 0, 0, 0.0, 0.0)]
    for _ in range(2):
        assert sorted(map(tuple, recover_late_events(spark, tables, lake).collect())) == expected
    assert spark.read.parquet(lake).count() == 4
