"""Carts left without a purchase: reports, withdrawals, order of arrival and restarts."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from clickstar.operators.clean import add_date_parts
from clickstar.plans import report_sql
from clickstar.streaming.carts import _TABLE, all_left_carts, update_left_carts
from clickstar.streaming.jobs import stream_abandoned_carts
from oracle import diff
from pyspark.sql import functions as F

START = datetime(2024, 1, 31, 23, 0, tzinfo=timezone.utc)


def minute(t):
    return (t.astimezone(timezone.utc) - START).total_seconds() / 60


@pytest.fixture
def carts(spark, scratch):
    """Feed made-up rows (user, minutes after 23:00, event type, price) as one trigger; return what it wrote."""
    lake, table = f"{scratch}/lake", f"{scratch}/carts"

    def run(batch_id, *rows, replay=False):
        batch = add_date_parts(spark.createDataFrame(
            [(u, "p", START + timedelta(minutes=m), kind, price) for u, m, kind, price in rows],
            "user_id string, product_id string, event_time timestamp, event_type string, price double"))
        if not replay:
            batch.write.mode("append").partitionBy("year", "month", "day").parquet(lake)
        update_left_carts(batch, batch_id, lake, table)
        wrote = spark.read.schema(_TABLE).parquet(table).where(F.col("batch_id") == batch_id).collect()
        return sorted((r.action, r.user_id, minute(r.carted_at), r.price) for r in wrote)

    run.left = lambda: sorted((r.user_id, minute(r.carted_at), r.price) for r in all_left_carts(spark, lake, table).collect())
    return run


def test_reports_after_an_hour_and_withdraws_what_late_rows_settle(carts):
    assert carts(0, ("a", 0, "cart", 5.0), ("a", 0, "cart", 4.0), ("b", 30, "cart", 1.0), ("c", 60, "view", 1.0)) == []
    assert carts.left() == [("a", 0, 4.0), ("b", 30, 1.0)]
    # One minute after its hour a cart is reported, though no row of its shopper has come.
    assert carts(1, ("c", 61, "view", 1.0)) == [("report", "a", 0, 4.0)]
    assert carts(1, ("c", 61, "view", 1.0), replay=True) == [("report", "a", 0, 4.0)]
    assert carts(2, ("b", 90, "purchase", 1.0), ("c", 300, "view", 1.0)) == []  # bought in the last minute
    assert carts.left() == [("a", 0, 4.0)]
    # A late row renews the cart: the old report goes, a new one comes.
    assert carts(3, ("a", 45, "cart", 6.0)) == [("report", "a", 45, 6.0), ("withdraw", "a", 0, 4.0)]
    assert carts(4, ("a", 45, "purchase", 6.0)) == [("withdraw", "a", 45, 6.0)]
    assert carts.left() == []


def test_any_order_of_arrival_gives_what_a_plain_search_finds(carts):
    rng = random.Random(5)
    rows = list({(rng.choice("abc"), rng.randrange(0, 3000, 10), rng.choice(["cart", "cart", "purchase", "view"]), 1.0)
                 for _ in range(250)})
    rng.shuffle(rows)
    for n in range(4):
        carts(n, *rows[n::4])
    settles = lambda c, e: e[0] == c[0] and 0 <= e[1] - c[1] <= 60 and (e[2] == "purchase" or e[2] == "cart" and e[1] > c[1])
    want = sorted((c[0], c[1], 1.0) for c in rows if c[2] == "cart" and not any(settles(c, e) for e in rows))
    assert len(want) > 10 and carts.left() == want


@pytest.mark.parametrize("tables", ["sf0001", "odd_tables"])
def test_whole_table(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert diff(stream_abandoned_carts(spark, folder), report_sql.STREAM_ABANDONED_CARTS, folder) is None
