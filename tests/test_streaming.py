"""Streaming jobs: exports arriving in several files and runs give the batch result,
and restarting from the checkpoint neither loses nor repeats rows."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

import oracle
from clickstar.plans import report_sql
from clickstar.streaming import jobs as sj
from clickstar.streaming.sessions import current_sessions


def _split(sf_dir, folder, parts):
    table = pq.read_table(os.path.join(sf_dir, "shop_events.parquet"))
    paths = []
    for i, names in enumerate(parts):
        mask = [f in names for f in table.column("source_file").to_pylist()]
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.filter(mask), path)
        paths.append(path)
    return paths


def _months(sf_dir):
    from clickstar.schemas import MONTH_ABBR
    table = pq.read_table(os.path.join(sf_dir, "shop_events.parquet"), columns=["source_file"])
    return sorted(set(table.column("source_file").to_pylist()),
                  key=lambda f: (f[:4], MONTH_ABBR.index(f[5:8])))


@pytest.fixture(scope="module")
def arrivals(sf0001, tmp_path_factory):
    """The event table split into three export files mixing months out of order."""
    files = _months(sf0001)[::-1]
    return _split(sf0001, tmp_path_factory.mktemp("mixed"), [files[0::3], files[1::3], files[2::3]])


@pytest.fixture(scope="module")
def in_order(sf0001, tmp_path_factory):
    """The event table split into three export files arriving in calendar order."""
    files = _months(sf0001)
    third = (len(files) + 2) // 3
    return _split(sf0001, tmp_path_factory.mktemp("ordered"),
                  [files[i:i + third] for i in range(0, len(files), third)])


def arrive(path, inbox):
    os.makedirs(inbox, exist_ok=True)
    target = os.path.join(inbox, os.path.basename(path))
    with open(path, "rb") as src, open(target, "wb") as dst:
        dst.write(src.read())


def test_lake_from_several_arrivals_and_restart(spark, sf0001, arrivals, scratch):
    inbox, lake, ckpt = (os.path.join(scratch, n) for n in ("inbox", "lake", "ckpt"))
    arrive(arrivals[0], inbox)
    sj.run_clean_to_lake(spark, inbox, lake, ckpt)
    for path in arrivals[1:]:
        arrive(path, inbox)
        sj.run_clean_to_lake(spark, inbox, lake, ckpt)
    # A restart with nothing new, and a batch replayed by hand, change nothing.
    sj.run_clean_to_lake(spark, inbox, lake, ckpt)
    sj.append_new_clean_rows(spark.read.parquet(arrivals[1]), lake)
    got = spark.read.parquet(lake).select(*report_sql_columns())
    assert oracle.diff(got, report_sql.CLEAN_EVENTS, sf0001) is None


def report_sql_columns():
    from clickstar.schemas import CLEAN_COLUMNS
    return list(CLEAN_COLUMNS)


def test_copy_arriving_later_is_written_once(spark, sf0001, scratch):
    table = pq.read_table(os.path.join(sf0001, "shop_events.parquet"))
    inbox, lake, ckpt = (os.path.join(scratch, n) for n in ("inbox", "lake", "ckpt"))
    os.makedirs(inbox)
    pq.write_table(table, os.path.join(inbox, "a.parquet"))
    sj.run_clean_to_lake(spark, inbox, lake, ckpt)
    before = spark.read.parquet(lake).count()
    pq.write_table(table.slice(0, 500), os.path.join(inbox, "b.parquet"))
    sj.run_clean_to_lake(spark, inbox, lake, ckpt)
    assert spark.read.parquet(lake).count() == before


def test_dedup_stream_restart(spark, sf0001, scratch):
    sj.stream_dedup_events(spark, sf0001, run_dir=scratch)
    got = sj.stream_dedup_events(spark, sf0001, run_dir=scratch)
    assert oracle.diff(got, report_sql.STREAM_DEDUP_EVENTS, sf0001) is None


def _drive(spark, scratch, paths):
    from pyspark.sql import functions as F
    inbox, lake = os.path.join(scratch, "inbox"), os.path.join(scratch, "lake")
    funnel_out, hourly_out = os.path.join(scratch, "funnel"), os.path.join(scratch, "hourly")
    for path in paths:
        arrive(path, inbox)
        sj.run_clean_to_lake(spark, inbox, lake, os.path.join(scratch, "ck_lake"))
        sj._run(sj.product_funnel_stream(sj.lake_stream(spark, lake)).writeStream.outputMode("update")
                .foreachBatch(sj.append_per_batch(funnel_out)), os.path.join(scratch, "ck_f"), None)
        hourly = sj.hourly_revenue_stream(sj.lake_stream(spark, lake)).select(
            F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
            "events", "purchases", "revenue_cents")
        sj._run(hourly.writeStream.outputMode("update").foreachBatch(sj.append_per_batch(hourly_out)),
                os.path.join(scratch, "ck_h"), None)
    cents = (F.col("revenue_cents") / 100.0).alias("revenue")
    funnel = sj.latest_per_key(spark.read.parquet(funnel_out), ["product_id"]).select(
        "product_id", "view", "cart", "purchase", cents)
    hourly = sj.latest_per_key(spark.read.parquet(hourly_out), ["window_start"]).select(
        "window_start", "window_end", "events", "purchases", cents)
    return funnel, hourly


def test_funnel_and_hourly_in_any_arrival_order(spark, sf0001, arrivals, scratch):
    funnel, hourly = _drive(spark, scratch, arrivals)
    assert oracle.diff(funnel, report_sql.STREAM_PRODUCT_FUNNEL, sf0001) is None
    assert oracle.diff(hourly, report_sql.STREAM_HOURLY_REVENUE, sf0001) is None


@pytest.mark.parametrize("order", ["in_order", "arrivals"])
def test_sessions_in_any_arrival_order(spark, sf0001, order, request, scratch):
    inbox, lake, table = (os.path.join(scratch, n) for n in ("inbox", "lake", "sessions"))
    for path in request.getfixturevalue(order):
        arrive(path, inbox)
        sj.run_clean_to_lake(spark, inbox, lake, os.path.join(scratch, "ck_lake"))
        sj.run_user_sessions(spark, lake, table, os.path.join(scratch, "ck_sessions"))
    got = current_sessions(spark, table).selectExpr(
        "user_id", "session_start", "session_end", "events", "purchases", "revenue_cents / 100.0D AS revenue")
    assert oracle.diff(got, report_sql.STREAM_USER_SESSIONS, sf0001) is None
