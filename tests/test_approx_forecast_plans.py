"""Approximate reports within their stated bounds, forecasting edge cases, and plan shape."""

from __future__ import annotations

import contextlib
import io
import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from clickstar.functions.category import top_level
from clickstar.operators import approx, sessions
from clickstar.plans import jobs, reports
from clickstar.sources.lake import read_event_month, replace_lake_month


def test_approx_daily_users_within_five_percent(spark, sf001):
    approx_rows = {r.date_id: (r.approx_users, r.rows)
                   for r in reports.approx_daily_unique_users(spark, sf001).collect()}
    exact = {r.date_id: (r.users, r.rows) for r in reports.span_clean(spark, sf001)
             .groupBy(F.to_date("event_time").alias("date_id"))
             .agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("rows")).collect()}
    assert set(approx_rows) == set(exact)
    for day, (users, rows) in exact.items():
        est, got_rows = approx_rows[day]
        assert got_rows == rows
        assert abs(est - users) <= 0.05 * users


def test_approx_quantiles_rank_bound(spark, sf001):
    cleaned = reports.month_clean(spark, sf001)
    got = {r.category_level_1: r for r in reports.approx_price_quantiles(spark, sf001).collect()}
    prices = {}
    for r in cleaned.select("category_level_1", "price").collect():
        prices.setdefault(r.category_level_1, []).append(r.price)
    assert set(got) == set(prices)
    for level, values in prices.items():
        values.sort()
        n = len(values)
        assert got[level].n_rows == n
        for q, value in ((0.5, got[level].p50), (0.9, got[level].p90), (0.99, got[level].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, "the estimate is a price of the group"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_heavy_products_thresholds(spark, sf001):
    views = reports.span_clean(spark, sf001).where(F.col("event_type") == "view")
    total = views.count()
    exact = {r.product_id: r["count"] for r in views.groupBy("product_id").count().collect()}
    got = {r.product_id: r.est_views for r in reports.approx_heavy_products(spark, sf001).collect()}
    for product, n in exact.items():
        if n >= 0.01 * total:
            assert product in got
    for product, est in got.items():
        assert exact[product] >= 0.005 * total
        assert abs(est - exact[product]) <= 0.001 * total


def test_sampled_funnel_close_to_full(spark, sf001):
    cleaned = reports.month_clean(spark, sf001)
    full = sessions.sampled_session_funnel(cleaned, fraction=1.0).first()
    sample = sessions.sampled_session_funnel(cleaned, fraction=0.3).first()
    assert full.sampled_sessions == cleaned.select("user_session").distinct().count()
    assert 0 < sample.sampled_sessions < full.sampled_sessions
    assert abs(sample.estimated_sessions - full.sampled_sessions) <= 0.1 * full.sampled_sessions
    for share in ("view_share", "cart_share", "purchase_share"):
        assert abs(sample[share] - full[share]) <= 0.05
    again = sessions.sampled_session_funnel(cleaned, fraction=0.3).first()
    assert again == sample


def test_backtest_months_and_totals(spark, sf001):
    got = {(r.train_year, r.train_month): r for r in jobs.forecast_backtest(spark, sf001).collect()}
    assert sorted(got) == [(2023, 10), (2023, 11), (2023, 12), (2024, 1), (2024, 2)]
    feb = reports.daily_revenue(spark, sf001, 2024, 2).collect()
    row = got[(2024, 1)]
    assert row.days == len(feb)
    assert row.actual_total == pytest.approx(sum(r.total_revenue for r in feb))
    assert row.rmse >= row.mae >= 0


def plan_text(df) -> str:
    """The formatted physical plan, with scan metadata written out in full."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    buffer = io.StringIO()
    try:
        with contextlib.redirect_stdout(buffer):
            df.explain(mode="formatted")
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    return buffer.getvalue()


def test_month_filters_reach_the_scan(spark, sf001):
    text = plan_text(reports.fact_summary(spark, sf001))
    assert "EqualTo(source_file,2024-Jan.csv)" in text
    assert "GreaterThanOrEqual(event_time" in text
    assert "Join" not in text
    assert "Python" not in text and "BatchEvalPython" not in text


def test_lake_month_is_partition_pruned(spark, sf001, scratch):
    replace_lake_month(reports.month_clean(spark, sf001), scratch + "/lake", 2024, 1)
    text = plan_text(read_event_month(spark, scratch + "/lake", 2024, 1))
    assert "PartitionFilters: [isnotnull(year" in text and "(month" in text


def test_reports_stay_on_the_jvm(spark, sf001):
    for run in (reports.star_join_events, reports.segment_conversion, reports.user_sessions_by_gap,
                reports.data_quality_report, reports.monthly_kpis, jobs.parse_event_lines):
        text = plan_text(run(spark, sf001))
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_top_level_matches_first_level(spark):
    df = spark.createDataFrame([("a.b.c",), ("solo",), (".x",), (None,)], "code string")
    assert [r[0] for r in df.select(top_level("code")).collect()] == ["a", "solo", "", None]


def test_stored_summaries_answer_any_range(spark, sf001, scratch):
    path = f"{scratch}/users"
    rolling = {r.date_id: r for r in reports.approx_rolling_users(spark, sf001, path).collect()}
    seen = {}
    for r in reports.span_clean(spark, sf001).select(F.to_date("event_time").alias("d"), "user_id").distinct().collect():
        seen.setdefault(r.d, set()).add(r.user_id)
    exact = lambda first, last: len(set().union(*(users for d, users in seen.items() if first <= d <= last)))
    assert set(rolling) == set(seen)
    for d, r in rolling.items():
        for days, got in ((1, r.users_1d), (7, r.users_7d), (30, r.users_30d)):
            assert got == pytest.approx(exact(d - timedelta(days - 1), d), rel=0.05)
    stored = spark.read.parquet(path)
    first, last = date(2023, 11, 3), date(2024, 2, 9)
    assert approx.users_between(stored, first, last) == pytest.approx(exact(first, last), rel=0.05)
    assert approx.users_between(stored, date(2020, 1, 1), date(2020, 2, 1)) == 0
    # A day is replaced without touching the others.
    one = spark.createDataFrame([(datetime(2023, 11, 3, 12), "only")], "event_time timestamp, user_id string")
    approx.store_daily_users(one, path)
    again = spark.read.parquet(path)
    assert again.count() == len(seen) and approx.users_between(again, first, first) == 1


def test_ordered_funnel_ties_and_time_limit(spark):
    # Made-up sessions: (session, event type, minute).
    rows = [("a", "view", 0), ("a", "cart", 0), ("a", "purchase", 30),  # all in time
            ("b", "cart", 0), ("b", "view", 1), ("b", "purchase", 2),  # carted before viewed
            ("c", "view", 0), ("c", "cart", 20), ("c", "purchase", 31),  # bought too late
            ("d", "view", 0), ("d", "view", 40), ("d", "cart", 50), ("d", "purchase", 70),  # the second view counts
            ("e", "cart", 0), ("e", "purchase", 1)]
    events = spark.createDataFrame([(s, "p", t, datetime(2024, 1, 1, m // 60, m % 60)) for s, t, m in rows],
                                   "user_session string, product_id string, event_type string, event_time timestamp")
    assert tuple(sessions.ordered_product_funnel(events).first()) == ("p", 4, 3, 2, 50.0)
