"""Repeatable monthly jobs: reruns, stopped runs, backfills and merged histories."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from clickstar.operators import clean, dimensions, history
from clickstar.plans import jobs, reports
from clickstar.sources.events import read_export
from clickstar.sources.lake import read_event_month, replace_lake_month


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_shorter_reload_leaves_no_stale_day(spark, sf0001, scratch):
    lake = os.path.join(scratch, "lake")
    full = clean.clean_events(read_export(spark, sf0001, 2024, 1), 1, 2024)
    replace_lake_month(full, lake, 2024, 1)
    replace_lake_month(full.where(F.col("day") <= 10), lake, 2024, 1)
    days = {r.day for r in read_event_month(spark, lake, 2024, 1).select("day").distinct().collect()}
    assert max(days) <= 10


def test_upsert_dimension_rerun_is_noop(spark, sf0001, scratch):
    root = os.path.join(scratch, "dim")
    merged = sorted_rows(jobs.upsert_product_dimension(spark, sf0001, root=root))
    table = history.BucketedTable(spark, root, history.PRODUCT_DIMENSION_SCHEMA)
    merges = table.log()
    assert sorted_rows(jobs.upsert_product_dimension(spark, sf0001, root=root)) == merged
    assert table.log() == merges
    # The latest month's rows are exactly that month's dimension.
    latest = jobs._export_months(spark, sf0001)[-1]
    dim = dimensions.dim_product(reports.month_clean(spark, sf0001, *latest))
    got = table.read().where((F.col("last_year") == latest[0]) & (F.col("last_month") == latest[1]))
    assert sorted_rows(got.select("product_id", "category_id", "brand", "price")) == sorted_rows(dim)


def test_upsert_brute_force(spark, sf0001, scratch):
    expected = {}
    for year, month in jobs._export_months(spark, sf0001):
        for r in dimensions.dim_product(reports.month_clean(spark, sf0001, year, month)).collect():
            expected[(r.product_id, r.category_id)] = (r.brand, r.price, year, month)
    got = jobs.upsert_product_dimension(spark, sf0001, root=os.path.join(scratch, "dim"))
    assert {(r.product_id, r.category_id): (r.brand, r.price, r.last_year, r.last_month)
            for r in got.collect()} == expected


def test_scd2_brute_force_and_rerun(spark, sf0001, scratch):
    from datetime import date
    versions = {}
    for year, month in jobs._export_months(spark, sf0001):
        start = date(year, month, 1)
        for r in dimensions.dim_product(reports.month_clean(spark, sf0001, year, month)).collect():
            key = (r.product_id, r.category_id)
            chain = versions.setdefault(key, [])
            if chain and chain[-1][3] is None and (chain[-1][0], chain[-1][1]) == (r.brand, r.price):
                continue
            if chain and chain[-1][3] is None:
                chain[-1] = (*chain[-1][:3], start)
            chain.append((r.brand, r.price, start, None))
    expected = sorted((k[0], k[1], b, p, f, t, t is None) for k, chain in versions.items()
                      for b, p, f, t in chain)
    root = os.path.join(scratch, "hist")
    got = sorted(tuple(r) for r in jobs.product_history_scd2(spark, sf0001, root=root).collect())
    assert got == expected
    again = sorted(tuple(r) for r in jobs.product_history_scd2(spark, sf0001, root=root).collect())
    assert again == expected


def test_merges_write_only_the_buckets_they_change(spark, scratch):
    def month(prices):
        return spark.createDataFrame([(str(p), "c", "b", float(x)) for p, x in prices.items()],
                                     "product_id string, category_id string, brand string, price double")

    table = history.BucketedTable(spark, scratch, history.PRODUCT_HISTORY_SCHEMA)
    first = dict.fromkeys(range(40), 1)
    history.merge_product_history(table, month(first), 2024, 1)
    history.merge_product_history(table, month({**first, 7: 2}), 2024, 2)  # one price changes
    history.merge_product_history(table, month(first | {7: 2}), 2024, 3)  # nothing does
    assert [len(m.buckets) for m in table.log()][1:] == [1, 0]
    assert os.listdir(os.path.join(scratch, "data", "v=2"))[:1] and not os.path.exists(os.path.join(scratch, "data", "v=3"))
    rows = table.read()
    assert rows.count() == 41 and rows.where("product_id = '7'").count() == 2
    # A merge that stopped before its log entry is redone.
    table.spark.range(1).write.parquet(os.path.join(scratch, "data", "v=4"))
    history.merge_product_history(table, month({7: 3}), 2024, 4)
    assert table.read().where("is_current and product_id = '7'").first().price == 3


def test_join_as_of_equals_a_search_for_each_event(spark, monkeypatch):
    from datetime import date, timedelta
    monkeypatch.setattr(history, "EVENTS_AT_ONCE", 25)
    day = lambda n: date(2024, 1, 1) + timedelta(n)
    events = [(i, "hot" if i % 2 else f"p{i % 10}" if i % 3 else None, "c", day(i % 90)) for i in range(400)]
    versions = [(p, "c", f"{p}-{a}", day(a), None if b is None else day(b))
                for p in ("hot", "p2", "p4") for a, b in ((5, 30), (30, 31), (40, None))]
    got = history.join_as_of(spark.createDataFrame(events, "event int, product_id string, category_id string, d date"),
                             spark.createDataFrame(versions, "product_id string, category_id string, brand string, valid_from date, valid_to date"),
                             F.col("d")).select("event", "brand").collect()
    want = [(i, next((b for q, _, b, start, end in versions if q == p and start <= d and (end is None or d < end)), None))
            for i, p, _, d in events]
    assert sorted(map(tuple, got)) == want


def test_cumulative_summary_reload_counts_once(spark, sf0001, scratch):
    root = os.path.join(scratch, "monthly")
    once = sorted_rows(jobs.cumulative_product_summary(spark, sf0001, root=root))
    year, month = jobs._export_months(spark, sf0001)[0]
    history.replace_month_summary(
        history.monthly_product_summary(reports.month_clean(spark, sf0001, year, month)), root, year, month)
    assert sorted_rows(history.cumulative_summary(spark.read.parquet(root))) == once
