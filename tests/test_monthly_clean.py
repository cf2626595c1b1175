"""The monthly clean, the product dimension and the funnel on a small hand-made export.

The rows below are made up for the test: one exact copy, a missing brand, a
missing category, an unreadable price and time, a row of the next month, a
row of the same month a year earlier, unknown and missing event types, a
product in two categories and a price tie at half a cent.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clickstar.operators import clean, dimensions, facts, metrics
from clickstar.sources.events import read_events_csv

EXPORT = """event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session
2020-01-04 05:59:59 UTC,view,p1,c1,tech.phone,acme,10.00,u1,s1
2020-01-04 05:59:59 UTC,view,p1,c1,tech.phone,acme,10.00,u1,s1
2020-01-04 06:00:00 UTC,cart,p1,c1,tech.phone,acme,10.00,u1,s1
2020-01-05 11:59:59 UTC,purchase,p1,c1,tech.phone,acme,10.15,u1,s2
2020-01-05 12:00:00 UTC,view,p1,c1,tech.phone,zeta,99.00,u2,s3
2020-01-06 17:00:00 UTC,purchase,p2,c2,home.kitchen.oven.gas.big,bolt,50.00,u2,s4
2020-01-06 18:00:00 UTC,remove_from_cart,p3,c3,misc,core,5.00,u3,s5
2020-01-07 21:00:00 UTC,,p3,c1,tech.phone,core,5.00,u3,s6
2020-01-07 22:00:00 UTC,view,p4,c3,misc,dune,7.00,u3,s6
2020-01-08 10:00:00 UTC,purchase,p4,c3,misc,,7.00,u4,s7
2020-01-08 10:00:00 UTC,view,p4,c3,,dune,7.00,u4,s7
2020-01-08 10:00:00 UTC,view,p4,c3,misc,dune,oops,u4,s7
not-a-time,view,p4,c3,misc,dune,7.00,u4,s7
2020-02-01 00:00:00 UTC,view,p4,c3,misc,dune,7.00,u4,s8
2019-01-15 09:00:00 UTC,view,p4,c3,misc,dune,7.00,u4,s9
"""


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("exports")
    with open(os.path.join(folder, "2020-Jan.csv"), "w") as out:
        out.write(EXPORT)
    return read_events_csv(spark, str(folder), 2020, 1).cache()


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_cleaning_steps_row_counts(raw):
    assert raw.count() == 15
    deduped = clean.dedup_events(raw)
    assert deduped.count() == 14
    complete = clean.drop_incomplete(deduped)
    assert complete.count() == 10
    assert clean.filter_period(complete, 1).count() == 9
    assert clean.filter_period(complete, 1, 2020).count() == 8
    assert clean.clean_events(raw, 1, 2020).count() == 8
    assert clean.dedup_events(deduped).count() == 14


def test_unreadable_fields_become_null(raw):
    assert raw.where(F.col("event_time").isNull()).count() == 1
    assert raw.where(F.col("price").isNull()).count() == 1


def test_fact_summary(raw):
    summary = facts.fact_summary(clean.clean_events(raw, 1, 2020))
    assert rows(summary, "product_id", "view", "cart", "purchase", "total_events",
                "purchase_conversion", "total_revenue") == [
        ("p1", 2, 1, 1, 4, 33.33, 10.15),
        ("p2", 0, 0, 1, 1, None, 50.0),
        ("p3", 0, 0, 0, 0, None, 0.0),
        ("p4", 1, 0, 0, 1, 0.0, 0.0),
    ]


def test_product_dimension_tie_rounds_up(raw):
    dim = dimensions.dim_product(clean.clean_events(raw, 1, 2020))
    assert rows(dim, "product_id", "category_id", "brand", "price") == [
        ("p1", "c1", "acme", 10.08),
        ("p2", "c2", "bolt", 50.0),
        ("p3", "c1", "core", 5.0),
        ("p3", "c3", "core", 5.0),
        ("p4", "c3", "dune", 7.0),
    ]


def test_category_levels_short_and_long_paths(raw):
    dim = dimensions.dim_category(clean.clean_events(raw, 1, 2020))
    assert rows(dim, "category_id", "category_level_1", "category_level_2", "category_level_3",
                "category_level_4") == [
        ("c1", "tech", "phone", None, None),
        ("c2", "home", "kitchen", "oven", "gas"),
        ("c3", "misc", None, None, None),
    ]


def test_dates_and_daily_revenue(raw):
    cleaned = clean.clean_events(raw, 1, 2020)
    dates = rows(dimensions.dim_date(cleaned), "date_id", "day_of_week", "day_name")
    assert [(d.isoformat(), w, n) for d, w, n in dates] == [
        ("2020-01-04", 7, "Saturday"), ("2020-01-05", 1, "Sunday"),
        ("2020-01-06", 2, "Monday"), ("2020-01-07", 3, "Tuesday")]
    fact = facts.fact_events(cleaned)
    daily = rows(metrics.daily_revenue(fact), "date_id", "total_revenue")
    assert [v for _, v in daily] == [0.0, 10.15, 50.0, 0.0]
    assert [c for _, c in rows(metrics.daily_event_counts(fact), "date_id", "count")] == [2, 2, 2, 2]


def test_hours_and_day_parts(raw):
    cleaned = clean.clean_events(raw, 1, 2020)
    got = rows(dimensions.dim_time(cleaned), "hour", "hour_label", "hour_group")
    assert got == [(5, "05:00", "Night"), (6, "06:00", "Morning"), (11, "11:00", "Morning"),
                   (12, "12:00", "Afternoon"), (17, "17:00", "Afternoon"), (18, "18:00", "Evening"),
                   (21, "21:00", "Evening"), (22, "22:00", "Night")]
    flags = dimensions.dim_time(cleaned).select(
        (F.col("is_morning").cast("int") + F.col("is_afternoon").cast("int")
         + F.col("is_evening").cast("int") + F.col("is_night").cast("int")).alias("n"))
    assert {r.n for r in flags.collect()} == {1}


def test_fact_events(raw):
    fact = facts.fact_events(clean.clean_events(raw, 1, 2020))
    assert fact.count() == 8
    assert fact.where(F.col("event_type_id").isNull()).count() == 2
    assert fact.select(F.count_distinct("event_id")).first()[0] == 8
    assert {r.quantity for r in fact.select("quantity").collect()} == {1}


def test_star_join_keeps_rows_and_revenue(raw):
    cleaned = clean.clean_events(raw, 1, 2020)
    fact = facts.fact_events(cleaned)
    wide = facts.star_join(fact, dimensions.dim_product(cleaned), dimensions.dim_category(cleaned),
                           dimensions.dim_time(cleaned), dimensions.dim_date(cleaned))
    assert wide.count() == fact.count()
    assert wide.agg(F.sum("revenue")).first()[0] == pytest.approx(fact.agg(F.sum("revenue")).first()[0])
    p3 = wide.where(F.col("product_id") == "p3").select("category_id").distinct().collect()
    assert [r.category_id for r in p3] == ["c1"]


def test_composed_funnel_equals_fused_summary(raw):
    cleaned = clean.clean_events(raw, 1, 2020)
    composed = facts.attach_revenue(metrics.product_conversion(metrics.product_funnel(cleaned)),
                                    metrics.product_revenue(cleaned))
    cols = ["product_id", "view", "cart", "purchase", "total_events", "purchase_conversion", "total_revenue"]
    assert rows(composed, *cols) == rows(facts.fact_summary(cleaned), *cols)
