"""Cleaning for tables partitioned by day: the same rows, one shuffle, and bounded work for each task."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from clickstar.operators import clean
from clickstar.schemas import EVENT_COLUMNS, RAW_EVENT_SCHEMA
from clickstar.sources.lake import write_days


def events(spark, n=600):
    """Events of three days, made up for the test: each comes twice, and some lack a type or a brand."""
    rows = [(datetime(2024, 1, 1 + i % 3, i % 24, tzinfo=timezone.utc), None if i % 7 == 0 else "view", f"p{i}", "c", "a.b",
             None if i % 5 == 0 else "brand", float("nan") if i % 11 == 0 else 1.5, f"u{i % 9}", f"s{i % 50}") for i in range(n)]
    return spark.createDataFrame(rows * 2 + [(None, *rows[1][1:])], RAW_EVENT_SCHEMA).withColumn("source_file", F.lit("2024-Jan.csv"))


def rows(df):
    return sorted(map(repr, df.collect()))


def test_clean_rows_are_those_of_the_files(spark):
    raw = events(spark)
    assert rows(clean.clean_export_days(raw)) == rows(clean.clean_export_files(raw))


def test_a_busy_day_is_dealt_over_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(clean, "ROWS_AT_ONCE", 50)
    raw = events(spark)
    got = clean.distinct_by_day(raw)
    assert rows(got.select(*EVENT_COLUMNS)) == rows(clean.dedup_events(raw.where("event_time is not null")))
    tasks = got.groupBy("day", F.spark_partition_id().alias("task")).count().collect()
    assert max(r["count"] for r in tasks) < 150 and len(tasks) >= 6


def test_days_are_written_without_another_shuffle(spark, scratch):
    write_days(clean.clean_export_days(events(spark)).drop("source_file"), os.path.join(scratch, "lake"))
    days = [f for _, _, f in os.walk(os.path.join(scratch, "lake")) if any(x.endswith(".parquet") for x in f)]
    assert [sum(x.endswith(".parquet") for x in f) for f in days] == [1, 1, 1]
    plan = clean.clean_export_days(events(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_rows_held_already_are_left_out(spark):
    raw = events(spark).where("event_time is not null")
    held = raw.where("day(event_time) < 3").distinct()
    assert rows(clean.leave_out_held(raw, held)) == rows(raw.where("day(event_time) = 3"))
    assert rows(clean.leave_out_held(raw, held.limit(0))) == rows(raw)


def test_rows_are_shuffled_before_they_are_compared(spark):
    zeros = [events(spark).withColumn("price", F.lit(price)) for price in (-0.0, 0.0)]
    raw = events(spark).union(zeros[0]).union(zeros[1])
    distinct = clean.dedup_events(raw)
    plan = distinct._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "HashAggregate" not in plan[plan.index("Exchange hashpartitioning"):]  # what is printed below runs before
    assert rows(distinct) == rows(raw.select(*EVENT_COLUMNS).distinct())


def test_tasks_follow_the_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(clean, "ROWS_AT_ONCE", 10)
    days = [(datetime(2024, 1, 1 + i % 28, 1 + i // 28, tzinfo=timezone.utc), "view", "p", "c", "a.b", "b", 1.0, "u", "s") for i in range(252)]
    raw = spark.createDataFrame(days, RAW_EVENT_SCHEMA)  # no day has more rows than a task takes
    assert clean.distinct_by_day(raw).rdd.getNumPartitions() >= 25
