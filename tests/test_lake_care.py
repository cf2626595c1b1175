"""Erasing shoppers and merging files: only the days that need it are written, and a stop loses nothing."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from clickstar.plans import lake_care, reports
from clickstar.sources import day_rewrite


def files_by_day(lake):
    found = {}
    for path in glob.glob(f"{lake}/year=*/month=*/day=*/*.parquet"):
        found.setdefault(os.path.dirname(path), set()).add(os.path.basename(path))
    return found


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture
def lake(spark, sf0001, scratch):
    """A lake loaded in three parts, so that its days hold several files."""
    path = os.path.join(scratch, "lake")
    clean = reports.span_clean(spark, sf0001).where("month in (1, 2)").drop("source_file")
    clean.repartition(3).write.partitionBy("year", "month", "day").parquet(path)
    return path


def stop_before_days_are_replaced(monkeypatch):
    real, calls = day_rewrite.finish_replacement, []

    def stop_at_second(spark, path):
        calls.append(path)
        if len(calls) == 2:
            raise KeyboardInterrupt
        real(spark, path)

    monkeypatch.setattr(day_rewrite, "finish_replacement", stop_at_second)


def test_only_days_with_erased_shoppers_are_written(spark, lake):
    table = spark.read.parquet(lake)
    user = table.groupBy("user_id").agg(F.count_distinct("month", "day").alias("days")).where("days = 2").first().user_id
    before, kept = files_by_day(lake), rows(table.where(F.col("user_id") != user))
    n = table.where(F.col("user_id") == user).count()
    erased = lake_care.erase_users(spark, lake, spark.createDataFrame([(user,), (user,), ("nobody",)], "user_id string"))
    assert sum(r.rows_erased for r in erased.collect()) == n
    assert rows(spark.read.parquet(lake)) == kept
    after = files_by_day(lake)
    assert sum(before[d] != after[d] for d in before) == 2


def test_erasing_moves_no_rows_between_files(spark, lake):
    """Each file that held a shopper's day is replaced by one at most: the rows are not dealt anew."""
    before = {day: len(files) for day, files in files_by_day(lake).items()}
    assert max(before.values()) > 1
    everyone = spark.read.parquet(lake).groupBy("month", "day").agg(F.min("user_id").alias("user_id"))
    lake_care.erase_users(spark, lake, lake_care.materialize(spark, everyone, "test-users"))
    after = {day: len(files) for day, files in files_by_day(lake).items()}
    assert all(after[day] <= before[day] for day in after) and max(after.values()) > 1


def test_a_day_left_empty_holds_no_rows(spark, lake):
    table = spark.read.parquet(lake)
    day = table.where("month = 1 and day = 5").select("user_id").distinct()
    kept = rows(table.join(day, "user_id", "left_anti").select(*table.columns))
    lake_care.erase_users(spark, lake, lake_care.materialize(spark, day, "test-users"))
    assert rows(spark.read.parquet(lake)) == kept
    assert spark.read.parquet(lake).where("month = 1 and day = 5").isEmpty()


def test_a_stopped_erasure_is_finished_by_the_next(spark, lake, monkeypatch):
    users = spark.read.parquet(lake).select("user_id").distinct().orderBy("user_id").limit(5)
    users = lake_care.materialize(spark, users, "test-users")
    kept = rows(spark.read.parquet(lake).join(users, "user_id", "left_anti"))
    with monkeypatch.context() as m:
        stop_before_days_are_replaced(m)
        with pytest.raises(KeyboardInterrupt):
            lake_care.erase_users(spark, lake, users)
    assert lake_care.erase_users(spark, lake, users).count() == 0  # what was left over is finished first
    assert rows(spark.read.parquet(lake).select("user_id", *[c for c in spark.read.parquet(lake).columns if c != "user_id"])) == kept


def test_merging_files_changes_no_row_and_happens_once(spark, lake):
    repeated = spark.read.parquet(lake).where("month = 1 and day = 3")
    repeated.write.mode("append").partitionBy("year", "month", "day").parquet(lake)
    before = rows(spark.read.parquet(lake))
    report = lake_care.compact_lake(spark, lake).collect()
    assert rows(spark.read.parquet(lake)) == before
    assert {r.files_after for r in report} == {1} and max(r.files_before for r in report) > 1
    assert sum(r.rows for r in report) == len(before)
    files = files_by_day(lake)
    lake_care.compact_lake(spark, lake).collect()
    assert files_by_day(lake) == files


def test_a_stopped_merge_is_finished_by_the_next(spark, lake, monkeypatch):
    before = rows(spark.read.parquet(lake))
    with monkeypatch.context() as m:
        stop_before_days_are_replaced(m)
        with pytest.raises(KeyboardInterrupt):
            lake_care.compact_lake(spark, lake)
    assert rows(spark.read.parquet(lake)) == before
    lake_care.compact_lake(spark, lake).collect()
    assert rows(spark.read.parquet(lake)) == before
    assert {len(f) for f in files_by_day(lake).values()} == {1}
