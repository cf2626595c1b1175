"""Table sinks, CSV exports and the lake hand over or give back what was written."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clickstar.plans import reports
from clickstar.sources.events import read_events_csv
from clickstar.sources.lake import read_event_lake, write_event_lake


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_csv_export_round_trip(spark, sf0001, scratch):
    month = reports.month_raw(spark, sf0001, 2024, 1)
    folder = os.path.join(scratch, "exports")
    (month.withColumn("event_time", F.date_format("event_time", "yyyy-MM-dd HH:mm:ss 'UTC'"))
     .coalesce(1).write.option("header", "true").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(os.path.join(folder, "tmp")))
    part = [f for f in os.listdir(os.path.join(folder, "tmp")) if f.startswith("part-")][0]
    os.rename(os.path.join(folder, "tmp", part), os.path.join(folder, "2024-Jan.csv"))
    back = read_events_csv(spark, folder, 2024, 1)
    assert rows(back.where(F.col("price").isNull() | ~F.isnan("price"))) == \
        rows(month.where(F.col("price").isNull() | ~F.isnan("price")))


def test_lake_append_partitions(spark, sf0001, scratch):
    cleaned = reports.month_clean(spark, sf0001)
    write_event_lake(cleaned, os.path.join(scratch, "lake"))
    assert rows(read_event_lake(spark, os.path.join(scratch, "lake"))) == rows(cleaned)
