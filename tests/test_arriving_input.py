"""Input as it arrives in practice: table folders, long quoted fields, both time layouts."""

from __future__ import annotations

import datetime as dt
import os

import oracle
import pytest
from clickstar.operators.lines import parse_lines
from clickstar.plans import jobs, report_sql
from clickstar.schemas import EVENT_COLUMNS
from clickstar.session import reading_in_pieces
from clickstar.sources import events
from clickstar.sources.events import EXPORT_HEADER, read_events_csv
from clickstar.streaming import jobs as sj


@pytest.mark.parametrize("stream, sql", [
    (sj.stream_clean_to_lake, report_sql.CLEAN_EVENTS), (sj.stream_dedup_events, report_sql.STREAM_DEDUP_EVENTS),
    (sj.stream_product_funnel, report_sql.STREAM_PRODUCT_FUNNEL), (sj.stream_hourly_revenue, report_sql.STREAM_HOURLY_REVENUE),
    (sj.stream_user_sessions, report_sql.STREAM_USER_SESSIONS)])
def test_streams_read_a_table_folder_in_several_triggers(spark, sf0001, scratch, monkeypatch, stream, sql):
    table = os.path.join(scratch, "shop_events.parquet")
    spark.read.parquet(os.path.join(sf0001, "shop_events.parquet")).repartition(3).write.parquet(table)
    monkeypatch.setattr(sj.event_stream, "__defaults__", ("*.parquet", 2))
    assert oracle.diff(stream(spark, scratch), sql, sf0001) is None


def test_many_small_exports_are_taken_together(spark, sf0001, scratch):
    spark.read.parquet(os.path.join(sf0001, "shop_events.parquet")).limit(700).repartition(70).write.parquet(
        os.path.join(scratch, "shop_events.parquet"))
    sj.stream_dedup_events(spark, scratch, run_dir=os.path.join(scratch, "run"))
    triggers = os.listdir(os.path.join(scratch, "run", "checkpoints", "dedup", "commits"))
    assert [t for t in triggers if t.isdigit()] == ["0"]


@pytest.mark.parametrize("stream", [
    sj.stream_clean_to_lake, sj.stream_product_funnel, sj.stream_hourly_revenue, sj.stream_user_sessions, sj.stream_abandoned_carts])
def test_a_task_holds_few_exports_of_a_backlog(spark, scratch, monkeypatch, stream):
    row = (dt.datetime(2024, 1, 5, 10, tzinfo=dt.timezone.utc), "cart", "p", "c", "x.y", "b", 1.5)
    rows = spark.createDataFrame([(*row, f"u{i}", "s", "2024-Jan.csv") for i in range(24)], [*EVENT_COLUMNS, "source_file"])
    rows.repartition(24).write.parquet(os.path.join(scratch, "shop_events.parquet"))
    tasks, append = [], sj.append_new_clean_rows
    monkeypatch.setattr(sj, "append_new_clean_rows", lambda batch, lake: (tasks.append(batch.rdd.getNumPartitions()), append(batch, lake)))
    monkeypatch.setattr(events, "EXPORT_BYTES_PER_TASK", 1 << 20)  # less than Spark adds for opening a file
    limit = spark.conf.get("spark.sql.files.maxPartitionBytes")
    assert stream(spark, scratch).count() in (1, 24)
    files = len([f for f in os.listdir(os.path.join(scratch, "shop_events.parquet")) if f.endswith(".parquet")])
    assert tasks == [files] and spark.conf.get("spark.sql.files.maxPartitionBytes") == limit


def test_a_smaller_limit_of_the_session_stays(spark):
    own = reading_in_pieces(reading_in_pieces(spark, 1000), 5000)
    assert int(own.conf.get("spark.sql.files.maxPartitionBytes").rstrip("b")) == 1000
    assert own.conf.get("spark.sql.shuffle.partitions") == spark.conf.get("spark.sql.shuffle.partitions")


@pytest.mark.parametrize("closed", [True, False])
def test_a_very_long_quoted_field(spark, closed):
    # Made-up line with a brand of 100,000 characters.
    brand = 'a,""b' * 20_000
    line = f'2024-01-05 10:00:00 UTC,view,1,2,x.y,"{brand}{chr(34) * closed},9.5,3,s'
    row = parse_lines(spark.createDataFrame([("f", 1, line)], "file_name string, line_no long, line string")).first()
    assert row.raw_line == line
    assert row.brand == brand.replace('""', '"') if closed else row.brand.startswith('"a')


def test_quarantine_keeps_lines_as_they_came(spark, sf0001, scratch):
    jobs.quarantine_event_lines(spark, sf0001, run_dir=scratch)
    came = spark.read.parquet(os.path.join(sf0001, "event_lines.parquet"))
    kept = spark.read.parquet(os.path.join(scratch, "lines"))
    both = kept.join(came, ["file_name", "line_no"])
    assert both.count() == kept.count() and both.where("raw_line <> line").count() == 0
    assert {r.status for r in kept.select("status").distinct().collect()} == {"accepted", "quarantine"}


def test_csv_exports_with_either_time_layout(spark, scratch):
    # Made-up export with one time in each layout.
    with open(os.path.join(scratch, "2024-Jan.csv"), "w") as file:
        file.write(f"{EXPORT_HEADER}\n2024-01-05 10:00:00 UTC,view,1,2,x,b,1.5,3,s\n2024-01-05T10:00:00Z,view,1,2,x,b,1.5,3,s\n")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        seconds = [r[0] for r in read_events_csv(spark, scratch, 2024, 1).selectExpr("unix_seconds(event_time)").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert seconds == [int(dt.datetime(2024, 1, 5, 10, tzinfo=dt.timezone.utc).timestamp())] * 2
