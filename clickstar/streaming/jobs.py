"""Structured Streaming jobs over arriving event exports.

Two stages, each with its own checkpoint:

1. **Extract.** New export files are read as a stream. Each micro-batch is
   cleaned against its files' months and appended to a stream lake after an
   anti-join with the lake's affected days, so a copy arriving in a later
   batch, or a batch replayed after a crash, is not written twice. The lake
   keeps ``source_file`` and ``category_code`` beside the clean columns to
   make that comparison exact.
2. **Aggregate.** The lake's new files are read as a second stream feeding
   stateful aggregations (per product, per event-time hour). Their state
   lives in the checkpoint, so a restart resumes without counting a file
   twice; shopper sessions keep theirs in their own table
   (:mod:`clickstar.streaming.sessions`). Each trigger appends only the keys it
   changed (update mode) under its batch id; readers take each key's newest
   row, so no trigger rewrites the history.

Every query here runs with ``availableNow`` triggers (process what is there,
then stop); pass ``trigger`` to keep them running.
"""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickstar.functions.calendar import in_file_month, utc_date
from clickstar.functions.category import category_levels
from clickstar.functions.money import cents_to_money, to_cents
from clickstar.operators.clean import distinct_by_day, drop_incomplete, event_days, leave_out_held
from clickstar.operators.facts import is_type
from clickstar.schemas import CLEAN_COLUMNS, EVENT_COLUMNS
from clickstar.session import new_run_dir, read_parquet_if_exists
from clickstar.sources.day_rewrite import DAY, in_days
from clickstar.sources.events import reading_exports, table_path
from clickstar.sources.lake import write_days
from clickstar.streaming.carts import all_left_carts, update_left_carts
from clickstar.streaming.sessions import current_sessions, update_sessions

#: Identity of a clean row in the stream lake.
LAKE_KEYS = ("source_file", *EVENT_COLUMNS)


def _run(query_writer, checkpoint: str, trigger: dict | None) -> None:
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start()
    if trigger is None:
        query.awaitTermination()


#: Bytes of exports read in one trigger, so that a backlog does not become one batch. Each trigger compares its
#: rows with those held already, so many small files are taken together.
EXPORT_BYTES_PER_TRIGGER = 8 << 30
#: Bytes of the stream lake, whose files can be small, read in one trigger.
BYTES_PER_TRIGGER = 64 << 30


def arriving_table(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """Folder and file filter under which a table's files arrive.

    A table kept as a folder of part files is streamed from that folder; one kept as a
    single file is streamed from the folder that holds it.
    """
    path = table_path(tables_dir, name)
    jvm = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = jvm.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return (path, "*.parquet") if files.getFileStatus(jvm).isDirectory() else (tables_dir, os.path.basename(path))


def event_stream(spark: SparkSession, source_dir: str, glob: str = "*.parquet",
                 max_bytes_per_trigger: int = EXPORT_BYTES_PER_TRIGGER) -> DataFrame:
    """Raw event rows (nine columns and ``source_file``) from Parquet files arriving in
    ``source_dir``."""
    sample = spark.read.option("pathGlobFilter", glob).parquet(source_dir)
    return (spark.readStream.schema(sample.schema).option("pathGlobFilter", glob)
            .option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(source_dir))


def _backlog_session(spark: SparkSession, trigger: dict | None) -> SparkSession:
    """Session for reading arriving exports. A stream that keeps running stays among ``spark.streams``."""
    return spark if trigger else reading_exports(spark)


# --- stage 1: the stream lake ---------------------------------------------------

def clean_batch(batch: DataFrame, days: list | None = None) -> DataFrame:
    """Clean a batch of raw rows against their files' months, keeping the identity columns."""
    return (batch.transform(distinct_by_day, LAKE_KEYS, days)
            .transform(drop_incomplete)
            .where(in_file_month("event_time", "source_file"))
            .select(*LAKE_KEYS, *category_levels("category_code"), *DAY))


def append_new_clean_rows(batch: DataFrame, lake: str) -> None:
    """Append the batch's clean rows that the lake does not hold yet (idempotent on replay)."""
    days = event_days(batch)
    if not days:
        return
    held = read_parquet_if_exists(batch.sparkSession, lake)
    if held is not None:  # only the days of this batch are read
        batch = leave_out_held(batch, held.where(in_days(r[:3] for r in days)), LAKE_KEYS)
    write_days(clean_batch(batch, days), lake)


def run_clean_to_lake(spark: SparkSession, source_dir: str, lake: str, checkpoint: str,
                      glob: str = "*.parquet", trigger: dict | None = None) -> None:
    """Keep the stream lake current with the clean rows of arriving exports."""
    stream = event_stream(_backlog_session(spark, trigger), source_dir, glob)
    _run(stream.writeStream.foreachBatch(lambda df, _: append_new_clean_rows(df, lake)), checkpoint, trigger)


def lake_schema(spark: SparkSession, lake: str) -> T.StructType:
    return spark.read.parquet(lake).schema


def lake_stream(spark: SparkSession, lake: str, max_bytes_per_trigger: int = BYTES_PER_TRIGGER) -> DataFrame:
    """New files of the stream lake as a stream of clean rows."""
    return (spark.readStream.schema(lake_schema(spark, lake))
            .option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(lake))


# --- stage 2: aggregations over the lake ---------------------------------------

def product_funnel_stream(clean: DataFrame) -> DataFrame:
    """Running per-product view, cart and purchase counts and purchase revenue in cents."""
    return clean.groupBy("product_id").agg(
        F.count_if(is_type("view")).alias("view"),
        F.count_if(is_type("cart")).alias("cart"),
        F.count_if(is_type("purchase")).alias("purchase"),
        F.coalesce(F.sum(F.when(is_type("purchase"), to_cents("price"))), F.lit(0)).alias("revenue_cents"),
    )


def hourly_revenue_stream(clean: DataFrame) -> DataFrame:
    """Events, purchases and purchase revenue (cents) per event-time clock hour.

    No watermark: a late row still lands in its own hour. The state is one
    entry per hour of the span, so it stays small however much data flows.
    """
    return clean.groupBy(F.window("event_time", "1 hour")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_type("purchase")).alias("purchases"),
        F.coalesce(F.sum(F.when(is_type("purchase"), to_cents("price"))), F.lit(0)).alias("revenue_cents"),
    )


def append_per_batch(sink: str):
    """foreachBatch writer: store what a trigger emitted under ``batch_id=<n>``.

    Each trigger writes only what it emitted (update mode), so the cost does
    not grow with the history; a replayed trigger overwrites its own folder,
    so it is recorded exactly once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(sink, f"batch_id={batch_id}"))
    return write


def latest_per_key(emitted: DataFrame, keys: list[str]) -> DataFrame:
    """The newest emitted row of each key (running aggregates re-emit a key whenever it changes)."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return emitted.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "batch_id")


# --- runnable queries ----------------------------------------------------------

def _stage_lake(spark: SparkSession, tables_dir: str, run_dir: str) -> str:
    lake = os.path.join(run_dir, "lake")
    folder, glob = arriving_table(spark, tables_dir, "shop_events")
    run_clean_to_lake(spark, folder, lake, os.path.join(run_dir, "checkpoints", "lake"), glob=glob)
    return lake


def stream_clean_to_lake(spark, tables_dir, run_dir=None):
    """Stream the event table into the lake; return the lake's clean rows."""
    lake = _stage_lake(spark, tables_dir, run_dir or new_run_dir(spark, "stream_lake"))
    return spark.read.parquet(lake).select(*CLEAN_COLUMNS)


def append_new_distinct(batch: DataFrame, out: str) -> None:
    """Append the batch's distinct events (nine columns) that ``out`` does not hold yet."""
    days = event_days(batch)
    if not days:
        return
    held = read_parquet_if_exists(batch.sparkSession, out)
    if held is not None:
        batch = leave_out_held(batch, held.where(F.col("date_id").isin([date(*r[:3]) for r in days])))
    distinct = batch.transform(distinct_by_day, EVENT_COLUMNS, days).drop(*DAY)
    write_days(distinct.withColumn("date_id", utc_date("event_time")), out, by=("date_id",))


def stream_dedup_events(spark, tables_dir, run_dir=None, trigger=None):
    """Emit each distinct event of the event stream once, across batches and restarts."""
    run_dir = run_dir or new_run_dir(spark, "stream_dedup")
    out = os.path.join(run_dir, "distinct_events")
    stream = event_stream(_backlog_session(spark, trigger), *arriving_table(spark, tables_dir, "shop_events"))
    _run(stream.writeStream.foreachBatch(lambda df, _: append_new_distinct(df, out)),
         os.path.join(run_dir, "checkpoints", "dedup"), trigger)
    return spark.read.parquet(out).select(*EVENT_COLUMNS)


def stream_product_funnel(spark, tables_dir, run_dir=None):
    """Running per-product funnel and revenue over the clean event stream."""
    run_dir = run_dir or new_run_dir(spark, "stream_funnel")
    lake = _stage_lake(spark, tables_dir, run_dir)
    sink = os.path.join(run_dir, "product_funnel")
    agg = product_funnel_stream(lake_stream(spark, lake))
    _run(agg.writeStream.outputMode("update").foreachBatch(append_per_batch(sink)),
         os.path.join(run_dir, "checkpoints", "funnel"), None)
    return latest_per_key(spark.read.parquet(sink), ["product_id"]).select(
        "product_id", "view", "cart", "purchase", cents_to_money("revenue_cents").alias("revenue"))


def stream_hourly_revenue(spark, tables_dir, run_dir=None):
    """Event-time hourly events, purchases and revenue over the clean event stream."""
    run_dir = run_dir or new_run_dir(spark, "stream_hourly")
    lake = _stage_lake(spark, tables_dir, run_dir)
    sink = os.path.join(run_dir, "hourly_revenue")
    agg = hourly_revenue_stream(lake_stream(spark, lake)).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "events", "purchases", "revenue_cents")
    _run(agg.writeStream.outputMode("update").foreachBatch(append_per_batch(sink)),
         os.path.join(run_dir, "checkpoints", "hourly"), None)
    return latest_per_key(spark.read.parquet(sink), ["window_start"]).select(
        "window_start", "window_end",
        "events", "purchases", cents_to_money("revenue_cents").alias("revenue"))


def run_user_sessions(spark: SparkSession, lake: str, table: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Keep the table of shopper sessions current with the stream lake's new rows."""
    writer = lake_stream(spark, lake).writeStream.foreachBatch(lambda df, n: update_sessions(df, n, table))
    _run(writer, checkpoint, trigger)


def stream_user_sessions(spark, tables_dir, run_dir=None):
    """Gap-based shopper sessions over the clean event stream."""
    run_dir = run_dir or new_run_dir(spark, "stream_sessions")
    lake, table = _stage_lake(spark, tables_dir, run_dir), os.path.join(run_dir, "sessions")
    run_user_sessions(spark, lake, table, os.path.join(run_dir, "checkpoints", "sessions"))
    return current_sessions(spark, table).select(
        "user_id", "session_start", "session_end", "events", "purchases",
        cents_to_money("revenue_cents").alias("revenue"))


def run_left_carts(spark: SparkSession, lake: str, table: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Keep the table of carts left without a purchase current with the stream lake's new rows."""
    writer = lake_stream(spark, lake).writeStream.foreachBatch(lambda df, n: update_left_carts(df, n, lake, table))
    _run(writer, checkpoint, trigger)


def stream_abandoned_carts(spark, tables_dir, run_dir=None):
    """Products left in a cart for an hour without being bought, over the clean event stream."""
    run_dir = run_dir or new_run_dir(spark, "stream_carts")
    lake, table = _stage_lake(spark, tables_dir, run_dir), os.path.join(run_dir, "left_carts")
    run_left_carts(spark, lake, table, os.path.join(run_dir, "checkpoints", "carts"))
    return all_left_carts(spark, lake, table)
