"""Carts left without a purchase, reported while the events still arrive.

A product put in a cart is left if the shopper neither buys it nor puts it in a cart again
within the next hour. The stream's clock is the latest event time seen. Each trigger looks again at
the days on which its rows can change something, compares the carts left there with those reported
before, and writes only the differences, under ``date_id=<day>/batch_id=<n>`` of one table:

- ``report``: a cart whose hour has passed by the clock;
- ``withdraw``: a cart reported before that a late row shows to be bought or renewed.

The event lake is the only state besides the clock, so rows may arrive in any order and a restart
repeats nothing: a replayed trigger replaces its own folders.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickstar.functions.calendar import utc_date
from clickstar.operators.facts import is_type
from clickstar.session import read_parquet_if_exists
from clickstar.sources.day_rewrite import in_days

WAIT_SECONDS = 3600
CART = ("user_id", "product_id", "carted_at")
_TABLE = "user_id string, product_id string, carted_at timestamp, price double, action string, date_id date, batch_id long"


def left_carts(clean: DataFrame, wait_seconds: int = WAIT_SECONDS) -> DataFrame:
    """Carts that were neither bought nor renewed within the wait: user, product, ``carted_at``, least price.

    A purchase at the same time counts, and so does one exactly at the end of the wait. Every row is
    compared within its own stretch of time and the one before, never with all of a shopper's rows.
    """
    micros, wait = F.unix_micros("event_time"), wait_seconds * 1_000_000
    moments = (clean.where(F.col("event_type").isin("cart", "purchase"))
               .groupBy("user_id", "product_id", "event_time")
               .agg(F.min(F.when(is_type("cart"), F.col("price"))).alias("price"), F.bool_or(is_type("purchase")).alias("bought"))
               .withColumn("at", micros))
    own = F.floor(F.col("at") / wait)
    later_first = Window.partitionBy("user_id", "product_id", "stretch").orderBy(F.col("at").desc())
    after, from_now = later_first.rowsBetween(Window.unboundedPreceding, -1), later_first.rowsBetween(Window.unboundedPreceding, 0)
    seen = moments.withColumn("stretch", F.explode(F.array(own, own - 1))).withColumns({
        "renewed": F.last(F.when(F.col("price").isNotNull(), F.col("at")), ignorenulls=True).over(after),
        "bought_at": F.last(F.when(F.col("bought"), F.col("at")), ignorenulls=True).over(from_now)})
    ended = F.least("renewed", "bought_at")
    return (seen.where(F.col("price").isNotNull() & (F.col("stretch") == own) & (ended.isNull() | (ended - F.col("at") > wait)))
            .select("user_id", "product_id", F.col("event_time").alias("carted_at"), "price"))


def _left_on(lake: DataFrame, days: set[date]) -> DataFrame:
    """Carts left on the given days; of the lake, these days and the ones after them are read."""
    read = days | {d + timedelta(days=1) for d in days}
    rows = lake.where(in_days((d.year, d.month, d.day) for d in read)).select("user_id", "product_id", "event_time", "event_type", "price")
    return left_carts(rows).withColumn("date_id", utc_date("carted_at")).where(F.col("date_id").isin(sorted(days)))


def _clock(spark: SparkSession, table: str, batch_id: int | None = None) -> datetime | None:
    """The latest event time seen by a trigger, or by all so far."""
    path = f"{table}.clock" if batch_id is None else f"{table}.clock/batch_id={batch_id}"
    seen = read_parquet_if_exists(spark, path, "micros long")
    micros = None if seen is None else seen.agg(F.max("micros")).first()[0]
    return None if micros is None else datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=micros)


def _last_hour(clock: datetime | None) -> set[date]:
    """Days that hold carts whose wait still runs at ``clock``."""
    return set() if clock is None else {clock.date(), (clock - timedelta(seconds=WAIT_SECONDS)).date()}


def reported_carts(spark: SparkSession, table: str, days: set[date] | None = None, before: int | None = None) -> DataFrame:
    """Carts that stand reported, of some days and triggers only if they are given."""
    emitted = read_parquet_if_exists(spark, table, _TABLE)
    if emitted is None:
        emitted = spark.createDataFrame([], _TABLE)
    if days is not None:
        emitted = emitted.where(F.col("date_id").isin(sorted(days)))
    if before is not None:
        emitted = emitted.where(F.col("batch_id") < before)
    newest = F.max_by(F.struct("action", "price"), "batch_id").alias("newest")
    return (emitted.groupBy("date_id", *CART).agg(newest).where("newest.action = 'report'")
            .select("date_id", *CART, "newest.price"))


def update_left_carts(batch: DataFrame, batch_id: int, lake: str, table: str) -> None:
    """Report and withdraw carts after new rows of the lake have arrived."""
    spark = batch.sparkSession
    table = table.rstrip("/")
    hour = F.expr(f"INTERVAL {WAIT_SECONDS} SECONDS")
    touched = batch.where(F.col("event_type").isin("cart", "purchase")).select(
        F.explode(F.array(utc_date("event_time"), utc_date(F.col("event_time") - hour))).alias("d")).distinct()
    before = _clock(spark, table, batch_id - 1) if batch_id else None
    micros = [m for m in (batch.agg(F.max(F.unix_micros("event_time"))).first()[0],
                          None if before is None else (before - datetime.fromtimestamp(0, timezone.utc)) // timedelta(microseconds=1))
              if m is not None]
    if not micros:
        return
    days = {r.d for r in touched.collect()} | _last_hour(before)
    if days:
        due = F.unix_micros("carted_at") + WAIT_SECONDS * 1_000_000 < max(micros)
        now = _left_on(spark.read.parquet(lake), days).where(due).withColumnRenamed("price", "now")
        changes = now.join(reported_carts(spark, table, days, batch_id), ["date_id", *CART], "full").where(~F.col("now").eqNullSafe(F.col("price")))
        (changes.select(*CART, F.coalesce("now", "price").alias("price"),
                        F.when(F.col("now").isNull(), "withdraw").otherwise("report").alias("action"),
                        "date_id", F.lit(batch_id).cast("long").alias("batch_id"))
         .hint("rebalance", "date_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("date_id", "batch_id").parquet(table))
    (spark.range(1).select(F.lit(max(micros)).alias("micros")).coalesce(1)
     .write.mode("overwrite").parquet(f"{table}.clock/batch_id={batch_id}"))


def all_left_carts(spark: SparkSession, lake: str, table: str) -> DataFrame:
    """The carts reported so far and, as if the input ended here, those whose hour still runs."""
    clock = _clock(spark, table.rstrip("/"))
    reported = reported_carts(spark, table.rstrip("/")).select(*CART, "price")
    if clock is None:
        return reported
    waiting = _left_on(spark.read.parquet(lake), _last_hour(clock)).where(
        F.col("carted_at") >= F.lit(clock - timedelta(seconds=WAIT_SECONDS)))
    return reported.unionByName(waiting.select(*CART, "price"))
