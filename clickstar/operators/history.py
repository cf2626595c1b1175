"""Persistent tables maintained month by month: an upserted product dimension,
a versioned (type 2) product history and a cumulative per-product summary.

Plain Parquet has no MERGE, so the merged tables are kept in hash buckets. A
merge reads only the buckets that its rows fall into, writes them anew to a
folder of its own, and then appends a row to the table's merge log. That row is
the commit: a folder without one is ignored and rewritten, and a month already in
the log is not merged again. Every merge reads its input back from storage, so
lineage never grows across months.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from datetime import date, datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickstar.functions.money import cents_to_money, to_cents
from clickstar.session import materialize, read_parquet_if_exists

MERGE_LOG_SCHEMA = T.StructType([
    T.StructField("version", T.IntegerType(), False),
    T.StructField("tag", T.StringType(), False),
    T.StructField("merged_at", T.TimestampType(), False),
    T.StructField("buckets", T.ArrayType(T.IntegerType()), False),
])

PRODUCT_KEYS = ["product_id", "category_id"]
#: Buckets of a merged table; fixed for the life of the table.
BUCKETS = 32


class BucketedTable:
    """A Parquet table in hash buckets of its keys, with a merge log in ``<root>/log``.

    A merge writes the buckets it changes to ``<root>/data/v=<version>/bucket=<b>``; a bucket's
    newest version counts. Every merge is named by a tag (a month such as ``2024-01``); a tag
    already in the log is not applied again, which makes replays and reruns no-ops.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: Iterable[str] = PRODUCT_KEYS):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.keys = list(keys)

    def log(self) -> list:
        """Merges so far: one short row each."""
        log = read_parquet_if_exists(self.spark, os.path.join(self.root, "log"), MERGE_LOG_SCHEMA)
        return [] if log is None else sorted(log.collect(), key=lambda r: r.version)

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """The table's rows, of some buckets only if they are given."""
        newest = {b: r.version for r in self.log() for b in r.buckets}
        wanted = newest if buckets is None else newest.keys() & set(buckets)
        if not wanted:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(os.path.join(self.root, "data", f"v={newest[b]}", f"bucket={b}") for b in sorted(wanted)))

    def merge(self, tag: str, changes: DataFrame, build: Callable[[DataFrame, DataFrame], DataFrame]) -> bool:
        """Apply ``build(current, changes) -> next`` to the buckets of ``changes``; False if ``tag`` was applied.

        ``build`` gets the current rows of these buckets and keeps at least one row for each change.
        """
        log = self.log()
        if tag in {r.tag for r in log}:
            return False
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(BUCKETS)).cast("int").alias("bucket")
        changes = materialize(self.spark, changes, "merge")
        touched = sorted(r.bucket for r in changes.select(bucket).distinct().collect())
        version = max((r.version for r in log), default=0) + 1
        if touched:
            (build(self.read(touched), changes).select(*self.schema.fieldNames(), bucket).hint("rebalance", "bucket")
             .write.mode("overwrite").partitionBy("bucket").parquet(os.path.join(self.root, "data", f"v={version}")))
        entry = self.spark.createDataFrame([(version, tag, datetime.now(timezone.utc), touched)], MERGE_LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(os.path.join(self.root, "log"))
        return True


PRODUCT_DIMENSION_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("category_id", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("last_year", T.IntegerType()),
    T.StructField("last_month", T.IntegerType()),
])


def upsert_products(table: BucketedTable, month_rows: DataFrame, year: int, month: int) -> bool:
    """Insert new (product, category) keys, overwrite existing ones with the month's
    brand and price, keep keys the month lacks."""
    incoming = month_rows.select(*PRODUCT_KEYS, "brand", "price",
                                 F.lit(year).alias("last_year"), F.lit(month).alias("last_month"))
    return table.merge(f"{year:04d}-{month:02d}", incoming, lambda current, new: current.join(
        new.select(*PRODUCT_KEYS), PRODUCT_KEYS, "left_anti").unionByName(new))


PRODUCT_HISTORY_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("category_id", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("valid_to", T.DateType()),
    T.StructField("is_current", T.BooleanType()),
])


def merge_product_history(table: BucketedTable, month_rows: DataFrame, year: int, month: int) -> bool:
    """Type 2 merge: a key's open version closes when the month's brand or price differs,
    and a new version opens on the first day of the month; new keys open a version.

    Products that are as before change nothing, and don't cause their bucket to be written.
    """
    start = F.lit(date(year, month, 1))
    new_or_changed = month_rows.select(*PRODUCT_KEYS, "brand", "price").join(
        table.read().where("is_current"), [*PRODUCT_KEYS, "brand", "price"], "left_anti")

    def build(history: DataFrame, new: DataFrame) -> DataFrame:
        closes = F.col("is_current") & F.col("replaced").isNotNull()
        kept = (history.join(new.select(*PRODUCT_KEYS, F.lit(True).alias("replaced")), PRODUCT_KEYS, "left")
                .withColumns({"valid_to": F.when(closes, start).otherwise(F.col("valid_to")),
                              "is_current": F.col("is_current") & ~closes}).drop("replaced"))
        return kept.unionByName(new.withColumns({
            "valid_from": start, "valid_to": F.lit(None).cast("date"), "is_current": F.lit(True)}))

    return table.merge(f"{year:04d}-{month:02d}", new_or_changed, build)


#: Events of one key that a task joins with the key's versions.
EVENTS_AT_ONCE = 4_000_000


def join_as_of(events: DataFrame, history: DataFrame, day: Column, keys: Iterable[str] = PRODUCT_KEYS) -> DataFrame:
    """Give each event the version of its key that was valid on ``day``; events without one keep nulls.

    ``history`` has the keys, ``valid_from`` (included) and ``valid_to`` (excluded; null: still valid); versions
    of a key don't overlap, so no event is multiplied. Keys with very many events are dealt over
    several tasks, each with its own copy of their versions. There are at most as many such keys as events
    divided by ``EVENTS_AT_ONCE``, so the list of them is small.
    """
    keys = list(keys)
    hot = materialize(events.sparkSession, events.groupBy(*keys).agg(
        F.ceil(F.count(F.lit(1)) / EVENTS_AT_ONCE).alias("parts")).where("parts > 1"), "hot-keys")
    last = F.coalesce(F.col("parts"), F.lit(1)) - 1
    dealt = (events.join(F.broadcast(hot), keys, "left")
             .withColumns({"part": F.pmod(F.xxhash64(*events.columns), last + 1), "as_of": day}).drop("parts"))
    versions = (history.join(F.broadcast(hot), keys, "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), last)))
                .drop("parts"))
    e, v = dealt.alias("e"), versions.alias("v")
    same = reduce(Column.__and__, [F.col(f"e.{k}") == F.col(f"v.{k}") for k in [*keys, "part"]])
    valid = (F.col("v.valid_from") <= F.col("e.as_of")) & (F.col("v.valid_to").isNull() | (F.col("v.valid_to") > F.col("e.as_of")))
    return e.join(v, same & valid, "left").select(
        *(F.col(f"e.{c}") for c in events.columns), *(F.col(f"v.{c}") for c in history.columns if c not in keys))


def monthly_product_summary(clean: DataFrame) -> DataFrame:
    """Per product in one month's clean rows: funnel counts and purchase revenue in cents."""
    t = F.col("event_type")
    return clean.groupBy("product_id").agg(
        F.count_if(t == "view").alias("view"),
        F.count_if(t == "cart").alias("cart"),
        F.count_if(t == "purchase").alias("purchase"),
        F.coalesce(F.sum(F.when(t == "purchase", to_cents("price"))), F.lit(0)).alias("revenue_cents"),
    )


def replace_month_summary(summary: DataFrame, root: str, year: int, month: int) -> None:
    """Store a month's per-product summary, replacing that month's earlier contribution."""
    summary.write.mode("overwrite").parquet(os.path.join(root, f"year={year}", f"month={month}"))


def cumulative_summary(monthly: DataFrame) -> DataFrame:
    """Running totals over every stored month: counts, exact revenue and active months."""
    return monthly.groupBy("product_id").agg(
        F.sum("view").alias("view"),
        F.sum("cart").alias("cart"),
        F.sum("purchase").alias("purchase"),
        cents_to_money(F.sum("revenue_cents")).alias("total_revenue"),
        F.count(F.lit(1)).alias("months_active"),
    )
