"""Keeping the lake in order: erasing shoppers and merging small files.

Both jobs write only the days that need it, and can be repeated after a stop.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.functions.money import money_sum
from clickstar.operators import facts
from clickstar.operators.clean import clean_export_days
from clickstar.operators.facts import is_type
from clickstar.session import materialize, new_run_dir
from clickstar.sources.day_rewrite import DAY, FILE_BYTES, day_files, finish_replacement, in_days, replace_days
from clickstar.sources.events import read_shop_events, reading_exports
from clickstar.sources.lake import write_days

#: Automated shoppers whose traffic is erased unless others are named.
AUTOMATED_SHOPPERS = ("512000041", "512000093", "512000177")
#: Shoppers to erase that every task can hold at once.
BROADCAST_USERS = 1_000_000


def _check_sums(rows: DataFrame) -> list:
    """One row per day: the number of its rows, and a sum over them that any change would alter."""
    return rows.groupBy(*DAY).agg(F.count(F.lit(1)), F.sum(F.xxhash64(*sorted(rows.columns)).cast("decimal(38,0)"))
                                  ).orderBy(*DAY).collect()


# --- erasing shoppers ------------------------------------------------------------

def erase_users(spark: SparkSession, path: str, users: DataFrame) -> DataFrame:
    """Remove every row of ``users`` (column user_id) from a table partitioned by day.

    Only days that hold such rows are written. Identifiers compare exactly. Returns the
    number of rows erased per day. Raises ``RuntimeError`` if any row is left.
    """
    finish_replacement(spark, path)
    table, users = spark.read.parquet(path), materialize(spark, users.select("user_id").distinct(), "erased-users")
    few = users.count() <= BROADCAST_USERS
    users = F.broadcast(users) if few else users
    found = materialize(spark, table.join(users, "user_id", "left_semi").groupBy(*DAY)
                        .agg(F.count(F.lit(1)).alias("rows_erased")), "erased-days")
    days = [tuple(r) for r in found.select(*DAY).collect()]
    if days:
        kept = table.where(in_days(days)).join(users, "user_id", "left_anti").select(*table.columns)
        # A join with a long list deals the rows anew, so that their days must be brought together again.
        sizes = [(*day, 0) for day in days] if few else map(tuple, day_files(table.where(in_days(days))).select(*DAY, "bytes").collect())
        replace_days(kept, path, sizes)
        if not spark.read.parquet(path).join(users, "user_id", "left_semi").isEmpty():
            raise RuntimeError(f"{path} still holds rows of shoppers to be erased")
    return found


def publish_event_fact(clean: DataFrame, path: str) -> None:
    """Publish the event fact of a lake, partitioned by day so that single days can be replaced.

    The lake's files hold a day each, so the fact is written as it is read, without a shuffle.
    """
    date = F.col("date_id")
    write_days(facts.fact_events(clean).withColumns(
        {"year": F.year(date), "month": F.month(date), "day": F.dayofmonth(date)}), path)


def erase_shoppers(spark, tables_dir, user_ids=AUTOMATED_SHOPPERS, run_dir=None):
    """Load lake and event fact, erase shoppers from both; what each month lost and still holds.

    With a ``run_dir`` that holds both already, they are taken as they are.
    """
    loaded, run_dir = run_dir is not None, run_dir or new_run_dir(spark, "erase")
    lake, fact = os.path.join(run_dir, "lake"), os.path.join(run_dir, "warehouse", "fact_events")
    if not loaded:
        write_days(clean_export_days(read_shop_events(reading_exports(spark), tables_dir)).drop("source_file"), lake)
        publish_event_fact(spark.read.parquet(lake), fact)
    months = materialize(spark, spark.read.parquet(lake).select("year", "month").distinct(), "erase-months")
    users = spark.createDataFrame([(u,) for u in user_ids], "user_id string")
    erased = erase_users(spark, lake, users).groupBy("year", "month").agg(F.sum("rows_erased").alias("rows_erased"))
    erase_users(spark, fact, users)
    left = spark.read.parquet(lake).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows_left"), F.count_distinct("user_id").alias("users_left"),
        money_sum("price", where=is_type("purchase")).alias("revenue_left"))
    return (months.join(erased, ["year", "month"], "left").join(left, ["year", "month"], "left").na.fill(0)
            .select("year", "month", "rows_erased", "rows_left", "users_left", "revenue_left"))


# --- merging small files ---------------------------------------------------------

def compact_lake(spark: SparkSession, path: str) -> DataFrame:
    """Merge the small files of each day; no row changes.

    A day is written anew if it has several files and fewer than 128 MB, or more than twice the
    files it needs. The merged rows are compared with the day's before they replace it.
    Returns per day its rows, exact purchase revenue, and data files before and after.
    """
    finish_replacement(spark, path)
    table = spark.read.parquet(path)
    before = materialize(spark, day_files(table), "lake-files")
    needed = F.ceil(F.col("bytes") / FILE_BYTES)
    many = before.where((F.col("files") > 1) & ((needed <= 1) | (F.col("files") > 2 * needed))).select(*DAY, "bytes").collect()
    if many:
        old = table.where(in_days(r[:3] for r in many))
        sums = _check_sums(old)
        replace_days(old, path, map(tuple, many))
        if _check_sums(spark.read.parquet(path).where(in_days(r[:3] for r in many))) != sums:
            raise RuntimeError(f"merging files changed rows of {path}; the rows as they were are in {path}.rewrite")
    merged = spark.read.parquet(path)
    revenue = merged.groupBy(*DAY).agg(money_sum("price", where=is_type("purchase")).alias("revenue"))
    return (before.select(*DAY, "rows", F.col("files").alias("files_before")).join(revenue, [*DAY])
            .join(day_files(merged).select(*DAY, F.col("files").alias("files_after")), [*DAY])
            .select(*DAY, "rows", "revenue", "files_before", "files_after"))
