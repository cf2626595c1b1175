"""Activity sessions over arriving clean rows: emitted once closed, corrected by late rows.

A session is summed up from pieces: the rows of one trigger, one shopper and
one day that lie close together. Pieces add up to the same session however
the rows are dealt over triggers, so no row is ever too late. What a trigger
emits goes to ``batch_id=<n>/closed=<true|false>`` of one table:

- ``closed=true``: sessions that can no longer grow in the order of time,
  and new versions of earlier ones that late rows have changed;
- ``closed=false``: sessions still open after the trigger. The next trigger
  takes them up; after the last one they are part of the result.

A replayed trigger overwrites its own folder, so a restart counts nothing twice.

After every ``FOLD_AFTER`` triggers, what all of them emitted is folded into one snapshot
beside the table: the newest version of each closed session, and those still open. Triggers then
read the newest snapshot and the few folders after it. A snapshot counts once it is in the list of
snapshots; one that was stopped before is written anew. The older folders are no longer read and may be removed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickstar.functions.calendar import utc_date
from clickstar.functions.money import to_cents
from clickstar.operators.facts import is_type
from clickstar.session import path_exists, read_parquet_if_exists

GAP_SECONDS = 1800
#: Triggers whose folders are read one by one before they are folded into a snapshot.
FOLD_AFTER = 50
_SUMS = ("events", "purchases", "revenue_cents")
_SESSION = ("user_id", "session_start", "session_end", *_SUMS)
_SCHEMA = ("user_id string, session_start timestamp, session_end timestamp, events long, purchases long, "
           "revenue_cents long, batch_id long, closed boolean")


def session_pieces(clean: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Sum up each shopper's rows of a day that follow each other within the gap.

    The day splits the rows of a shopper who never pauses.
    """
    pieces = clean.groupBy("user_id", utc_date("event_time").alias("day"),
                           F.session_window("event_time", f"{gap_seconds} seconds")).agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("events"), F.count_if(is_type("purchase")).alias("purchases"),
        F.coalesce(F.sum(F.when(is_type("purchase"), to_cents("price"))), F.lit(0)).alias("revenue_cents"))
    return pieces.select(*_SESSION)


def join_pieces(pieces: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Sessions from pieces: those at most the gap apart belong together.

    ``fresh`` tells of each piece, and of each session that has one such piece, whether it is new.
    """
    in_order = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    reach = F.max(F.unix_micros("session_end")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = reach.isNull() | (F.unix_micros("session_start") - reach > gap_seconds * 1_000_000)
    return (pieces.withColumn("apart", apart.cast("int"))
            .withColumn("nth", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("user_id", "nth")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                 *(F.sum(c).alias(c) for c in _SUMS), F.bool_or("fresh").alias("fresh"))
            .drop("nth"))


def newest_versions(emitted: DataFrame) -> DataFrame:
    """Leave out every version of a session that a later one replaces.

    Sessions only grow, so a later version covers the earlier ones of all that it is made of.
    """
    widest_first = Window.partitionBy("user_id").orderBy(
        "session_start", F.col("session_end").desc(), F.col("batch_id").desc())
    reach = F.max("session_end").over(widest_first.rowsBetween(Window.unboundedPreceding, -1))
    return (emitted.withColumn("reach", reach)
            .where(F.col("reach").isNull() | (F.col("session_end") > F.col("reach"))).drop("reach"))


def _last_folded(spark: SparkSession, table: str) -> int:
    """The last trigger that a snapshot covers, or -1."""
    folded = read_parquet_if_exists(spark, f"{table}.snapshots/list", "upto long")
    return -1 if folded is None else folded.agg(F.max("upto")).first()[0]


def _emitted(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """What the triggers emitted (those before ``before``, if given), from the snapshot and the folders after it."""
    upto = _last_folded(spark, table)
    rows = spark.createDataFrame([], _SCHEMA)
    if upto >= 0:
        rows = spark.read.schema(rows.schema).parquet(f"{table}.snapshots/upto={upto}")
    folders, n = [], upto + 1
    while (before is None or n < before) and path_exists(spark, f"{table}/batch_id={n}"):
        folders.append(f"{table}/batch_id={n}")
        n += 1
    if folders:
        rows = rows.unionByName(spark.read.schema(rows.schema).option("basePath", table).parquet(*folders))
    return rows


def fold_triggers(spark: SparkSession, table: str, upto: int) -> None:
    """Fold all that triggers up to ``upto`` emitted into one snapshot, sorted by time."""
    emitted = _emitted(spark, table, upto + 1)
    kept = newest_versions(emitted.where("closed")).unionByName(_still_open(emitted))
    (kept.repartitionByRange("session_end").sortWithinPartitions("session_end")
     .write.mode("overwrite").parquet(f"{table}.snapshots/upto={upto}"))
    spark.range(upto, upto + 1).toDF("upto").coalesce(1).write.mode("append").parquet(f"{table}.snapshots/list")


def _still_open(emitted: DataFrame) -> DataFrame:
    """What the newest trigger left open."""
    last = emitted.agg(F.max("batch_id")).first()[0]
    return emitted.where((F.col("batch_id") == F.lit(last)) & ~F.col("closed"))


def update_sessions(batch: DataFrame, batch_id: int, table: str, gap_seconds: int = GAP_SECONDS) -> None:
    """Emit the sessions that a trigger's clean rows close or change, and keep the open ones.

    Of the sessions emitted before, only those are read whose time the new rows can touch;
    the times are columns of the table, so whole files are left out by their statistics.
    """
    spark = batch.sparkSession
    first, last = batch.agg(F.min("event_time"), F.max("event_time")).first()
    if first is None:
        first = last = F.lit(None).cast("timestamp")
    gap = F.expr(f"INTERVAL {gap_seconds} SECONDS")
    table = table.rstrip("/")
    if batch_id - 1 - _last_folded(spark, table) >= FOLD_AFTER:
        fold_triggers(spark, table, batch_id - 1)
    earlier = _emitted(spark, table, batch_id)
    still_open = _still_open(earlier)
    newest = F.greatest(F.lit(last), F.lit(still_open.agg(F.max("session_end")).first()[0]).cast("timestamp"))

    fresh = session_pieces(batch, gap_seconds)
    touched = (newest_versions(earlier.where(
                   F.col("closed") & (F.col("session_end") >= F.lit(first) - gap)
                   & (F.col("session_start") <= F.lit(last) + gap)))
               .join(batch.select("user_id").distinct(), "user_id", "left_semi"))
    pieces = (fresh.withColumn("fresh", F.lit(True))
              .unionByName(still_open.select(*_SESSION, F.lit(True).alias("fresh")))
              .unionByName(touched.select(*_SESSION, F.lit(False).alias("fresh"))))
    (join_pieces(pieces, gap_seconds).where("fresh")
     .select(*_SESSION, (F.col("session_end") + gap < newest).alias("closed"))
     .write.mode("overwrite").partitionBy("closed").parquet(os.path.join(table, f"batch_id={batch_id}")))


def current_sessions(spark: SparkSession, table: str) -> DataFrame:
    """All sessions as of the last trigger: closed ones in their newest version, and open ones."""
    emitted = _emitted(spark, table.rstrip("/"))
    return newest_versions(emitted.where("closed").unionByName(_still_open(emitted))).select(*_SESSION)
