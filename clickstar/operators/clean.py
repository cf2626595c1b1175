"""Cleaning of raw export rows: de-duplication, completeness, period, category split.

All functions are ``DataFrame -> DataFrame`` and keep every other column
untouched, so they compose with ``DataFrame.transform``. Filters are plain
column predicates, which Catalyst pushes below the de-duplication and into
the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickstar.functions.calendar import in_file_month, in_utc_month, utc_date
from clickstar.functions.category import category_levels
from clickstar.schemas import CATEGORY_DEPTH, CLEAN_COLUMNS, EVENT_COLUMNS, REQUIRED_COLUMNS
from clickstar.session import materialize


def dedup_events(raw: DataFrame, keys: Iterable[str] = EVENT_COLUMNS) -> DataFrame:
    """Keep one row per distinct combination of ``keys`` (NULL equals NULL, NaN equals NaN).

    With the default keys this is an exact full-row de-duplication of an
    export. Pass ``("source_file", *EVENT_COLUMNS)`` to de-duplicate each
    file separately. Applying it twice equals applying it once.

    Rows are shuffled before they are compared. Few of them are copies, so a task that compared all
    rows of its input files first would hold nearly all of them in memory.
    """
    rows = raw.select(*keys)
    # Equal prices can differ in their bits (NaN, zero), so they don't decide where a row goes.
    exact = [f.name for f in rows.schema if not isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    return (rows.repartition(*exact) if exact else rows).distinct()


#: Rows that a task takes at once.
ROWS_AT_ONCE = 250_000


def event_days(raw: DataFrame) -> list:
    """Year, month, day and number of rows of each day in ``raw``; reads the event time only."""
    dated = raw.where(F.col("event_time").isNotNull()).select("event_time").transform(add_date_parts)
    return dated.groupBy("year", "month", "day").agg(F.count(F.lit(1)).alias("rows")).collect()


def distinct_by_day(raw: DataFrame, keys: Iterable[str] = EVENT_COLUMNS, days: list | None = None) -> DataFrame:
    """Distinct rows as :func:`dedup_events` gives them, with ``year``, ``month`` and ``day``, and each day's rows together.

    Equal rows have the same day, so the one shuffle that removes copies also prepares a table
    partitioned by day. There are as many tasks as the rows need at ``ROWS_AT_ONCE`` each, so that none
    has to spill, and days with more rows are dealt over several; ``days`` are the :func:`event_days`,
    if they are known. Rows without a time have no day and are dropped.
    """
    days = event_days(raw) if days is None else days
    parts = -(-max((r.rows for r in days), default=1) // ROWS_AT_ONCE)
    needed = -(-2 * sum(r.rows for r in days) // ROWS_AT_ONCE)
    tasks = [needed] if needed > 1 else []
    # One column says where a row goes, since a task holds whole rows, this column included.
    place = F.xxhash64(utc_date("event_time"), F.pmod(F.xxhash64(*keys), F.lit(parts)))
    return (raw.where(F.col("event_time").isNotNull()).select(*keys).withColumn("place", place)
            .repartition(*tasks, "place").distinct().drop("place").transform(add_date_parts))


def leave_out_held(rows: DataFrame, held: DataFrame, keys: Iterable[str] = EVENT_COLUMNS) -> DataFrame:
    """Rows that ``held`` doesn't have yet (NULL equals NULL, NaN equals NaN).

    Fingerprints of 8 bytes tell which rows of ``held`` may have arrived again. Only these are
    compared in full, so the other rows of ``held`` are never shuffled.
    """
    spark, keys = rows.sparkSession, list(keys)
    mark = F.xxhash64(*keys).alias("mark")
    again = materialize(spark, held.select(mark).join(rows.select(mark), "mark", "left_semi").distinct(), "arrived-again")
    copies = materialize(spark, held.select(*keys, mark).join(again, "mark", "left_semi").select(*keys), "held-copies")
    same = reduce(Column.__and__, [F.col(f"n.{k}").eqNullSafe(F.col(f"o.{k}")) for k in keys])
    return rows.alias("n").join(copies.alias("o"), same, "left_anti")


def complete_rows(required: Iterable[str] = REQUIRED_COLUMNS) -> Column:
    """Predicate: every required column is present and the price is not NaN."""
    cond = F.lit(True)
    for name in required:
        cond = cond & F.col(name).isNotNull()
        if name == "price":
            cond = cond & ~F.isnan(F.col(name))
    return cond


def drop_incomplete(raw: DataFrame, required: Iterable[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Drop rows missing a required field or carrying a NaN price.

    ``event_type`` is not required by default; empty strings and zero or
    negative prices count as present. Repeated rows stay repeated.
    """
    return raw.where(complete_rows(required))


def filter_period(raw: DataFrame, month: int, year: int | None = None, ts: str = "event_time") -> DataFrame:
    """Keep rows of calendar month ``month`` (UTC).

    Without ``year`` the month number matches in any year, as the original
    monthly job did; with ``year`` it is a half-open UTC range that the scan
    can use for pruning. Rows with a NULL time are dropped either way.
    """
    if year is not None:
        return raw.where(in_utc_month(ts, year, month))
    return raw.where(F.month(utc_date(ts)) == month)


def split_category(df: DataFrame, depth: int = CATEGORY_DEPTH, code: str = "category_code") -> DataFrame:
    """Replace the dotted category path by ``depth`` level columns, appended last."""
    rest = [c for c in df.columns if c != code]
    return df.select(*rest, *category_levels(code, depth))


def add_date_parts(df: DataFrame, ts: str = "event_time") -> DataFrame:
    """Append ``year``, ``month`` and ``day`` of the UTC date of ``ts``."""
    d = utc_date(ts)
    return df.withColumns({
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
    })


def clean_events(raw: DataFrame, month: int, year: int | None = None) -> DataFrame:
    """The monthly clean of one export: de-duplicate, drop incomplete and
    out-of-period rows, split the category path and add date parts.

    Output columns are :data:`clickstar.schemas.CLEAN_COLUMNS`.
    """
    return (raw.transform(dedup_events)
            .transform(drop_incomplete)
            .transform(filter_period, month, year)
            .transform(split_category)
            .transform(add_date_parts)
            .select(*CLEAN_COLUMNS))


def clean_export_files(raw: DataFrame) -> DataFrame:
    """Clean rows of many export files at once, each against its own month.

    ``raw`` carries ``source_file`` (``<year>-<Mon>.csv``) beside the nine
    event columns. Copies are removed within a file only, so a row present in
    two files is kept once per file; a row survives only if its UTC time lies
    in the month its file names. ``source_file`` is kept as the last column.
    """
    keys = ("source_file", *EVENT_COLUMNS)
    return (raw.transform(dedup_events, keys)
            .transform(drop_incomplete)
            .where(in_file_month("event_time", "source_file"))
            .transform(split_category)
            .transform(add_date_parts)
            .select(*CLEAN_COLUMNS, "source_file"))


def clean_export_days(raw: DataFrame) -> DataFrame:
    """The rows of :func:`clean_export_files`, each day's together, for tables partitioned by day."""
    return (raw.transform(distinct_by_day, ("source_file", *EVENT_COLUMNS))
            .transform(drop_incomplete)
            .where(in_file_month("event_time", "source_file"))
            .transform(split_category)
            .select(*CLEAN_COLUMNS, "source_file"))


def filter_event_type(df: DataFrame, event_type: str = "purchase") -> DataFrame:
    """Rows whose ``event_type`` equals ``event_type`` exactly (case and spaces matter)."""
    return df.where(F.col("event_type") == event_type)
