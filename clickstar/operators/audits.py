"""Audits of raw exports: key conflicts, late rows and per-column data quality.

They read raw rows (before cleaning), because what they report is exactly
what the monthly clean would hide or drop.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.functions.calendar import file_month, file_year, utc_date
from clickstar.schemas import EVENT_COLUMNS


def category_id_conflicts(raw: DataFrame) -> DataFrame:
    """Category ids seen with two or more distinct paths, the paths in code-point order."""
    pairs = (raw.where(F.col("category_id").isNotNull() & F.col("category_code").isNotNull())
             .groupBy("category_id", "category_code").agg(F.count(F.lit(1)).alias("_n")))
    return (pairs.groupBy("category_id")
            .agg(F.count(F.lit(1)).alias("n_paths"),
                 F.sort_array(F.collect_list("category_code")).alias("paths"),
                 F.sum("_n").alias("n_rows"))
            .where(F.col("n_paths") >= 2))


def normalise_brand(brand):
    """Brand without surrounding white space of any script, in lower case."""
    return F.lower(F.regexp_replace(brand, r"(?U)^\s+|\s+$", ""))


def brand_conflicts(raw: DataFrame) -> DataFrame:
    """Products logged with two or more brand values; ``n_normalised`` = 1 marks a
    spelling-only conflict (case or surrounding spaces)."""
    pairs = (raw.where(F.col("product_id").isNotNull() & F.col("brand").isNotNull())
             .select("product_id", "brand").distinct())
    return (pairs.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("n_brands"),
                 F.sort_array(F.collect_list("brand")).alias("brands"),
                 F.count_distinct(normalise_brand(F.col("brand"))).alias("n_normalised"))
            .where(F.col("n_brands") >= 2))


def late_event_report(raw: DataFrame) -> DataFrame:
    """Rows outside the month their file names, per file and kind (earlier, later, no_time)."""
    d = utc_date("event_time")
    row_month = F.year(d) * 12 + F.month(d)
    file_idx = file_year("source_file") * 12 + file_month("source_file")
    kind = (F.when(F.col("event_time").isNull(), F.lit("no_time"))
            .when(row_month < file_idx, F.lit("earlier"))
            .when(row_month > file_idx, F.lit("later")))
    return (raw.select("source_file", "event_time", kind.alias("kind"))
            .where(F.col("kind").isNotNull())
            .groupBy("source_file", "kind")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.min("event_time").alias("min_event_time"),
                 F.max("event_time").alias("max_event_time")))


def _column_profile(raw: DataFrame, name: str) -> DataFrame:
    """Rows, NULLs and distinct values of one column per file; NaN counts as missing."""
    value = F.col(name)
    if dict(raw.dtypes)[name] == "double":
        value = F.when(~F.isnan(value), value)
    values = raw.groupBy("source_file", value.alias("value")).agg(F.count(F.lit(1)).alias("n"))
    return values.groupBy("source_file").agg(
        F.lit(name).alias("column_name"),
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("n_null"),
        F.count("value").alias("n_distinct"),
    )


def data_quality_report(raw: DataFrame) -> DataFrame:
    """Per export file and event column: rows, exact copies, NULL and distinct-value counts.

    Each column is counted by itself, in its own type: its scan reads that column
    only, and equal values are added up before they are shuffled. One more pass
    counts distinct rows.
    """
    per_column = reduce(DataFrame.unionByName, [_column_profile(raw, name) for name in EVENT_COLUMNS])
    distinct_rows = (raw.select("source_file", *EVENT_COLUMNS).distinct()
                     .groupBy("source_file").agg(F.count(F.lit(1)).alias("_distinct_rows")))
    return (per_column.join(distinct_rows, "source_file")
            .select("source_file", "column_name", "n_rows",
                    (F.col("n_rows") - F.col("_distinct_rows")).alias("n_copies"), "n_null", "n_distinct"))
