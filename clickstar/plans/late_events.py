"""Late events: rows that arrived in a later month's export than the one they belong to.

The monthly clean keeps a file's own month only, so such rows are missing from the lake
until they are added to their month here.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.functions.calendar import file_month, file_year, utc_date
from clickstar.functions.category import category_levels
from clickstar.functions.money import money_sum
from clickstar.operators.clean import add_date_parts, distinct_by_day, drop_incomplete, event_days, leave_out_held
from clickstar.operators.facts import is_type
from clickstar.schemas import EVENT_COLUMNS
from clickstar.session import new_run_dir, read_parquet_if_exists
from clickstar.sources.day_rewrite import DAY, in_days
from clickstar.sources.events import read_shop_events, reading_exports
from clickstar.sources.lake import write_days


def _months_behind() -> Column:
    """How many months after its event's own month a row's file is; negative for rows dated ahead."""
    day = utc_date("event_time")
    return ((file_year("source_file") - F.year(day)) * 12 + file_month("source_file") - F.month(day))


def add_missing_events(events: DataFrame, lake: str, recovered: bool) -> None:
    """Append the distinct ``events`` (nine columns) that the lake does not hold yet.

    Rows in the lake stay as they are, and a repeated or resumed run adds nothing twice.
    ``recovered`` is written beside them. The lake keeps ``category_code`` so that rows can
    be compared in all nine columns.
    """
    days = event_days(events)
    held = read_parquet_if_exists(events.sparkSession, lake)
    if held is not None:
        events = leave_out_held(events, held.where(in_days(r[:3] for r in days)))
    write_days(distinct_by_day(events, EVENT_COLUMNS, days).select(
        *EVENT_COLUMNS, *category_levels("category_code"), F.lit(recovered).alias("recovered"), *DAY), lake)


def recover_late_events(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Load every export's own month into the lake, then add late rows to the months they belong to.

    Only months that have an export gain rows; rows dated after their file's month are left out.
    Returns per month the rows and exact purchase revenue that came on time, and those recovered.
    """
    lake = lake or os.path.join(new_run_dir(spark, "late_events"), "lake")
    raw = read_shop_events(spark, tables_dir)
    months = (raw.select(file_year("source_file").alias("year"), file_month("source_file").alias("month"))
              .distinct().where(F.col("year").isNotNull() & F.col("month").isNotNull()))
    complete = drop_incomplete(read_shop_events(reading_exports(spark), tables_dir))
    add_missing_events(complete.where(_months_behind() == 0), lake, recovered=False)
    late = (complete.where(_months_behind() > 0).transform(add_date_parts)
            .join(months, ["year", "month"], "left_semi"))
    add_missing_events(late, lake, recovered=True)

    recovered, bought = F.col("recovered"), is_type("purchase")
    gained = spark.read.parquet(lake).groupBy("year", "month").agg(
        F.count_if(~recovered).alias("rows_on_time"), F.count_if(recovered).alias("rows_recovered"),
        money_sum("price", where=bought & ~recovered).alias("revenue_on_time"),
        money_sum("price", where=bought & recovered).alias("revenue_recovered"))
    return months.join(gained, ["year", "month"], "left").na.fill(0)
