"""Jobs that write: the monthly extract and load, backfills, persistent histories,
the line parser's quarantine, and the forecasts.

Each function takes a session and the folder of input tables. Output goes to
a fresh folder under the session's shared work folder
(``spark.checkpoint.dir``), and the function returns what the job wrote, read
back from storage.
"""

from __future__ import annotations

import logging
import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.functions.calendar import utc_date
from clickstar.functions.money import to_cents
from clickstar.operators import buyers, dimensions, forecast, history, lines, metrics
from clickstar.plans import monthly, schedule
from clickstar.plans.late_events import recover_late_events
from clickstar.plans.reports import REPORT_MONTH, REPORT_YEAR, month_clean, month_fact, span_clean
from clickstar.session import materialize, new_run_dir
from clickstar.sources.events import read_export, read_shop_events, read_table
from clickstar.sources.lake import read_event_lake, read_event_month, write_event_lake
from clickstar.sources.warehouse import ParquetWarehouse

log = logging.getLogger(__name__)


def _export_months(spark: SparkSession, tables_dir: str, start=(2023, 10)) -> list[tuple[int, int]]:
    """Export months named in the event table from ``start`` on, in calendar order."""
    months = schedule.export_months(read_shop_events(spark, tables_dir))
    first = start[0] * 12 + start[1]
    rows = months.where(F.col("year") * 12 + F.col("month") >= first).orderBy("year", "month").collect()
    return [(r.year, r.month) for r in rows]


# --- monthly extract and load ------------------------------------------------

def clean_month_to_lake(spark, tables_dir, year=REPORT_YEAR, month=REPORT_MONTH, lake=None):
    """Extract one month into the lake and return the lake's rows of that month."""
    lake = lake or os.path.join(new_run_dir(spark, "lake"), "lake")
    monthly.extract_month(read_export(spark, tables_dir, year, month), lake, year, month)
    return read_event_month(spark, lake, year, month)


def monthly_star_load(spark, tables_dir, year=REPORT_YEAR, month=REPORT_MONTH, run_dir=None):
    """Extract the month into a lake, then build and publish the eight tables; row counts."""
    run_dir = run_dir or new_run_dir(spark, "star")
    lake = os.path.join(run_dir, "lake")
    monthly.extract_month(read_export(spark, tables_dir, year, month), lake, year, month)
    return monthly.transform_load(spark, lake, ParquetWarehouse(os.path.join(run_dir, "warehouse")),
                                  year, month)


def load_month(spark, tables_dir, year=REPORT_YEAR, month=REPORT_MONTH, run_dir=None):
    """The whole monthly run into a lake, a Parquet warehouse and a load log; row counts."""
    run_dir = run_dir or new_run_dir(spark, "load")
    return monthly.load_month(
        spark, read_export(spark, tables_dir, year, month), os.path.join(run_dir, "lake"),
        ParquetWarehouse(os.path.join(run_dir, "warehouse")), os.path.join(run_dir, "load_log"),
        year, month)


def pending_months(spark, tables_dir, start=(2023, 10)):
    """Export months without a successful transform-and-load attempt."""
    loaded = schedule.loaded_months_from_runs(read_table(spark, tables_dir, "load_runs"))
    return schedule.pending_months(read_shop_events(spark, tables_dir), loaded, start)


def months_to_restart(spark, tables_dir, as_of=datetime(2024, 4, 15, tzinfo=timezone.utc)):
    """Months whose latest attempt failed or stalled, as of ``as_of``."""
    return schedule.months_to_restart(read_table(spark, tables_dir, "load_runs"), as_of)


def backfill(spark: SparkSession, tables_dir: str, run_dir: str, start=(2023, 10)) -> DataFrame:
    """Load every pending month in calendar order, skipping months already in the load log.

    A stopped backfill is resumed by calling it again with the same
    ``run_dir``: finished months are skipped and the unfinished one is redone.
    Returns per processed month the clean rows, exact revenue and products,
    read from the lake.
    """
    lake = os.path.join(run_dir, "lake")
    log_root = os.path.join(run_dir, "load_log")
    sink = ParquetWarehouse(os.path.join(run_dir, "warehouse"))
    months = [(r.year, r.month) for r in
              pending_months(spark, tables_dir, start).orderBy("year", "month").collect()]
    done = monthly.loaded_months(spark, log_root)
    for year, month in months:
        if (year, month) in done:
            continue
        monthly.load_month(spark, read_export(spark, tables_dir, year, month), lake, sink, log_root,
                           year, month)
    if not months:
        return spark.createDataFrame(
            [], "year int, month int, clean_rows bigint, total_revenue double, products bigint")
    wanted = F.lit(False)
    for year, month in months:
        wanted = wanted | ((F.col("year") == year) & (F.col("month") == month))
    return monthly.month_outcome(read_event_lake(spark, lake).where(wanted))


def backfill_months(spark, tables_dir, run_dir=None):
    """Backfill every pending month into a fresh run folder."""
    return backfill(spark, tables_dir, run_dir or new_run_dir(spark, "backfill"))


def lake_dashboard_summary(spark, tables_dir, lake=None):
    """Clean every export into a lake once, or take a loaded ``lake``; the dashboard's figures come from it alone."""
    if lake is None:
        lake = os.path.join(new_run_dir(spark, "dashboard"), "lake")
        write_event_lake(span_clean(spark, tables_dir).drop("source_file"), lake)
    return metrics.dashboard_summary(read_event_lake(spark, lake))


# --- persistent histories --------------------------------------------------------

def _month_dim_product(spark, tables_dir, year, month):
    return dimensions.dim_product(month_clean(spark, tables_dir, year, month))


def upsert_product_dimension(spark, tables_dir, root=None):
    """Merge each export month's product dimension into a persistent table, in month order."""
    table = history.BucketedTable(spark, root or new_run_dir(spark, "dim_product"), history.PRODUCT_DIMENSION_SCHEMA)
    for year, month in _export_months(spark, tables_dir):
        history.upsert_products(table, _month_dim_product(spark, tables_dir, year, month), year, month)
    return table.read()


def product_history_scd2(spark, tables_dir, root=None, lake=None):
    """Versioned product history built by merging each export month in order.

    Months are cleaned from their exports, or taken as they are from the clean rows of ``lake``.
    """
    table = history.BucketedTable(spark, root or new_run_dir(spark, "product_history"), history.PRODUCT_HISTORY_SCHEMA)
    for year, month in _export_months(spark, tables_dir):
        products = (_month_dim_product(spark, tables_dir, year, month) if lake is None else
                    dimensions.dim_product(lake.where((F.col("year") == year) & (F.col("month") == month))))
        history.merge_product_history(table, products, year, month)
    return table.read()


def star_join_as_of_event(spark, tables_dir):
    """Every lake event, late ones included, with the product's brand and list price valid on its day."""
    lake = os.path.join(new_run_dir(spark, "as_of"), "lake")
    recover_late_events(spark, tables_dir, lake)
    on_time = spark.read.parquet(lake).where(~F.col("recovered"))  # late rows make no versions
    versions = product_history_scd2(spark, tables_dir, lake=on_time).select(
        *history.PRODUCT_KEYS, F.col("brand").alias("listed_brand"), F.col("price").alias("listed_price"), "valid_from", "valid_to")
    events = spark.read.parquet(lake).select("event_time", "event_type", *history.PRODUCT_KEYS, "user_id", "user_session", "price")
    return history.join_as_of(events, versions, utc_date("event_time")).drop("valid_to")


def cumulative_product_summary(spark, tables_dir, root=None):
    """Running per-product funnel over all export months; reloading a month replaces it."""
    root = root or os.path.join(new_run_dir(spark, "cumulative"), "monthly")
    for year, month in _export_months(spark, tables_dir):
        summary = history.monthly_product_summary(month_clean(spark, tables_dir, year, month))
        history.replace_month_summary(summary, root, year, month)
    return history.cumulative_summary(spark.read.parquet(root))


# --- raw export lines ------------------------------------------------------------

def parse_event_lines(spark, tables_dir):
    """Typed event rows parsed from the raw regional export lines."""
    return lines.parse_lines(read_table(spark, tables_dir, "event_lines")).drop("n_fields", "raw_line")


def quarantine_event_lines(spark, tables_dir, run_dir=None):
    """Split parsed lines into accepted rows and a quarantine of rejected lines with reasons.

    One pass over the lines writes both, as the ``status=accepted`` and
    ``status=quarantine`` partitions of the run folder, each with the line as
    it came; the quarantine is returned.
    """
    run_dir = run_dir or new_run_dir(spark, "quarantine")
    checked = lines.check_lines(lines.parse_lines(read_table(spark, tables_dir, "event_lines")))
    status = F.when(F.size("reasons") == 0, F.lit("accepted")).otherwise(F.lit("quarantine"))
    out = os.path.join(run_dir, "lines")
    checked.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(out)
    return spark.read.parquet(os.path.join(out, "status=quarantine")).select("file_name", "line_no", "reasons")


# --- forecasts -----------------------------------------------------------

def daily_revenue_features(spark, tables_dir, year=REPORT_YEAR, month=REPORT_MONTH):
    """Training rows of the daily revenue model for the month."""
    return forecast.daily_revenue_features(month_fact(spark, tables_dir, year, month))


def fit_daily_revenue_model(spark, tables_dir, year=REPORT_YEAR, month=REPORT_MONTH):
    """Coefficients of the month's daily revenue model."""
    model = forecast.fit_revenue_model(daily_revenue_features(spark, tables_dir, year, month))
    return forecast.model_coefficients(spark, model)


def forecast_daily_revenue(spark, tables_dir, year=REPORT_YEAR, month=REPORT_MONTH):
    """Predicted revenue for each day of the next month."""
    return forecast.forecast_daily_revenue(spark, month_fact(spark, tables_dir, year, month), year, month)


def forecast_hourly_revenue(spark, tables_dir, year=REPORT_YEAR, month=REPORT_MONTH):
    """Hourly revenue model predictions for hours 0 to 23."""
    return forecast.forecast_hourly_revenue(spark, month_fact(spark, tables_dir, year, month))


def _daily_revenue_cents(spark, tables_dir, *by):
    """Purchase revenue in cents of every day of the span, also by category if named; written once."""
    purchase = F.when(F.col("event_type") == "purchase", to_cents("price"))
    return materialize(spark, span_clean(spark, tables_dir).groupBy(*by, utc_date("event_time").alias("date_id"))
                       .agg(F.coalesce(F.sum(purchase), F.lit(0)).alias("cents")), "daily_revenue")


def forecast_backtest(spark, tables_dir, first=(2023, 10), last=(2024, 2)):
    """For each training month from ``first`` to ``last``, the error of its forecast
    over the next month's observed days. One aggregation fits all months.
    """
    daily = _daily_revenue_cents(spark, tables_dir)
    month = F.col("year") * 12 + F.col("month")
    models = forecast.fit_months(daily).where(month.between(first[0] * 12 + first[1], last[0] * 12 + last[1]))
    return forecast.backtest(forecast.predict_next_month(models), daily)


def forecast_category_revenue(spark, tables_dir):
    """Daily revenue of every top-level category, forecast for the month after each loaded month."""
    daily = _daily_revenue_cents(spark, tables_dir, "category_level_1")
    return forecast.predict_next_month(forecast.fit_months(daily, "category_level_1")).select(
        "category_level_1", "forecast_date", "predicted_revenue")


def predict_next_month_buyers(spark, tables_dir, year=2024, month=3):
    """Every shopper known before the month, with the probability to buy in it and whether they did.

    How good the probabilities were goes to the log.
    """
    months = materialize(spark, buyers.shopper_months(span_clean(spark, tables_dir)), "shopper-months")
    predicted = materialize(spark, buyers.predict_buyers(months, year, month), "buyers")
    log.info("buyers of %d-%02d: %s", year, month, buyers.prediction_quality(predicted).first())
    return predicted
