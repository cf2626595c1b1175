"""A warehouse that keeps every month, so that months can be compared.

The monthly job publishes one month and replaces the last. Here each load of a month goes to
folders of its own, ``<table>/loaded_month=<yyyymm>/load=<n>``, and counts once the load log
names it. Readers therefore see a month's old rows until all eight tables of its new load are there,
and never see a load that was stopped. Loading a month again replaces that month alone. Folders of
replaced loads are no longer read and may be removed.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.functions.money import cents_to_money, to_cents
from clickstar.operators.history import PRODUCT_KEYS
from clickstar.plans import monthly, schedule
from clickstar.schemas import PUBLISHED_TABLES
from clickstar.session import new_run_dir, read_parquet_if_exists
from clickstar.sources.events import read_export, read_shop_events
from clickstar.sources.lake import read_event_month
from clickstar.sources.warehouse import publish_tables

_LOG = "loaded_month int, load int, lake_rows long, loaded_at timestamp"
_FORECAST = "forecast_date date, day_of_week int, is_weekend int, predicted_revenue double, day long"
#: Column that holds each of the two facts' revenue.
REVENUE = {"fact_events": "revenue", "fact_summary": "total_revenue"}


class MonthsWarehouse:
    """The eight published tables of all months under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def loads(self) -> dict[int, int]:
        """The load that counts for each month (``yyyymm``)."""
        log = read_parquet_if_exists(self.spark, f"{self.root}/log", _LOG)
        rows = [] if log is None else log.groupBy("loaded_month").agg(F.max("load").alias("load")).collect()
        return {r.loaded_month: r.load for r in rows}

    def load_month(self, raw_month: DataFrame, year: int, month: int) -> DataFrame:
        """Clean a month's export and add its eight tables, replacing an earlier load; rows per table.

        A month without clean rows gets empty tables and no forecast.
        """
        yyyymm = year * 100 + month
        load = self.loads().get(yyyymm, 0) + 1
        lake = f"{self.root}/lake"
        lake_rows = monthly.extract_month(raw_month, lake, year, month)
        tables = monthly.star_tables(self.spark, read_event_month(self.spark, lake, year, month), year, month)
        if not lake_rows:
            tables["predicted_revenue"] = self.spark.createDataFrame([], _FORECAST)

        def sink(df: DataFrame, table: str, mode: str) -> None:
            df.write.mode(mode).parquet(f"{self.root}/{table}/loaded_month={yyyymm}/load={load}")

        published = publish_tables(self.spark, tables, sink)
        record = self.spark.createDataFrame([(yyyymm, load, lake_rows, datetime.now(timezone.utc))], _LOG)
        record.coalesce(1).write.mode("append").parquet(f"{self.root}/log")
        return published

    def month_rows(self, table: str) -> DataFrame:
        """A table's rows as each month published them, with ``loaded_month``; at least one month must be loaded."""
        folder = f"{self.root}/{table}"
        paths = [f"{folder}/loaded_month={m}/load={n}" for m, n in sorted(self.loads().items())]
        if not paths:
            raise ValueError(f"no month has been loaded into {self.root}")
        return self.spark.read.option("basePath", folder).parquet(*paths).drop("load")

    def read(self, table: str) -> DataFrame:
        """A table over all months.

        Facts, the per-product summary and forecasts keep ``loaded_month``, the month they were made from; an
        ``event_id`` is unique within it. Dimensions have each member once; a product has the brand
        and price of the latest month it was seen in.
        """
        rows = self.month_rows(table)
        if table == "dim_product":
            newest = F.max_by(F.struct("brand", "price"), "loaded_month")
            return rows.groupBy(*PRODUCT_KEYS).agg(newest.alias("newest")).select(*PRODUCT_KEYS, "newest.*")
        return rows.drop("loaded_month").distinct() if table.startswith("dim_") else rows

    def totals(self) -> DataFrame:
        """Rows of every table and, for the two facts, their exact revenue."""
        def total(table: str) -> DataFrame:
            cents = F.coalesce(F.sum(to_cents(REVENUE[table])), F.lit(0)) if table in REVENUE else F.lit(None).cast("long")
            return self.read(table).agg(F.count(F.lit(1)).alias("row_count"), cents.alias("cents")).select(
                F.lit(table).alias("table_name"), "row_count", cents_to_money("cents").alias("revenue"))

        return reduce(DataFrame.unionByName, [total(t) for t in PUBLISHED_TABLES])


def load_history(spark: SparkSession, tables_dir: str, root: str) -> MonthsWarehouse:
    """Load every exported month that the warehouse lacks, in calendar order.

    A stopped run is finished by the same call: months in the log are left as they are.
    """
    warehouse = MonthsWarehouse(spark, root)
    months = schedule.export_months(read_shop_events(spark, tables_dir)).orderBy("year", "month").collect()
    held = warehouse.loads()
    for year, month in ((r.year, r.month) for r in months):
        if year * 100 + month not in held:
            warehouse.load_month(read_export(spark, tables_dir, year, month), year, month)
    return warehouse


def warehouse_history_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load all months into one warehouse; rows and revenue of its tables."""
    return load_history(spark, tables_dir, root or os.path.join(new_run_dir(spark, "months"), "warehouse")).totals()
