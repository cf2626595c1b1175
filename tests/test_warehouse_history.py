"""The warehouse of all months: what it holds, reloads, and runs that were stopped."""

from __future__ import annotations

import pytest
from clickstar.plans import report_sql, warehouse_history
from clickstar.plans.warehouse_history import MonthsWarehouse, load_history, warehouse_history_load
from oracle import diff, normalised
from pyspark.sql import functions as F

RAW = ("event_time timestamp, event_type string, product_id string, category_id string, category_code string, "
       "brand string, price double, user_id string, user_session string")


@pytest.fixture
def export(spark):
    """A made-up export of purchases (day, product, brand, price)."""
    def rows(month, *purchases):
        return spark.createDataFrame(
            [(f"{month}-{day:02d} 10:00:00", "purchase", product, "c", "home.table", brand, price, "u", "s")
             for day, product, brand, price in purchases],
            RAW.replace("timestamp", "string")).withColumn("event_time", F.to_timestamp("event_time"))
    return rows


def test_holds_all_months(spark, sf0001):
    assert diff(warehouse_history_load(spark, sf0001), report_sql.WAREHOUSE_HISTORY_LOAD, sf0001) is None


def test_holds_all_months_of_odd_tables(spark, odd_tables):
    assert diff(warehouse_history_load(spark, odd_tables), report_sql.WAREHOUSE_HISTORY_LOAD, odd_tables) is None


def test_a_reload_replaces_its_month_and_products_keep_their_latest_month(spark, scratch, export):
    warehouse = MonthsWarehouse(spark, scratch)
    warehouse.load_month(export("2023-12", (1, "p", "old", 5.0), (2, "q", "only", 1.5)), 2023, 12)
    warehouse.load_month(export("2024-01", (1, "p", "new", 7.0)), 2024, 1)
    assert normalised(warehouse.read("dim_product").collect()) == [("p", "c", "new", 7.0), ("q", "c", "only", 1.5)]
    january = warehouse.month_rows("fact_events").where("loaded_month = 202401")
    files = january.inputFiles()
    warehouse.load_month(export("2023-12", (3, "p", "older", 4.0)), 2023, 12)
    assert normalised(warehouse.read("dim_product").collect()) == [("p", "c", "new", 7.0)]
    assert {r.table_name: (r.row_count, r.revenue) for r in warehouse.totals().collect()} == {
        "dim_date": (2, None), "dim_time": (1, None), "dim_event_type": (3, None), "dim_category": (1, None),
        "dim_product": (1, None), "fact_events": (2, 11.0), "fact_summary": (2, 11.0), "predicted_revenue": (31 + 29, None)}
    assert set(warehouse.month_rows("fact_events").where("loaded_month = 202401").inputFiles()) & set(files)
    warehouse.load_month(export("2024-01"), 2024, 1)  # an export without rows empties its month
    totals = {r.table_name: r.row_count for r in warehouse.totals().collect()}
    assert (totals["fact_events"], totals["predicted_revenue"]) == (1, 31)


def test_a_stopped_load_is_not_seen_and_the_next_run_finishes_it(spark, scratch, sf0001, monkeypatch):
    publish, calls = warehouse_history.publish_tables, []

    def stop_in_second_month(spark, tables, sink):
        calls.append(1)
        if len(calls) == 2:
            publish(spark, {"fact_events": tables["fact_events"]}, sink)
            raise RuntimeError("stopped")
        return publish(spark, tables, sink)

    monkeypatch.setattr(warehouse_history, "publish_tables", stop_in_second_month)
    with pytest.raises(RuntimeError):
        load_history(spark, sf0001, scratch)
    warehouse = MonthsWarehouse(spark, scratch)
    assert len(warehouse.loads()) == 1
    assert warehouse.month_rows("fact_events").select("loaded_month").distinct().count() == 1
    assert diff(load_history(spark, sf0001, scratch).totals(), report_sql.WAREHOUSE_HISTORY_LOAD, sf0001) is None
