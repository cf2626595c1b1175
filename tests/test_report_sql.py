"""Every report with a SQL statement returns exactly what DuckDB computes from it."""

from __future__ import annotations

import pytest

import oracle
from clickstar.plans import jobs, lake_care, late_events, report_sql, reports
from clickstar.streaming import jobs as stream_jobs

CASES = {
    "dedup_events": (reports.dedup_events, report_sql.DEDUP_EVENTS),
    "drop_incomplete_events": (reports.drop_incomplete_events, report_sql.DROP_INCOMPLETE_EVENTS),
    "filter_event_month": (reports.filter_event_month, report_sql.FILTER_EVENT_MONTH),
    "split_category_levels": (reports.split_category_levels, report_sql.SPLIT_CATEGORY_LEVELS),
    "clean_events": (reports.clean_events, report_sql.CLEAN_EVENTS),
    "purchase_events": (reports.purchase_events, report_sql.PURCHASE_EVENTS),
    "dim_date": (reports.dim_date, report_sql.DIM_DATE),
    "dim_time": (reports.dim_time, report_sql.DIM_TIME),
    "dim_category": (reports.dim_category, report_sql.DIM_CATEGORY),
    "dim_product": (reports.dim_product, report_sql.DIM_PRODUCT),
    "product_avg_price": (reports.product_avg_price, report_sql.PRODUCT_AVG_PRICE),
    "product_price_list": (reports.product_price_list, report_sql.PRODUCT_PRICE_LIST),
    "lookup_product": (reports.lookup_product, report_sql.LOOKUP_PRODUCT),
    "fact_summary": (reports.fact_summary, report_sql.FACT_SUMMARY),
    "product_event_counts": (reports.product_event_counts, report_sql.PRODUCT_EVENT_COUNTS),
    "product_funnel": (reports.product_funnel, report_sql.PRODUCT_FUNNEL),
    "product_conversion": (reports.product_conversion, report_sql.PRODUCT_CONVERSION),
    "product_revenue": (reports.product_revenue, report_sql.PRODUCT_REVENUE),
    "categories_per_product": (reports.categories_per_product, report_sql.CATEGORIES_PER_PRODUCT),
    "brand_rows_per_product": (reports.brand_rows_per_product, report_sql.BRAND_ROWS_PER_PRODUCT),
    "top_products_by_events": (reports.top_products_by_events, report_sql.TOP_PRODUCTS_BY_EVENTS),
    "top_key_conflicts": (reports.top_key_conflicts, report_sql.TOP_KEY_CONFLICTS),
    "daily_revenue": (reports.daily_revenue, report_sql.DAILY_REVENUE),
    "hourly_revenue": (reports.hourly_revenue, report_sql.HOURLY_REVENUE),
    "daily_event_counts": (reports.daily_event_counts, report_sql.DAILY_EVENT_COUNTS),
    "category_event_counts": (reports.category_event_counts, report_sql.CATEGORY_EVENT_COUNTS),
    "category_view_cart": (reports.category_view_cart, report_sql.CATEGORY_VIEW_CART),
    "brand_event_counts": (reports.brand_event_counts, report_sql.BRAND_EVENT_COUNTS),
    "top_brands": (reports.top_brands, report_sql.TOP_BRANDS),
    "segment_funnel": (reports.segment_funnel, report_sql.SEGMENT_FUNNEL),
    "segment_conversion": (reports.segment_conversion, report_sql.SEGMENT_CONVERSION),
    "category_revenue_rollup": (reports.category_revenue_rollup, report_sql.CATEGORY_REVENUE_ROLLUP),
    "brand_revenue_share": (reports.brand_revenue_share, report_sql.BRAND_REVENUE_SHARE),
    "top_products_per_category": (reports.top_products_per_category, report_sql.TOP_PRODUCTS_PER_CATEGORY),
    "conversion_by_price_band": (reports.conversion_by_price_band, report_sql.CONVERSION_BY_PRICE_BAND),
    "monthly_kpis": (reports.monthly_kpis, report_sql.MONTHLY_KPIS),
    "weekday_hour_heatmap": (reports.weekday_hour_heatmap, report_sql.WEEKDAY_HOUR_HEATMAP),
    "daily_active_users": (reports.daily_active_users, report_sql.DAILY_ACTIVE_USERS),
    "new_vs_returning_users": (reports.new_vs_returning_users, report_sql.NEW_VS_RETURNING_USERS),
    "user_purchase_summary": (reports.user_purchase_summary, report_sql.USER_PURCHASE_SUMMARY),
    "price_change_events": (reports.price_change_events, report_sql.PRICE_CHANGE_EVENTS),
    "session_summary": (reports.session_summary, report_sql.SESSION_SUMMARY),
    "session_funnel": (reports.session_funnel, report_sql.SESSION_FUNNEL),
    "cart_abandonment": (reports.cart_abandonment, report_sql.CART_ABANDONMENT),
    "user_sessions_by_gap": (reports.user_sessions_by_gap, report_sql.USER_SESSIONS_BY_GAP),
    "time_to_purchase": (reports.time_to_purchase, report_sql.TIME_TO_PURCHASE),
    "category_id_conflicts": (reports.category_id_conflicts, report_sql.CATEGORY_ID_CONFLICTS),
    "brand_conflicts": (reports.brand_conflicts, report_sql.BRAND_CONFLICTS),
    "late_event_report": (reports.late_event_report, report_sql.LATE_EVENT_REPORT),
    "data_quality_report": (reports.data_quality_report, report_sql.DATA_QUALITY_REPORT),
    "daily_revenue_features": (jobs.daily_revenue_features, report_sql.DAILY_REVENUE_FEATURES),
    "fit_daily_revenue_model": (jobs.fit_daily_revenue_model, report_sql.FIT_DAILY_REVENUE_MODEL),
    "forecast_daily_revenue": (jobs.forecast_daily_revenue, report_sql.FORECAST_DAILY_REVENUE),
    "forecast_hourly_revenue": (jobs.forecast_hourly_revenue, report_sql.FORECAST_HOURLY_REVENUE),
    "clean_month_to_lake": (jobs.clean_month_to_lake, report_sql.CLEAN_MONTH_TO_LAKE),
    "monthly_star_load": (jobs.monthly_star_load, report_sql.MONTHLY_STAR_LOAD),
    "pending_months": (jobs.pending_months, report_sql.PENDING_MONTHS),
    "months_to_restart": (jobs.months_to_restart, report_sql.MONTHS_TO_RESTART),
    "cumulative_product_summary": (jobs.cumulative_product_summary, report_sql.CUMULATIVE_PRODUCT_SUMMARY),
    "bot_traffic_report": (reports.bot_traffic_report, report_sql.BOT_TRAFFIC_REPORT),
    "category_conversion_trend": (reports.category_conversion_trend, report_sql.CATEGORY_CONVERSION_TREND),
    "repeat_purchase_interval": (reports.repeat_purchase_interval, report_sql.REPEAT_PURCHASE_INTERVAL),
    "parse_event_lines": (jobs.parse_event_lines, report_sql.PARSE_EVENT_LINES),
    "quarantine_event_lines": (jobs.quarantine_event_lines, report_sql.QUARANTINE_EVENT_LINES),
    "star_join_events": (reports.star_join_events, report_sql.STAR_JOIN_EVENTS),
    "load_month": (jobs.load_month, report_sql.LOAD_MONTH),
    "backfill_months": (jobs.backfill_months, report_sql.BACKFILL_MONTHS),
    "stream_clean_to_lake": (stream_jobs.stream_clean_to_lake, report_sql.CLEAN_EVENTS),
    "stream_dedup_events": (stream_jobs.stream_dedup_events, report_sql.STREAM_DEDUP_EVENTS),
    "stream_product_funnel": (stream_jobs.stream_product_funnel, report_sql.STREAM_PRODUCT_FUNNEL),
    "stream_hourly_revenue": (stream_jobs.stream_hourly_revenue, report_sql.STREAM_HOURLY_REVENUE),
    "stream_user_sessions": (stream_jobs.stream_user_sessions, report_sql.STREAM_USER_SESSIONS),
    "ordered_revenue_series": (reports.ordered_revenue_series, report_sql.ORDERED_REVENUE_SERIES),
    "rfm_scores": (reports.rfm_scores, report_sql.RFM_SCORES),
    "cohort_retention": (reports.cohort_retention, report_sql.COHORT_RETENTION),
    "products_bought_together": (reports.products_bought_together, report_sql.PRODUCTS_BOUGHT_TOGETHER),
    "recover_late_events": (late_events.recover_late_events, report_sql.RECOVER_LATE_EVENTS),
    "lake_dashboard_summary": (jobs.lake_dashboard_summary, report_sql.LAKE_DASHBOARD_SUMMARY),
    "upsert_product_dimension": (jobs.upsert_product_dimension, report_sql.UPSERT_PRODUCT_DIMENSION),
    "product_history_scd2": (jobs.product_history_scd2, report_sql.PRODUCT_HISTORY_SCD2),
    "star_join_as_of_event": (jobs.star_join_as_of_event, report_sql.STAR_JOIN_AS_OF_EVENT),
    "erase_shoppers": (lake_care.erase_shoppers, report_sql.ERASE_SHOPPERS),
    "ordered_product_funnel": (reports.ordered_product_funnel, report_sql.ORDERED_PRODUCT_FUNNEL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_report_sql(spark, sf001, name):
    run, sql = CASES[name]
    assert oracle.diff(run(spark, sf001), sql, sf001) is None


ZONE_SENSITIVE = ["dim_date", "dim_time", "hourly_revenue", "weekday_hour_heatmap", "late_event_report",
                  "parse_event_lines", "fact_summary", "session_funnel", "category_revenue_rollup",
                  "forecast_daily_revenue", "clean_events"]


@pytest.mark.parametrize("name", ZONE_SENSITIVE)
def test_same_result_with_other_zone_and_ansi_off(spark, sf001, name):
    other = spark.newSession()
    other.conf.set("spark.sql.session.timeZone", "America/New_York")
    other.conf.set("spark.sql.ansi.enabled", "false")
    run, sql = CASES[name]
    assert oracle.diff(run(other, sf001), sql, sf001) is None


ON_ODD_TABLES = ["dedup_events", "drop_incomplete_events", "clean_events", "dim_product", "dim_category",
                 "fact_summary", "star_join_events", "segment_conversion", "session_summary",
                 "user_sessions_by_gap", "data_quality_report", "brand_conflicts", "parse_event_lines",
                 "quarantine_event_lines", "months_to_restart", "pending_months",
                 "ordered_revenue_series", "rfm_scores", "cohort_retention", "products_bought_together",
                 "lake_dashboard_summary", "recover_late_events", "monthly_kpis",
                 "star_join_as_of_event", "ordered_product_funnel"]


@pytest.mark.parametrize("name", ON_ODD_TABLES)
def test_matches_on_odd_tables(spark, odd_tables, name):
    run, sql = CASES[name]
    assert oracle.diff(run(spark, odd_tables), sql, odd_tables) is None
