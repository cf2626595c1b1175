"""Reports over a folder of tables.

Each function takes a session and the folder holding ``shop_events.parquet``
and returns a lazy DataFrame. Monthly reports clean one export file against
its own month (January 2024 unless ``year`` and ``month`` say otherwise);
span reports clean every export file against the month it names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.operators import approx, audits, clean, customers, dimensions, facts, metrics, sessions
from clickstar.schemas import EVENT_COLUMNS
from clickstar.session import materialize, new_run_dir
from clickstar.sources.events import read_export, read_shop_events

#: The month the monthly reports describe unless told otherwise.
REPORT_YEAR, REPORT_MONTH = 2024, 1


def month_raw(spark: SparkSession, tables_dir: str, year: int = REPORT_YEAR,
              month: int = REPORT_MONTH) -> DataFrame:
    """Raw rows of one month's export file (nine event columns)."""
    return read_export(spark, tables_dir, year, month)


def month_clean(spark: SparkSession, tables_dir: str, year: int = REPORT_YEAR,
                month: int = REPORT_MONTH) -> DataFrame:
    """The monthly clean of one export file against its own year and month."""
    return clean.clean_events(month_raw(spark, tables_dir, year, month), month, year)


def span_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows of every export file, each against the month its name gives."""
    return clean.clean_export_files(read_shop_events(spark, tables_dir))


def month_fact(spark: SparkSession, tables_dir: str, year: int = REPORT_YEAR,
               month: int = REPORT_MONTH) -> DataFrame:
    """The event fact of one month's clean rows."""
    return facts.fact_events(month_clean(spark, tables_dir, year, month))


# --- cleaning steps --------------------------------------------------------

def dedup_events(spark, tables_dir, year=REPORT_YEAR, month=REPORT_MONTH):
    """Distinct event rows of one export."""
    return clean.dedup_events(month_raw(spark, tables_dir, year, month))


def drop_incomplete_events(spark, tables_dir, year=REPORT_YEAR, month=REPORT_MONTH):
    """Export rows with every required field present (copies kept)."""
    return clean.drop_incomplete(month_raw(spark, tables_dir, year, month))


def filter_event_month(spark, tables_dir, year=REPORT_YEAR, month=REPORT_MONTH):
    """Export rows of the file's month number in any year (copies kept)."""
    return clean.filter_period(month_raw(spark, tables_dir, year, month), month)


def split_category_levels(spark, tables_dir, year=REPORT_YEAR, month=REPORT_MONTH):
    """Export rows with the category path split into four levels."""
    return clean.split_category(month_raw(spark, tables_dir, year, month))


def clean_events(spark, tables_dir):
    """Clean rows of every export, each against its own month (``source_file`` dropped)."""
    return span_clean(spark, tables_dir).drop("source_file")


def purchase_events(spark, tables_dir, year=REPORT_YEAR, month=REPORT_MONTH):
    """Clean purchase rows of a month, nine event columns."""
    cleaned = (month_raw(spark, tables_dir, year, month)
               .transform(clean.dedup_events)
               .transform(clean.drop_incomplete)
               .transform(clean.filter_period, month, year))
    return clean.filter_event_type(cleaned, "purchase").select(*EVENT_COLUMNS)


# --- dimensions and facts -------------------------------------------------

def dim_date(spark, tables_dir, year=REPORT_YEAR, month=REPORT_MONTH):
    """Date dimension of the month: one row per UTC date with events."""
    return dimensions.dim_date(month_clean(spark, tables_dir, year, month))


def dim_time(spark, tables_dir, year=REPORT_YEAR, month=REPORT_MONTH):
    """Hour dimension of the month: one row per UTC hour with events, with day parts."""
    return dimensions.dim_time(month_clean(spark, tables_dir, year, month))


def dim_category(spark, tables_dir, year=REPORT_YEAR, month=REPORT_MONTH):
    """Category dimension of the month: each id with its four path levels."""
    return dimensions.dim_category(month_clean(spark, tables_dir, year, month))


def dim_product(spark, tables_dir, year=REPORT_YEAR, month=REPORT_MONTH):
    """Product dimension of the month: least brand and its mean distinct price per product and category."""
    return dimensions.dim_product(month_clean(spark, tables_dir, year, month))


def product_avg_price(spark, tables_dir, year=REPORT_YEAR, month=REPORT_MONTH):
    """Mean of the distinct prices per product, category and brand in the month."""
    return dimensions.product_avg_price(month_clean(spark, tables_dir, year, month))


def product_price_list(spark, tables_dir, year=REPORT_YEAR, month=REPORT_MONTH):
    """Every distinct (product, brand, category, price) of the month."""
    return dimensions.product_price_list(month_clean(spark, tables_dir, year, month))


def lookup_product(spark, tables_dir, product_id="1000013", year=REPORT_YEAR, month=REPORT_MONTH):
    """Product dimension rows of one product (the busiest product by default)."""
    cleaned = month_clean(spark, tables_dir, year, month).where(F.col("product_id") == product_id)
    return dimensions.lookup_product(dimensions.dim_product(cleaned), product_id)


def fact_events(spark, tables_dir, year=REPORT_YEAR, month=REPORT_MONTH):
    """Event fact of the month: one row per clean event."""
    return month_fact(spark, tables_dir, year, month)


def fact_summary(spark, tables_dir, year=REPORT_YEAR, month=REPORT_MONTH):
    """Per-product funnel, conversion and exact revenue of the month."""
    return facts.fact_summary(month_clean(spark, tables_dir, year, month))


def star_join_events(spark, tables_dir, year=REPORT_YEAR, month=REPORT_MONTH):
    """Fact rows widened with product, category, hour and date attributes, without multiplying rows."""
    # The fact and all four dimensions come from the same clean month: clean it once.
    cleaned = materialize(spark, month_clean(spark, tables_dir, year, month), "clean_month")
    return facts.star_join(facts.fact_events(cleaned), dimensions.dim_product(cleaned),
                           dimensions.dim_category(cleaned), dimensions.dim_time(cleaned),
                           dimensions.dim_date(cleaned))


# --- per product ---------------------------------------------------------

def product_event_counts(spark, tables_dir, year=REPORT_YEAR, month=REPORT_MONTH):
    """Long-form event counts per product and event type as written."""
    return metrics.product_event_counts(month_clean(spark, tables_dir, year, month))


def product_funnel(spark, tables_dir, year=REPORT_YEAR, month=REPORT_MONTH):
    """Per-product view, cart and purchase counts."""
    return metrics.product_funnel(month_clean(spark, tables_dir, year, month))


def product_conversion(spark, tables_dir, year=REPORT_YEAR, month=REPORT_MONTH):
    """Per-product funnel with total events and purchase conversion."""
    return metrics.product_conversion(product_funnel(spark, tables_dir, year, month))


def product_revenue(spark, tables_dir, year=REPORT_YEAR, month=REPORT_MONTH):
    """Exact purchase revenue per product bought in the month."""
    return metrics.product_revenue(month_clean(spark, tables_dir, year, month))


def categories_per_product(spark, tables_dir, year=REPORT_YEAR, month=REPORT_MONTH):
    """Key audit: distinct categories per product."""
    return metrics.categories_per_product(month_clean(spark, tables_dir, year, month))


def brand_rows_per_product(spark, tables_dir, year=REPORT_YEAR, month=REPORT_MONTH):
    """Key audit: product dimension rows with a brand, per product."""
    return metrics.brand_rows_per_product(dim_product(spark, tables_dir, year, month))


def top_products_by_events(spark, tables_dir, year=REPORT_YEAR, month=REPORT_MONTH):
    """The twenty products with the most recognised events."""
    return metrics.top_products(fact_summary(spark, tables_dir, year, month), 20)


def top_key_conflicts(spark, tables_dir, year=REPORT_YEAR, month=REPORT_MONTH):
    """The twenty products under the most distinct categories."""
    audit = categories_per_product(spark, tables_dir, year, month)
    return metrics.top_key_conflicts(audit, "count", 20, "n_categories")


# --- series ----------------------------------------------------------------

def daily_revenue(spark, tables_dir, year=REPORT_YEAR, month=REPORT_MONTH):
    """Exact purchase revenue per UTC date of the month."""
    return metrics.daily_revenue(month_fact(spark, tables_dir, year, month))


def hourly_revenue(spark, tables_dir, year=REPORT_YEAR, month=REPORT_MONTH):
    """Exact purchase revenue per UTC hour of day over the month."""
    return metrics.hourly_revenue(month_fact(spark, tables_dir, year, month))


def daily_event_counts(spark, tables_dir, year=REPORT_YEAR, month=REPORT_MONTH):
    """Events of any type per UTC date of the month."""
    return metrics.daily_event_counts(month_fact(spark, tables_dir, year, month))


# --- categories, brands and segments -------------------------------------------

def category_event_counts(spark, tables_dir, year=REPORT_YEAR, month=REPORT_MONTH):
    """Long-form event counts per category and event type."""
    return metrics.category_event_counts(month_clean(spark, tables_dir, year, month))


def category_view_cart(spark, tables_dir, year=REPORT_YEAR, month=REPORT_MONTH):
    """Views and carts per category, NULL where none."""
    return metrics.category_view_cart(month_clean(spark, tables_dir, year, month))


def brand_event_counts(spark, tables_dir, year=REPORT_YEAR, month=REPORT_MONTH):
    """Events of any type per brand as written."""
    return metrics.brand_event_counts(month_clean(spark, tables_dir, year, month))


def top_brands(spark, tables_dir, year=REPORT_YEAR, month=REPORT_MONTH):
    """The twenty brands with the most events."""
    return metrics.top_brands(month_clean(spark, tables_dir, year, month), 20)


def segment_funnel(spark, tables_dir, year=REPORT_YEAR, month=REPORT_MONTH):
    """Counts and purchase revenue per date, hour, brand and top category level."""
    return metrics.segment_funnel(star_join_events(spark, tables_dir, year, month))


def segment_conversion(spark, tables_dir, year=REPORT_YEAR, month=REPORT_MONTH):
    """Segment funnel with view- and cart-to-purchase rates."""
    return metrics.segment_conversion(segment_funnel(spark, tables_dir, year, month))


def category_revenue_rollup(spark, tables_dir, year=REPORT_YEAR, month=REPORT_MONTH):
    """Events, purchases and revenue rolled up the category tree with a grand total."""
    return metrics.category_revenue_rollup(month_clean(spark, tables_dir, year, month))


def brand_revenue_share(spark, tables_dir, year=REPORT_YEAR, month=REPORT_MONTH):
    """Each brand's purchase revenue, share of the month and rank."""
    return metrics.brand_revenue_share(month_clean(spark, tables_dir, year, month))


def top_products_per_category(spark, tables_dir, year=REPORT_YEAR, month=REPORT_MONTH):
    """The five best-selling products of each top-level category."""
    cleaned = (month_raw(spark, tables_dir, year, month)
               .transform(clean.dedup_events)
               .transform(clean.drop_incomplete)
               .transform(clean.filter_period, month, year))
    return metrics.top_products_per_category(cleaned, 5)


def conversion_by_price_band(spark, tables_dir, year=REPORT_YEAR, month=REPORT_MONTH):
    """Funnel counts, revenue and purchase-per-view rate per price band."""
    return metrics.conversion_by_price_band(month_clean(spark, tables_dir, year, month))


# --- whole span --------------------------------------------------------------

def monthly_kpis(spark, tables_dir):
    """Headline figures per month of the span."""
    events = span_clean(spark, tables_dir).select(
        "year", "month", "user_id", "user_session", "product_id", "event_type", "price")
    return metrics.monthly_kpis(materialize(spark, events, "kpi_events"))


def weekday_hour_heatmap(spark, tables_dir):
    """Events, purchases and revenue by weekday and hour over the span."""
    return metrics.weekday_hour_heatmap(span_clean(spark, tables_dir))


def daily_active_users(spark, tables_dir):
    """Distinct shoppers, sessions and buyers per date over the span."""
    return metrics.daily_active_users(span_clean(spark, tables_dir))


def new_vs_returning_users(spark, tables_dir):
    """Each date's shoppers split into first-time and returning."""
    return metrics.new_vs_returning_users(span_clean(spark, tables_dir))


def user_purchase_summary(spark, tables_dir):
    """Per buyer over the span: purchases, revenue, first and last purchase, sessions."""
    return metrics.user_purchase_summary(span_clean(spark, tables_dir))


def price_change_events(spark, tables_dir):
    """Day-to-day changes of each product's lowest daily price over the span."""
    return metrics.price_change_events(span_clean(spark, tables_dir))


# --- sessions ----------------------------------------------------------------

def session_summary(spark, tables_dir, year=REPORT_YEAR, month=REPORT_MONTH):
    """One summary row per logged session of the month."""
    return sessions.session_summary(month_clean(spark, tables_dir, year, month))


def session_funnel(spark, tables_dir, year=REPORT_YEAR, month=REPORT_MONTH):
    """Sessions that viewed, carted and bought per date of their first event."""
    return sessions.session_funnel(month_clean(spark, tables_dir, year, month))


def cart_abandonment(spark, tables_dir, year=REPORT_YEAR, month=REPORT_MONTH):
    """Per product, carted sessions that did not buy it."""
    return sessions.cart_abandonment(month_clean(spark, tables_dir, year, month))


def user_sessions_by_gap(spark, tables_dir, year=REPORT_YEAR, month=REPORT_MONTH):
    """Activity sessions rebuilt by a 30-minute inactivity gap."""
    return sessions.user_sessions_by_gap(month_clean(spark, tables_dir, year, month),
                                         stage=lambda parts: materialize(spark, parts, "gap_parts"))


def time_to_purchase(spark, tables_dir, year=REPORT_YEAR, month=REPORT_MONTH):
    """Seconds from first viewing a product in the session to each purchase."""
    # Views and purchases are read in two branches: clean the month once.
    relevant = (month_clean(spark, tables_dir, year, month)
                .where(F.col("event_type").isin("view", "purchase"))
                .select("user_session", "product_id", "event_time", "event_type", "price"))
    return sessions.time_to_purchase(materialize(spark, relevant, "view_purchase_rows"))


def sampled_session_funnel(spark, tables_dir, year=REPORT_YEAR, month=REPORT_MONTH):
    """Session funnel shares estimated from a 20% hash sample of sessions."""
    return sessions.sampled_session_funnel(month_clean(spark, tables_dir, year, month), fraction=0.2)


# --- approximate ------------------------------------------------------------

def approx_daily_unique_users(spark, tables_dir):
    """Approximate distinct shoppers per date over the span (HyperLogLog++)."""
    return approx.approx_daily_unique_users(span_clean(spark, tables_dir))


def approx_price_quantiles(spark, tables_dir, year=REPORT_YEAR, month=REPORT_MONTH):
    """Approximate median, 90th and 99th percentile price per top-level category."""
    return approx.approx_price_quantiles(month_clean(spark, tables_dir, year, month))


def approx_heavy_products(spark, tables_dir):
    """Products with at least 1% of all views, found with a frequent-items summary."""
    # The summary pass and the counting pass both read the views: clean once.
    views = span_clean(spark, tables_dir).where(F.col("event_type") == "view").select("event_type", "product_id")
    return approx.approx_heavy_products(materialize(spark, views, "views"))


# --- audits ------------------------------------------------------------------

def category_id_conflicts(spark, tables_dir):
    """Key audit over all exports: category ids with several paths."""
    return audits.category_id_conflicts(read_shop_events(spark, tables_dir))


def brand_conflicts(spark, tables_dir):
    """Key audit over all exports: products with several brand spellings."""
    return audits.brand_conflicts(read_shop_events(spark, tables_dir))


def late_event_report(spark, tables_dir):
    """Rows outside their file's month, per file and kind."""
    return audits.late_event_report(read_shop_events(spark, tables_dir))


def data_quality_report(spark, tables_dir):
    """Per export file and column: rows, copies, NULLs and distinct values."""
    return audits.data_quality_report(read_shop_events(spark, tables_dir))


# --- trends ------------------------------------------------------------------

def category_conversion_trend(spark, tables_dir):
    """Monthly view-to-purchase rate per top-level category and its change."""
    return metrics.category_conversion_trend(span_clean(spark, tables_dir))


def repeat_purchase_interval(spark, tables_dir):
    """Per buyer over the span: purchases and the mean days between them."""
    return metrics.repeat_purchase_interval(span_clean(spark, tables_dir))


def bot_traffic_report(spark, tables_dir):
    """Shoppers with at least 0.5% of all clean events over the span, likely automated."""
    # The report reads its input in several branches: clean the span once.
    events = span_clean(spark, tables_dir).select("user_id", "user_session", "event_time")
    return metrics.bot_traffic_report(materialize(spark, events, "shopper_events"))


def ordered_revenue_series(spark, tables_dir):
    """Daily and hourly revenue of every month in time order, with running totals."""
    return metrics.running_revenue(span_clean(spark, tables_dir))


# --- buyers and baskets --------------------------------------------------------

def rfm_scores(spark, tables_dir):
    """Every buyer of the span scored by recency, frequency and revenue."""
    return customers.rfm_scores(materialize(spark, customers.buyer_totals(span_clean(spark, tables_dir)), "buyers"))


def cohort_retention(spark, tables_dir):
    """Shoppers who come back, by the month they were first seen in."""
    return customers.cohort_retention(span_clean(spark, tables_dir))


def products_bought_together(spark, tables_dir):
    """Pairs of products bought in the same sessions over the span, with their lift."""
    bought = customers.purchased_products(span_clean(spark, tables_dir))
    return customers.products_bought_together(materialize(spark, bought, "baskets"))


# --- ordered funnel and active shoppers ------------------------------------------

def ordered_product_funnel(spark, tables_dir):
    """Per product, sessions that viewed, then carted, then bought it within half an hour."""
    return sessions.ordered_product_funnel(span_clean(spark, tables_dir))


def approx_rolling_users(spark, tables_dir, path=None):
    """Approximate shoppers of the 1, 7 and 30 days up to each day, from stored daily summaries."""
    path = path or os.path.join(new_run_dir(spark, "daily_users"), "users")
    approx.store_daily_users(span_clean(spark, tables_dir), path)
    return approx.rolling_users(spark.read.parquet(path))
