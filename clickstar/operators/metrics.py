"""Aggregations, rankings and series over cleaned events and the event fact.

All are hash aggregates with map-side partial aggregation, which also absorbs
hot products and shoppers before the shuffle. Money is summed exactly in
cents and ratios are rounded half up (see :mod:`clickstar.functions.money`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstar.functions.calendar import utc_date, utc_hour, weekday_sunday_first
from clickstar.functions.category import top_level
from clickstar.functions.money import cents_to_money, money_sum, ratio_half_up, to_cents
from clickstar.operators.facts import add_conversion, funnel_counts, is_type
from clickstar.schemas import CATEGORY_LEVELS


# --- per product -----------------------------------------------------------

def product_event_counts(clean: DataFrame) -> DataFrame:
    """Long-form counts per (product, event type as written); NULL type is its own group."""
    return clean.groupBy("product_id", "event_type").agg(F.count(F.lit(1)).alias("count"))


def product_funnel(clean: DataFrame) -> DataFrame:
    """Per-product view, cart and purchase counts, 0 where a type never occurs."""
    return clean.groupBy("product_id").agg(*funnel_counts())


def product_conversion(funnel: DataFrame) -> DataFrame:
    """A funnel with ``total_events`` and ``purchase_conversion`` added."""
    return add_conversion(funnel).select(
        "product_id", "view", "cart", "purchase", "total_events", "purchase_conversion")


def product_revenue(clean: DataFrame) -> DataFrame:
    """Exact purchase revenue per product; products never bought are absent."""
    return (clean.where(is_type("purchase"))
            .groupBy("product_id")
            .agg(money_sum("price").alias("total_revenue")))


def categories_per_product(clean: DataFrame) -> DataFrame:
    """Key audit: distinct categories each product appears under."""
    return (clean.select("product_id", "category_id").distinct()
            .groupBy("product_id").agg(F.count(F.lit(1)).alias("count")))


def brand_rows_per_product(dim_product: DataFrame) -> DataFrame:
    """Key audit: product dimension rows carrying a brand, per product."""
    return dim_product.groupBy("product_id").agg(F.count("brand").alias("brand_count"))


# --- series ------------------------------------------------------------------

def daily_revenue(fact: DataFrame) -> DataFrame:
    """Exact revenue per date of the fact; 0.0 on a date with events but no purchase."""
    return fact.groupBy("date_id").agg(money_sum("revenue").alias("total_revenue"))


def hourly_revenue(fact: DataFrame) -> DataFrame:
    """Exact revenue per hour of day, summed over all days of the fact."""
    return fact.groupBy("hour").agg(money_sum("revenue").alias("total_revenue"))


def daily_event_counts(fact: DataFrame) -> DataFrame:
    """Events of any type per date."""
    return fact.groupBy("date_id").agg(F.count(F.lit(1)).alias("count"))


def ordered_series(series: DataFrame, key: str | list[str], n: int | None = None) -> DataFrame:
    """A series sorted by ``key`` ascending, optionally its first ``n`` rows."""
    ordered = series.orderBy(key)
    return ordered.limit(n) if n is not None else ordered


def running_revenue(clean: DataFrame) -> DataFrame:
    """Each month's revenue by day and by hour of day, in order and added up so far.

    The windows hold a month's days or hours, at most 31 rows.
    """
    purchases = F.coalesce(F.sum(F.when(is_type("purchase"), to_cents("price"))), F.lit(0))
    points = clean.groupBy("year", "month", "day", utc_hour("event_time").alias("hour")).agg(purchases.alias("cents"))
    series = points.select("year", "month", "cents", F.explode(F.create_map(
        F.lit("daily"), F.col("day"), F.lit("hourly"), F.col("hour"))).alias("series", "point"))
    in_order = Window.partitionBy("year", "month", "series").orderBy("point")
    totals = series.groupBy("year", "month", "series", "point").agg(F.sum("cents").alias("cents")).select(
        "year", "month", "series", F.row_number().over(in_order).alias("position"), "point",
        cents_to_money("cents").alias("total_revenue"),
        cents_to_money(F.sum("cents").over(in_order)).alias("running_revenue"))
    return ordered_series(totals, ["year", "month", "series", "position"])


def dashboard_summary(clean: DataFrame) -> DataFrame:
    """Per month: events by type and revenue, by date, hour, brand, category and product.

    ``clean`` is scanned once for each dimension, reading that column and the measures only;
    give a written table such as the event lake.
    """
    members = {"date": utc_date("event_time").cast("string"),
               "hour": F.lpad(utc_hour("event_time").cast("string"), 2, "0"),
               "brand": F.col("brand"), "category": F.col("category_id"), "product": F.col("product_id")}
    parts = [clean.groupBy("year", "month", F.lit(name).alias("dimension"), member.alias("member")).agg(
        F.count(F.lit(1)).alias("events"),
        *(F.count_if(is_type(kind)).alias(f"{kind}s") for kind in ("view", "cart", "purchase")),
        money_sum("price", where=is_type("purchase")).alias("revenue")) for name, member in members.items()]
    return reduce(DataFrame.unionByName, parts)


# --- categories and brands -----------------------------------------------

def category_event_counts(clean: DataFrame) -> DataFrame:
    """Long-form counts per (category id, event type as written)."""
    return clean.groupBy("category_id", "event_type").agg(F.count(F.lit(1)).alias("counts"))


def category_view_cart(clean: DataFrame) -> DataFrame:
    """Views and carts per category side by side; NULL (not 0) where a category has none."""
    return clean.groupBy("category_id").agg(
        F.nullif(F.count_if(is_type("view")), F.lit(0)).alias("view"),
        F.nullif(F.count_if(is_type("cart")), F.lit(0)).alias("cart"),
    )


def brand_event_counts(clean: DataFrame) -> DataFrame:
    """Events of any type per brand as written."""
    return clean.groupBy("brand").agg(F.count(F.lit(1)).alias("count"))


def top_n(df: DataFrame, n: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based rank.

    The sort and limit plan as a per-partition top-n merged once
    (``TakeOrderedAndProject``), so only ``n`` rows per partition move; the
    rank is numbered over those ``n`` rows only.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w))


def top_products(summary: DataFrame, n: int = 20) -> DataFrame:
    """Products by ``total_events`` descending, ties by ``product_id``."""
    ranked = top_n(summary, n, [F.col("total_events").desc(), F.col("product_id").asc()])
    return ranked.select("rank", "product_id", "total_events")


def top_brands(clean: DataFrame, n: int = 20) -> DataFrame:
    """Brands by event count descending, ties by brand."""
    ranked = top_n(brand_event_counts(clean), n, [F.col("count").desc(), F.col("brand").asc()])
    return ranked.select("rank", "brand", "count")


def top_key_conflicts(audit: DataFrame, count_col: str, n: int = 20,
                      out_col: str = "n_categories") -> DataFrame:
    """Products by a key-audit count descending (ties by id), most ambiguous first."""
    ranked = top_n(audit, n, [F.col(count_col).desc(), F.col("product_id").asc()])
    return ranked.select("rank", "product_id", F.col(count_col).alias(out_col))


# --- segments ------------------------------------------------------------

def segment_funnel(wide: DataFrame) -> DataFrame:
    """Counts and purchase revenue per (date, hour, brand, top category level).

    ``revenue`` is NULL for a segment without purchases; rows with a NULL
    type id create their segment but count nowhere.
    """
    t = F.col("event_type_id")
    return wide.groupBy("date_id", "hour", "brand", "category_level_1").agg(
        F.count_if(t == 1).alias("view_count"),
        F.count_if(t == 2).alias("cart_count"),
        F.count_if(t == 3).alias("purchase_count"),
        money_sum("revenue", where=t == 3, zero_if_empty=False).alias("revenue"),
    )


def segment_conversion(segments: DataFrame) -> DataFrame:
    """Segment funnel with view-to-purchase and cart-to-purchase percentages."""
    return segments.withColumns({
        "conversion_rate_view_to_purchase": ratio_half_up("purchase_count", "view_count", percent=True),
        "conversion_rate_cart_to_purchase": ratio_half_up("purchase_count", "cart_count", percent=True),
    })


# --- monthly reporting ------------------------------------------------

def category_revenue_rollup(clean: DataFrame) -> DataFrame:
    """Events, purchases and revenue rolled up the category tree.

    One ROLLUP over the four levels: depth 0 is the grand total, depth k groups
    by the first k levels (deeper levels NULL; a NULL level within the depth is
    a group of its own, told apart by ``grouping``).
    """
    depth = sum((1 - F.grouping(c)) for c in CATEGORY_LEVELS)
    return (clean.rollup(*CATEGORY_LEVELS)
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(is_type("purchase")).alias("purchases"),
                 money_sum("price", where=is_type("purchase")).alias("revenue"),
                 depth.cast("int").alias("depth"))
            .select("depth", *CATEGORY_LEVELS, "events", "purchases", "revenue"))


def _with_grand_total(df: DataFrame, value: str, total_col: str) -> DataFrame:
    """Attach the grand total of ``value`` to every row.

    The total is a one-row aggregate joined on a constant key, so the
    broadcast side has exactly one row whatever the input size.
    """
    total = df.agg(F.sum(value).alias(total_col)).withColumn("_k", F.lit(1))
    return df.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k").drop("_k")


def brand_revenue_share(clean: DataFrame) -> DataFrame:
    """Each brand's exact purchase revenue, its share of the month (half up, 2 places) and rank.

    Rank numbers the per-brand table (one row per brand) by revenue
    descending, ties by brand.
    """
    per_brand = (clean.where(is_type("purchase"))
                 .groupBy("brand").agg(F.sum(to_cents("price")).alias("cents")))
    with_total = _with_grand_total(per_brand, "cents", "total_cents")
    w = Window.orderBy(F.col("cents").desc(), F.col("brand").asc())
    return with_total.select(
        "brand",
        cents_to_money("cents").alias("revenue"),
        ratio_half_up("cents", "total_cents", percent=True).alias("share_pct"),
        F.row_number().over(w).alias("rank"),
    )


def top_products_per_category(clean: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` best-selling products of each top-level category.

    Ordered by purchases, then revenue (both descending), then product id.
    The per-category limit runs as a window group limit, applied partially
    before the shuffle, so each partition ships at most ``n`` rows per category.
    """
    sales = (clean.where(is_type("purchase"))
             .groupBy(top_level("category_code").alias("category_level_1"), "product_id")
             .agg(F.count(F.lit(1)).alias("purchases"), F.sum(to_cents("price")).alias("cents")))
    w = Window.partitionBy("category_level_1").orderBy(
        F.col("purchases").desc(), F.col("cents").desc(), F.col("product_id").asc())
    return (sales.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("category_level_1", "rank", "product_id", "purchases",
                    cents_to_money("cents").alias("revenue")))


def price_band(price: Column | str = "price") -> Column:
    """Price band: non_positive, 0-10, 10-50, 50-100, 100-500, 500+ (lower bounds included)."""
    p = F.col(price) if isinstance(price, str) else price
    return (F.when(p <= 0, "non_positive").when(p < 10, "0-10").when(p < 50, "10-50")
            .when(p < 100, "50-100").when(p < 500, "100-500").otherwise("500+"))


def conversion_by_price_band(clean: DataFrame) -> DataFrame:
    """Views, carts, purchases, exact revenue and purchase-per-view rate per price band."""
    agg = clean.groupBy(price_band().alias("band")).agg(
        F.count_if(is_type("view")).alias("views"),
        F.count_if(is_type("cart")).alias("carts"),
        F.count_if(is_type("purchase")).alias("purchases"),
        money_sum("price", where=is_type("purchase")).alias("revenue"),
    )
    return agg.withColumn("purchase_per_view_pct", ratio_half_up("purchases", "views", percent=True))


# --- over the whole span -----------------------------------------------------

def monthly_kpis(clean: DataFrame) -> DataFrame:
    """Headline figures per (year, month): events, distinct shoppers, sessions,
    products and buyers, views, purchases, exact revenue and view-to-purchase rate.

    Each distinct count adds up its own key first, so no row is multiplied for them. That reads
    ``clean`` four times: give it as a written table.
    """
    month = ["year", "month"]
    sums = clean.groupBy(*month).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(is_type("view")).alias("views"),
        F.count_if(is_type("purchase")).alias("purchases"), money_sum("price", where=is_type("purchase")).alias("revenue"))
    users = (clean.groupBy(*month, "user_id").agg(F.coalesce(F.bool_or(is_type("purchase")), F.lit(False)).alias("bought"))
             .groupBy(*month).agg(F.count(F.lit(1)).alias("users"), F.count_if("bought").alias("buyers")))
    others = [clean.select(*month, key).distinct().groupBy(*month).agg(F.count(F.lit(1)).alias(name))
              for key, name in (("user_session", "sessions"), ("product_id", "products"))]
    for counts in (users, *others):
        sums = sums.join(counts, month)  # one row a month
    return (sums.select(*month, "events", "users", "sessions", "products", "views", "purchases", "buyers", "revenue")
            .withColumn("view_to_purchase_pct", ratio_half_up("purchases", "views", percent=True)))


def weekday_hour_heatmap(clean: DataFrame) -> DataFrame:
    """Events, purchases and exact revenue per (weekday Sunday 1, UTC hour)."""
    return clean.groupBy(
        weekday_sunday_first(utc_date("event_time")).alias("day_of_week"),
        utc_hour("event_time").alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_type("purchase")).alias("purchases"),
        money_sum("price", where=is_type("purchase")).alias("revenue"),
    )


def daily_active_users(clean: DataFrame) -> DataFrame:
    """Distinct shoppers, sessions and buyers per UTC date."""
    return clean.groupBy(utc_date("event_time").alias("date_id")).agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("user_session").alias("sessions"),
        F.count_distinct(F.when(is_type("purchase"), F.col("user_id"))).alias("buyers"),
    )


def new_vs_returning_users(clean: DataFrame) -> DataFrame:
    """Each date's active shoppers split into first-time and returning.

    Works on (user, date) pairs, at most one per shopper and day, so the
    per-shopper window that finds the first date holds a few hundred rows
    even for a shopper with millions of events; no self-join is needed.
    """
    active = clean.select("user_id", utc_date("event_time").alias("date_id")).distinct()
    first = F.min("date_id").over(Window.partitionBy("user_id"))
    flagged = active.withColumn("_new", F.col("date_id") == first)
    return (flagged.groupBy("date_id")
            .agg(F.count(F.lit(1)).alias("active_users"), F.count_if("_new").alias("new_users"))
            .withColumn("returning_users", F.col("active_users") - F.col("new_users")))


def user_purchase_summary(clean: DataFrame) -> DataFrame:
    """Per buyer: purchases, exact revenue, first and last purchase, sessions, repeat flag."""
    return (clean.where(is_type("purchase"))
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("purchases"),
                 money_sum("price").alias("revenue"),
                 F.min("event_time").alias("first_purchase"),
                 F.max("event_time").alias("last_purchase"),
                 F.count_distinct("user_session").alias("purchase_sessions"))
            .withColumn("repeat_buyer", F.col("purchase_sessions") >= 2))


def price_change_events(clean: DataFrame) -> DataFrame:
    """Day-to-day changes of each product's lowest daily price.

    The daily minimum is aggregated first (one row per product and date), so
    the ordered window per product holds at most one row per calendar day.
    """
    daily = (clean.groupBy("product_id", utc_date("event_time").alias("date_id"))
             .agg(F.min("price").alias("day_price")))
    w = Window.partitionBy("product_id").orderBy("date_id")
    prev = daily.select(
        "*",
        F.lag("date_id").over(w).alias("previous_date"),
        F.lag("day_price").over(w).alias("previous_price"),
    )
    changed = prev.where(F.col("previous_date").isNotNull() & (F.col("day_price") != F.col("previous_price")))
    return changed.select(
        "product_id", "date_id", "day_price", "previous_date", "previous_price",
        ratio_half_up(to_cents("day_price") - to_cents("previous_price"), to_cents("previous_price"),
                      percent=True).alias("change_pct"),
    )


def category_conversion_trend(clean: DataFrame) -> DataFrame:
    """Per top-level category and month: views, purchases, exact revenue, the
    view-to-purchase rate, and its change in percentage points from the
    category's previous month with data.

    The month-over-month window runs per category over one row per month.
    """
    monthly = clean.groupBy("year", "month", "category_level_1").agg(
        F.count_if(is_type("view")).alias("views"),
        F.count_if(is_type("purchase")).alias("purchases"),
        money_sum("price", where=is_type("purchase")).alias("revenue"),
    ).withColumn("view_to_purchase_pct", ratio_half_up("purchases", "views", percent=True))
    w = Window.partitionBy("category_level_1").orderBy("year", "month")
    previous = F.lag("view_to_purchase_pct").over(w)
    # Rates have two decimals: subtract them as whole hundredths, exactly.
    return monthly.withColumn("previous_pct", previous).withColumn(
        "change_points",
        (to_cents("view_to_purchase_pct") - to_cents("previous_pct")).cast("double") / 100.0)


def repeat_purchase_interval(clean: DataFrame) -> DataFrame:
    """Per buyer: purchases, first and last purchase, and the mean number of days
    between consecutive purchases (NULL with a single purchase).

    The mean gap of consecutive purchases is (last - first) / (n - 1), so one
    aggregation suffices and no buyer's purchases are ordered in one task.
    """
    buys = clean.where(is_type("purchase")).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.min("event_time").alias("first_purchase"),
        F.max("event_time").alias("last_purchase"),
    )
    span_days = (F.unix_micros("last_purchase") - F.unix_micros("first_purchase")) / F.lit(86_400_000_000.0)
    return buys.withColumn(
        "mean_days_between", F.when(F.col("purchases") > 1, span_days / (F.col("purchases") - 1)))


def bot_traffic_report(clean: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Shoppers with at least ``min_share`` of all clean events, likely automated traffic.

    Per shopper: events, distinct sessions, active UTC days, the most events
    in one UTC clock hour, the share of all events (percent, half up, 2
    places) and a rank by events (ties by id). Everything comes from one
    (shopper, hour, session) pre-aggregate, combined map-side, so a shopper
    with millions of events is reduced before anything is grouped per
    shopper; the grand total is a one-row table.
    """
    hour = F.call_function("div", F.unix_seconds("event_time"), F.lit(3600)).alias("_hour")
    base = clean.groupBy("user_id", hour, "user_session").agg(F.count(F.lit(1)).alias("_n"))
    per_hour = base.groupBy("user_id", "_hour").agg(F.sum("_n").alias("_n"))
    per_user = per_hour.groupBy("user_id").agg(
        F.sum("_n").alias("events"),
        F.max("_n").alias("peak_hour_events"),
        F.count_distinct(F.call_function("div", F.col("_hour"), F.lit(24))).alias("active_days"))
    sessions = (base.select("user_id", "user_session").distinct()
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("sessions")))
    with_total = _with_grand_total(per_user, "events", "_total")
    heavy = with_total.where(F.col("events") >= F.col("_total") * min_share)
    w = Window.orderBy(F.col("events").desc(), F.col("user_id").asc())
    return (heavy.join(sessions, "user_id")
            .select("user_id", "events", "sessions", "active_days", "peak_hour_events",
                    ratio_half_up("events", "_total", percent=True).alias("share_pct"),
                    F.row_number().over(w).alias("rank")))
