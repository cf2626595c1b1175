"""Session and shopper behaviour: session summaries, funnels, abandonment,
gap-based sessionisation and time to purchase.

Shoppers are heavily skewed (a few automated shoppers produce long sessions
and a few percent of all rows), so nothing here gathers one shopper's or one
session's rows in a single task: aggregates combine map-side, and the
gap-based sessionisation orders rows within (shopper, hour) slices and
stitches the slices together on a table with one row per slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstar.functions.calendar import utc_date
from clickstar.functions.money import money_sum, ratio_half_up
from clickstar.operators.facts import is_type

_MICROS = 1_000_000


def _whole_seconds_between(start: str, end: str):
    return F.call_function("div", F.unix_micros(F.col(end)) - F.unix_micros(F.col(start)), F.lit(_MICROS))


def session_summary(clean: DataFrame) -> DataFrame:
    """One row per logged session: shopper, span, event mix, products and exact revenue."""
    purchase = is_type("purchase")
    agg = clean.groupBy("user_session").agg(
        F.min("user_id").alias("user_id"),
        F.count_distinct("user_id").alias("n_users"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_type("view")).alias("views"),
        F.count_if(is_type("cart")).alias("carts"),
        F.count_if(purchase).alias("purchases"),
        money_sum("price", where=purchase).alias("revenue"),
        F.count_distinct("product_id").alias("products"),
    )
    return agg.select(
        "user_session", "user_id", "n_users", "first_event", "last_event",
        _whole_seconds_between("first_event", "last_event").alias("duration_seconds"),
        "events", "views", "carts", "purchases", "revenue", "products",
    )


def session_funnel(clean: DataFrame) -> DataFrame:
    """Per UTC date of a session's first event: sessions that viewed, carted and bought,
    and the cart-to-purchase rate (half up, 2 places, NULL without carts)."""
    per_session = clean.groupBy("user_session").agg(
        F.min("event_time").alias("first_event"),
        F.bool_or(is_type("view")).alias("has_view"),
        F.bool_or(is_type("cart")).alias("has_cart"),
        F.bool_or(is_type("purchase")).alias("has_purchase"),
    )
    daily = per_session.groupBy(utc_date("first_event").alias("date_id")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("has_view").alias("with_view"),
        F.count_if("has_cart").alias("with_cart"),
        F.count_if("has_purchase").alias("with_purchase"),
    )
    return daily.withColumn("cart_to_purchase_pct", ratio_half_up("with_purchase", "with_cart", percent=True))


def cart_abandonment(clean: DataFrame) -> DataFrame:
    """Per product: sessions that carted it, those that did not buy it, and the share (%)."""
    pairs = (clean.groupBy("user_session", "product_id")
             .agg(F.bool_or(is_type("cart")).alias("carted"),
                  F.bool_or(is_type("purchase")).alias("bought"))
             .where(F.col("carted")))
    per_product = pairs.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("cart_sessions"),
        F.count_if(~F.col("bought")).alias("abandoned"),
    )
    return per_product.withColumn("abandonment_pct", ratio_half_up("abandoned", "cart_sessions", percent=True))


def user_sessions_by_gap(clean: DataFrame, gap_seconds: int = 1800, slice_seconds: int = 3600,
                         stage=None) -> DataFrame:
    """Activity sessions rebuilt by an inactivity gap, compared with logged session ids.

    A shopper's events in time order are split wherever two consecutive times
    are more than ``gap_seconds`` apart; equal times stay together.

    Exact and skew-safe: events are ordered only within (shopper, time slice)
    window partitions, so a hot shopper is spread over many tasks. They are then
    added up to one row per slice, break inside it and logged session. A second
    window, over one row per (shopper, slice), carries the session in effect
    across slice borders.

    ``stage``, if given, receives the added-up rows and returns the DataFrame both
    later branches read (for example a written copy), so the window is computed once.
    """
    gap = gap_seconds * _MICROS
    in_slice = Window.partitionBy("user_id", "_slice").orderBy("_m")
    running = in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    previous = F.lag("_m").over(in_slice)
    rows = (clean.select("user_id", "user_session", F.unix_micros("event_time").alias("_m"))
            .withColumn("_slice", F.call_function("div", F.col("_m"), F.lit(slice_seconds * _MICROS)))
            # A break inside the slice: this row is more than the gap after the previous one.
            .withColumn("_break", F.when(F.col("_m") - previous > gap, F.col("_m")))
            .withColumn("_inner", F.max("_break").over(running)))
    parts = rows.groupBy("user_id", "_slice", "_inner", "user_session").agg(
        F.min("_m").alias("_first"), F.max("_m").alias("_last"), F.count(F.lit(1)).alias("_events"))
    if stage is not None:
        parts = stage(parts)

    across = Window.partitionBy("user_id").orderBy("_slice")
    slices = (parts.groupBy("user_id", "_slice")
              .agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.max("_inner").alias("_inner"))
              .withColumn("_previous", F.lag("_last").over(across)))
    opens = F.col("_previous").isNull() | (F.col("_first") - F.col("_previous") > gap)
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    begins = (slices.withColumn("_opening", F.when(opens, F.col("_first")))
              .withColumn("_latest", F.coalesce("_inner", "_opening"))
              .withColumn("_carried", F.last("_latest", ignorenulls=True).over(before))
              .select("user_id", "_slice", F.coalesce("_opening", "_carried").alias("_begin")))

    start = F.timestamp_micros(F.coalesce("_inner", "_begin"))
    return (parts.join(begins, ["user_id", "_slice"])
            .groupBy("user_id", start.alias("session_start"))
            .agg(F.timestamp_micros(F.max("_last")).alias("session_end"),
                 F.sum("_events").alias("events"),
                 F.count_distinct("user_session").alias("logged_sessions")))


def time_to_purchase(clean: DataFrame) -> DataFrame:
    """Seconds from the first view of the product in the same session to each purchase.

    The earliest view of a (session, product) precedes a purchase exactly when
    some view does, so one pre-aggregated row per pair is joined to the
    purchases instead of ordering every session's rows.
    """
    first_view = (clean.where(is_type("view"))
                  .groupBy("user_session", "product_id")
                  .agg(F.min("event_time").alias("first_view")))
    buys = clean.where(is_type("purchase")).select("user_session", "product_id", "event_time", "price")
    joined = buys.join(first_view, ["user_session", "product_id"], "left")
    seconds = F.when(F.col("first_view") <= F.col("event_time"),
                     _whole_seconds_between("first_view", "event_time"))
    return joined.select("user_session", "product_id", "event_time", "price",
                         seconds.alias("seconds_from_first_view"))


def sampled_session_funnel(clean: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Session funnel estimated from a uniform sample of sessions.

    A session is in the sample when a seeded 64-bit hash of its id falls in
    the lowest ``fraction`` of the hash range, so every session has the same
    chance, all rows of a chosen session are kept, and reruns pick the same
    sessions. Output: sample size, estimated session count, the shares of
    sampled sessions with a view, a cart and a purchase, and the standard
    error of the purchase share.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(F.lit(seed), F.col("user_session")), F.lit(buckets))
    sample = clean.where(h < int(fraction * buckets))
    per_session = sample.groupBy("user_session").agg(
        F.bool_or(is_type("view")).alias("v"),
        F.bool_or(is_type("cart")).alias("c"),
        F.bool_or(is_type("purchase")).alias("p"),
    )
    totals = per_session.agg(
        F.count(F.lit(1)).alias("sampled_sessions"),
        F.count_if("v").alias("with_view"),
        F.count_if("c").alias("with_cart"),
        F.count_if("p").alias("with_purchase"),
    )
    n = F.col("sampled_sessions")

    def share(c):
        return F.when(n > 0, F.col(c) / n)

    return totals.select(
        F.lit(float(fraction)).alias("sample_fraction"),
        "sampled_sessions",
        (n / F.lit(float(fraction))).alias("estimated_sessions"),
        "with_view", "with_cart", "with_purchase",
        share("with_view").alias("view_share"),
        share("with_cart").alias("cart_share"),
        share("with_purchase").alias("purchase_share"),
        F.when(n > 0, F.sqrt(share("with_purchase") * (1 - share("with_purchase")) / n))
        .alias("purchase_share_stderr"),
    )


def ordered_product_funnel(clean: DataFrame, within_seconds: int = 1800) -> DataFrame:
    """Per product, sessions that viewed it, then carted it, then bought it, in that order and soon after the view.

    For each cart the latest view before it counts, and for each purchase the latest cart: if these come too
    late, earlier ones do too. Events at the same time may follow each other either way.
    """
    so_far = (Window.partitionBy("user_session", "product_id").orderBy("event_time")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))

    def soon(since: str) -> Column:
        return F.unix_micros("event_time") - F.unix_micros(since) <= within_seconds * 1_000_000

    steps = (clean.where(F.col("event_type").isin("view", "cart", "purchase"))
             .select("user_session", "product_id", "event_type", "event_time").distinct()
             .withColumn("viewed_at", F.max(F.when(is_type("view"), F.col("event_time"))).over(so_far))
             .withColumn("carted_after", F.max(F.when(is_type("cart"), F.col("viewed_at"))).over(so_far)))
    sessions = steps.groupBy("user_session", "product_id").agg(
        F.bool_or(is_type("view")).alias("viewed"),
        F.coalesce(F.bool_or(is_type("cart") & soon("viewed_at")), F.lit(False)).alias("carted"),
        F.coalesce(F.bool_or(is_type("purchase") & soon("carted_after")), F.lit(False)).alias("bought"))
    counts = sessions.where("viewed").groupBy("product_id").agg(*(F.count_if(c).alias(c) for c in ("viewed", "carted", "bought")))
    return counts.withColumn("completion_pct", ratio_half_up("bought", "viewed", percent=True))
