"""Buyers and baskets over the whole span: scores, retention, products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstar.functions.calendar import utc_date
from clickstar.functions.money import cents_to_money, ratio_half_up, to_cents
from clickstar.operators.facts import is_type

#: Neighbouring values that are counted up within one task.
_VALUES_PER_RANGE = 10_000


def _with_worse(buyers: DataFrame, measure: str) -> DataFrame:
    """Add ``worse_<measure>``: how many rows have a lower value of a whole-number measure.

    Rows are counted per value first. Counts are added up within ranges of values, and over
    the ranges' totals, so no task sees all rows or all values.
    """
    width = F.lit(_VALUES_PER_RANGE)
    values = (buyers.groupBy(measure).agg(F.count(F.lit(1)).alias("n"))
              .withColumn("range", F.floor(F.col(measure) / width)))
    below = lambda window, n: F.coalesce(F.sum(n).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = values.groupBy("range").agg(F.sum("n").alias("n")).select("range", below(Window.orderBy("range"), "n").alias("before"))
    counted = values.withColumn("within", below(Window.partitionBy("range").orderBy(measure), "n")).join(ranges, "range")
    return buyers.join(counted.select(measure, (F.col("before") + F.col("within")).alias(f"worse_{measure}")), measure)


def buyer_totals(clean: DataFrame) -> DataFrame:
    """Per buyer: days from the last purchase to the last day of any event, sessions with a purchase, cents."""
    last_day = clean.agg(F.max(utc_date("event_time")).alias("last_day"))
    # Sessions first, so that each counts once and a hot buyer's rows are combined early.
    sessions = (clean.where(is_type("purchase")).groupBy("user_id", "user_session")
                .agg(F.max("event_time").alias("last"), F.sum(to_cents("price")).alias("cents")))
    return (sessions.groupBy("user_id").agg(F.max("last").alias("last"), F.count(F.lit(1)).alias("frequency"),
                                            F.sum("cents").alias("cents"))
            .join(F.broadcast(last_day))  # one row
            .select("user_id", F.date_diff("last_day", utc_date("last")).alias("recency_days"), "frequency", "cents"))


def rfm_scores(buyers: DataFrame) -> DataFrame:
    """Scores from 1 to 5 for :func:`buyer_totals`: the share of buyers who are strictly worse, in fifths.

    ``buyers`` is read several times; give a written table.
    """
    ranked = buyers.withColumn("recent", -F.col("recency_days"))
    for measure in ("recent", "frequency", "cents"):
        ranked = _with_worse(ranked, measure)
    total = F.broadcast(buyers.agg(F.count(F.lit(1)).alias("buyers")))  # one row
    score = lambda measure: (F.call_function("div", 5 * F.col(f"worse_{measure}"), F.col("buyers")) + 1).cast("int")
    return ranked.join(total).select(
        "user_id", "recency_days", "frequency", cents_to_money("cents").alias("monetary"),
        score("recent").alias("r_score"), score("frequency").alias("f_score"), score("cents").alias("m_score"))


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Per month in which shoppers were first seen and each month they came back: how many, and their revenue."""
    active = (clean.groupBy("user_id", F.make_date("year", "month", F.lit(1)).alias("active_month"))
              .agg(F.coalesce(F.sum(F.when(is_type("purchase"), to_cents("price"))), F.lit(0)).alias("cents"))
              .withColumn("cohort_month", F.min("active_month").over(Window.partitionBy("user_id"))))
    months = active.groupBy("cohort_month", "active_month").agg(
        F.count(F.lit(1)).alias("active_users"), F.sum("cents").alias("cents"))
    # All of a cohort's shoppers are active in its own month.
    own = F.when(F.col("active_month") == F.col("cohort_month"), F.col("active_users"))
    since = lambda month: F.year(month) * 12 + F.month(month)
    return (months.withColumn("cohort_users", F.max(own).over(Window.partitionBy("cohort_month")))
            .select("cohort_month", "active_month",
                    (since("active_month") - since("cohort_month")).cast("int").alias("months_since"),
                    "cohort_users", "active_users",
                    ratio_half_up("active_users", "cohort_users", percent=True).alias("retention_pct"),
                    cents_to_money("cents").alias("revenue")))


def purchased_products(clean: DataFrame) -> DataFrame:
    """Each product bought in each session, once."""
    return clean.where(is_type("purchase")).select("user_session", "product_id").distinct()


def products_bought_together(bought: DataFrame) -> DataFrame:
    """Pairs of products from :func:`purchased_products`, and how much more often than by chance.

    ``bought`` is read several times; give a written table. Pairs are counted as they are
    made, before the shuffle.
    """
    per_product = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("sessions"))
    total = F.broadcast(bought.agg(F.count_distinct("user_session").alias("n")))  # one row
    side = lambda name: bought.select("user_session", F.col("product_id").alias(f"product_{name}"))
    counts = lambda name: per_product.select(F.col("product_id").alias(f"product_{name}"),
                                             F.col("sessions").alias(f"sessions_{name}"))
    return (side("a").join(side("b"), "user_session").where("product_a < product_b")
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("sessions_together"))
            .join(counts("a"), "product_a").join(counts("b"), "product_b").join(total)
            .select("product_a", "product_b", "sessions_together", "sessions_a", "sessions_b",
                    (F.col("sessions_together") * F.col("n") / (F.col("sessions_a") * F.col("sessions_b"))).alias("lift")))
