"""Approximate reports with bounded memory per task.

Each uses a sketch that Spark merges map-side: HyperLogLog++ for distinct
counts, Greenwald-Khanna summaries for quantiles, and a frequent-items
summary (at most ``1/support`` counters) to find heavy hitters.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstar.functions.calendar import utc_date
from clickstar.functions.category import top_level
from clickstar.operators.facts import is_type


def approx_daily_unique_users(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct shoppers per UTC date (HyperLogLog++, relative std. dev. ``rsd``)
    with the exact row count."""
    return clean.groupBy(utc_date("event_time").alias("date_id")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_price_quantiles(clean: DataFrame, accuracy: int = 10_000,
                           code: str = "category_code") -> DataFrame:
    """Approximate median, 90th and 99th percentile price per top-level category.

    Each quantile is a price of the group whose rank is within
    ``n_rows / accuracy`` of the exact rank.
    """
    cols = clean.columns
    level = F.col("category_level_1") if "category_level_1" in cols else top_level(code)
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    agg = clean.groupBy(level.alias("category_level_1")).agg(
        F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
    return agg.select("category_level_1", "n_rows",
                      F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_heavy_products(clean: DataFrame, report_share: float = 0.01,
                          support: float = 0.005) -> DataFrame:
    """Products with at least ``report_share`` of all views, with their view counts.

    A frequent-items summary with ``1/support`` counters finds every product
    above ``support`` (plus possibly some below); this candidate list has a
    proven size bound, so it is broadcast and the candidates' views are then
    counted in one more pass. Only candidates reaching ``report_share`` of
    the views are reported.
    """
    if not 0 < support <= report_share:
        raise ValueError("support must be positive and no larger than report_share")
    views = clean.where(is_type("view")).select("product_id")
    candidates = (views.stat.freqItems(["product_id"], support)
                  .select(F.explode("product_id_freqItems").alias("product_id")))
    total = views.agg(F.count(F.lit(1)).alias("_views")).withColumn("_k", F.lit(1))
    counted = (views.join(F.broadcast(candidates), "product_id")
               .groupBy("product_id").agg(F.count(F.lit(1)).alias("_n")))
    with_total = counted.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    return (with_total.where(F.col("_n") >= F.col("_views") * report_share)
            .select("product_id", F.col("_n").cast("double").alias("est_views")))


# --- stored summaries of each day's shoppers ------------------------------------

#: Size of a day's summary as a power of two: 16 KB, with a standard error below 1%.
SKETCH_BITS = 14


def store_daily_users(clean: DataFrame, path: str) -> None:
    """Store one summary of the shoppers of each day in ``clean``, replacing these days only."""
    (clean.groupBy(utc_date("event_time").alias("date_id")).agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"))
     .repartition("date_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date_id").parquet(path))


def users_between(stored: DataFrame, first: date, last: date) -> float:
    """Approximate number of distinct shoppers from ``first`` to ``last``, from the stored summaries alone."""
    days = stored.where(F.col("date_id").between(F.lit(first), F.lit(last)))
    return float(days.agg(F.hll_sketch_estimate(F.hll_union_agg("users"))).first()[0] or 0)


def rolling_users(stored: DataFrame, spans: Iterable[int] = (1, 7, 30)) -> DataFrame:
    """For each stored day, the approximate number of shoppers of the days that end with it (``users_<span>d``).

    The window runs over one row per day.
    """
    by_day = Window.orderBy(F.unix_date("date_id"))
    return stored.select("date_id", *(
        F.hll_sketch_estimate(F.hll_union_agg("users").over(by_day.rangeBetween(1 - days, 0))).cast("double").alias(f"users_{days}d")
        for days in spans))
