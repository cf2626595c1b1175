"""Facts of the monthly star schema and the star join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.functions.calendar import utc_date, utc_hour
from clickstar.functions.money import money_sum, ratio_half_up
from clickstar.operators.dimensions import first_per_group
from clickstar.schemas import CATEGORY_LEVELS, EVENT_TYPE_IDS


def event_type_id(event_type: Column | str = "event_type") -> Column:
    """1, 2, 3 for exactly ``view``, ``cart``, ``purchase``; NULL for anything else."""
    c = F.col(event_type) if isinstance(event_type, str) else event_type
    expr = None
    for name, ident in EVENT_TYPE_IDS:
        expr = F.when(c == name, F.lit(ident)) if expr is None else expr.when(c == name, F.lit(ident))
    return expr.cast("int")


def is_type(name: str, event_type: str = "event_type") -> Column:
    """Predicate: ``event_type`` equals ``name`` exactly."""
    return F.col(event_type) == name


def add_event_id(df: DataFrame, name: str = "event_id") -> DataFrame:
    """Append a unique 64-bit surrogate key.

    Built from the partition number and the row's position in it: unique
    within one run, not consecutive, and dependent on the input partitioning.
    """
    return df.withColumn(name, F.monotonically_increasing_id())


def encode_event_type(df: DataFrame, event_type: str = "event_type") -> DataFrame:
    """Append ``event_type_id``: 1, 2, 3 for the recognised types, NULL otherwise."""
    return df.withColumn("event_type_id", event_type_id(event_type))


def add_measures(df: DataFrame) -> DataFrame:
    """Append ``revenue`` (the price of a purchase, else 0.0) and ``quantity`` (1 on every row)."""
    return df.withColumns({
        "revenue": F.when(F.col("event_type_id") == 3, F.col("price")).otherwise(F.lit(0.0)),
        "quantity": F.lit(1),
    })


def fact_events(clean: DataFrame) -> DataFrame:
    """One row per clean event with a unique 64-bit ``event_id``, UTC date and hour, keys,
    event type id, revenue (price of purchases, else 0.0) and quantity 1.

    Projections only: no shuffle.
    """
    return (clean
            .transform(add_event_id)
            .withColumns({"date_id": utc_date("event_time"), "hour": utc_hour("event_time")})
            .transform(encode_event_type)
            .transform(add_measures)
            .select("event_id", "date_id", "hour", "user_id", "user_session", "product_id",
                    "event_type_id", "revenue", "quantity"))


def funnel_counts() -> list[Column]:
    """``view``, ``cart``, ``purchase`` counts as aggregate expressions (0 when absent)."""
    return [F.count_if(is_type(name)).alias(name) for name, _ in EVENT_TYPE_IDS]


def add_conversion(funnel: DataFrame) -> DataFrame:
    """Append ``total_events`` and ``purchase_conversion`` = 100 * purchase / (view + cart),
    rounded half up to two places, NULL when view + cart is 0 (may exceed 100)."""
    return funnel.withColumns({
        "total_events": F.col("view") + F.col("cart") + F.col("purchase"),
        "purchase_conversion": ratio_half_up(F.col("purchase"), F.col("view") + F.col("cart"), percent=True),
    })


def fact_summary(clean: DataFrame) -> DataFrame:
    """Per-product funnel, conversion and exact revenue in one aggregation (one shuffle, no join).

    Products whose rows all carry other or NULL types still get a row of zeros.
    """
    agg = clean.groupBy("product_id").agg(
        *funnel_counts(),
        money_sum("price", where=is_type("purchase")).alias("total_revenue"),
    )
    return (add_conversion(agg)
            .select("product_id", "view", "cart", "purchase", "total_events",
                    "purchase_conversion", "total_revenue"))


def attach_revenue(funnel: DataFrame, revenue: DataFrame) -> DataFrame:
    """Left-join per-product revenue onto a funnel; products never bought get 0.0."""
    return (funnel.join(revenue, "product_id", "left")
            .withColumn("total_revenue", F.coalesce(F.col("total_revenue"), F.lit(0.0))))


def star_join(fact: DataFrame, dim_product: DataFrame, dim_category: DataFrame,
              dim_time: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Widen each fact row with product, category, hour and date attributes.

    The dimensions are not unique on the fact's keys (a product can sit in two
    categories, a category id can carry two paths), so each is first reduced
    to one row per join key: the product's least ``category_id`` and that
    category's least level tuple (NULL first). Row count and revenue are
    therefore those of the fact. The product and category dimensions are
    joined with each other first, so the large fact is joined once on
    ``product_id``; the hour and date dimensions hold at most 24 and 366 rows
    and are broadcast.
    """
    product = first_per_group(dim_product, ["product_id"], [F.col("category_id").asc()])
    category = first_per_group(dim_category, ["category_id"],
                               [F.col(c).asc_nulls_first() for c in CATEGORY_LEVELS])
    product_wide = product.join(category, "category_id", "left")
    hours = dim_time.select("hour", "hour_group")
    dates = dim_date.select("date_id", "day_name")
    wide = (fact
            .join(product_wide, "product_id", "left")
            .join(F.broadcast(hours), "hour", "left")
            .join(F.broadcast(dates), "date_id", "left"))
    return wide.select(
        "date_id", "hour", "day_name", "hour_group", "user_id", "user_session", "product_id",
        "event_type_id", "revenue", "category_id", "brand", "price", *CATEGORY_LEVELS,
    )
