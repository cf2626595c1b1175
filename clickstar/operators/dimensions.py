"""Dimensions of the monthly star schema.

Every dimension is derived from the cleaned events of one month and holds
observed values only (no gap filling). Distinct keys are taken first and the
attributes derived afterwards, so the shuffle carries only the keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickstar.functions.calendar import utc_date, utc_hour, weekday_name, weekday_sunday_first
from clickstar.functions.money import mean_cents_half_up, to_cents
from clickstar.schemas import CATEGORY_LEVELS, DAY_PARTS, EVENT_TYPE_IDS, NIGHT


def dim_date(clean: DataFrame, ts: str = "event_time") -> DataFrame:
    """One row per UTC date with events: month, day, quarter, weekday (Sunday 1) and its name."""
    dates = clean.select(utc_date(ts).alias("date_id")).distinct()
    d = F.col("date_id")
    return dates.select(
        d,
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.quarter(d).alias("quarter"),
        weekday_sunday_first(d).alias("day_of_week"),
        weekday_name(d).alias("day_name"),
    )


def day_part_columns(hour: Column) -> list[Column]:
    """The four day-part flags and the group name for an hour column.

    Morning 6-11, Afternoon 12-17, Evening 18-21 (bounds inclusive); Night is
    every other hour, so exactly one flag is true.
    """
    flags = []
    group = None
    for name, lo, hi in DAY_PARTS:
        inside = hour.between(lo, hi)
        flags.append(inside.alias(f"is_{name.lower()}"))
        group = F.when(inside, F.lit(name)) if group is None else group.when(inside, F.lit(name))
    night = ~hour.between(DAY_PARTS[0][1], DAY_PARTS[-1][2])
    flags.append(night.alias(f"is_{NIGHT.lower()}"))
    return [*flags, group.otherwise(F.lit(NIGHT)).alias("hour_group")]


def dim_time(clean: DataFrame, ts: str = "event_time") -> DataFrame:
    """One row per UTC hour of day with events: ``HH:00`` label, day-part flags and group."""
    hours = clean.select(utc_hour(ts).alias("hour")).distinct()
    h = F.col("hour")
    return hours.select(h, F.format_string("%02d:00", h).alias("hour_label"), *day_part_columns(h))


def dim_event_type(spark: SparkSession) -> DataFrame:
    """The fixed event-type lookup: view 1, cart 2, purchase 3."""
    schema = T.StructType([
        T.StructField("event_type_name", T.StringType(), False),
        T.StructField("event_type_id", T.LongType(), False),
    ])
    return spark.createDataFrame(list(EVENT_TYPE_IDS), schema)


def dim_category(clean: DataFrame) -> DataFrame:
    """Distinct category ids with their four path levels; an id seen with two paths has two rows."""
    return clean.select("category_id", *CATEGORY_LEVELS).distinct()


def product_avg_price(clean: DataFrame) -> DataFrame:
    """Mean of the distinct prices per (product, category, brand), rounded half up to the cent.

    Distinct prices are taken first with map-side combining, so a product with
    millions of events contributes only its few distinct prices to the shuffle.
    """
    keys = ["product_id", "category_id", "brand"]
    distinct_prices = clean.select(*keys, to_cents("price").alias("cents")).distinct()
    return (distinct_prices.groupBy(*keys)
            .agg(F.sum("cents").alias("sum_cents"), F.count("cents").alias("n_prices"))
            .select(*keys, mean_cents_half_up("sum_cents", "n_prices").alias("price")))


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each ``keys`` group by ``order`` (planned as a window group limit)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dim_product(clean: DataFrame) -> DataFrame:
    """One row per (product, category): the least brand (binary order, upper case first) and
    the mean of that brand's distinct prices."""
    priced = product_avg_price(clean)
    return first_per_group(priced, ["product_id", "category_id"], [F.col("brand").asc()])


def product_price_list(clean: DataFrame) -> DataFrame:
    """Every distinct (product, brand, category, price) seen; ``price_current`` is that price."""
    return (clean.select("product_id", "brand", "category_id", F.col("price").alias("price_current"))
            .distinct())


def lookup_product(dim: DataFrame, product_id: str) -> DataFrame:
    """Dimension rows of one product, one per category it was seen in."""
    return dim.where(F.col("product_id") == product_id)
