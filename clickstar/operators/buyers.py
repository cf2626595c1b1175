"""How likely each known shopper is to buy in the coming month.

Shoppers are summed up by month first; all else works on that small table. The model is a logistic
regression over what a shopper did before a month, learned from the month before the one to predict, whose buyers
are known by then.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstar.operators.facts import is_type

FEATURES = ("all_events", "all_carts", "all_purchases", "last_events", "last_purchases", "months_away")
#: Steps of probability within which shoppers count as equal in :func:`prediction_quality`.
STEPS = 100_000


def month_number(year, month):
    """Months counted without a break from year to year."""
    return year * 12 + month


def shopper_months(clean: DataFrame) -> DataFrame:
    """Events, carts and purchases of every shopper and month."""
    return clean.groupBy("user_id", month_number(F.col("year"), F.col("month")).alias("nth")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(is_type("cart")).alias("carts"), F.count_if(is_type("purchase")).alias("purchases"))


def shoppers_before(months: DataFrame, nth: int, first: int) -> DataFrame:
    """Features of every shopper seen before month ``nth``, and whether they bought in it.

    Counts are taken per month since ``first``, so that longer histories compare with shorter ones.
    """
    earlier, last = F.col("nth") < nth, F.col("nth") == nth - 1
    rate = lambda column: F.log1p(F.coalesce(F.sum(F.when(earlier, F.col(column))), F.lit(0)) / max(nth - first, 1))
    recent = lambda column: F.log1p(F.coalesce(F.sum(F.when(last, F.col(column))), F.lit(0)).cast("double"))
    return (months.where(F.col("nth") <= nth).groupBy("user_id").agg(
                rate("events").alias("all_events"), rate("carts").alias("all_carts"), rate("purchases").alias("all_purchases"),
                recent("events").alias("last_events"), recent("purchases").alias("last_purchases"),
                (nth - F.max(F.when(earlier, F.col("nth")))).cast("double").alias("months_away"),
                F.coalesce(F.bool_or((F.col("nth") == nth) & (F.col("purchases") > 0)), F.lit(False)).alias("bought"))
            .where(F.col("months_away").isNotNull()))


def predict_buyers(months: DataFrame, year: int, month: int) -> DataFrame:
    """``user_id``, ``buy_probability`` for the given month, and ``bought``: what came of it, if it is in the table.

    ``months`` comes from :func:`shopper_months`. Nothing is learned from the month itself. Without two earlier
    months there is nothing to learn from, and every probability is 0.
    """
    nth = month_number(year, month)
    first = months.agg(F.min("nth")).first()[0]
    known = shoppers_before(months, nth, first or nth)
    lessons = shoppers_before(months, nth - 1, first or nth)
    if lessons.isEmpty():
        return known.select("user_id", F.lit(0.0).alias("buy_probability"), "bought")
    vector = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = LogisticRegression(labelCol="label", maxIter=50).fit(vector.transform(lessons.withColumn("label", F.col("bought").cast("double"))))
    return model.transform(vector.transform(known)).select(
        "user_id", vector_to_array("probability")[1].alias("buy_probability"), "bought")


def prediction_quality(predicted: DataFrame) -> DataFrame:
    """One row: shoppers, the share that bought, the mean probability, and ``ranking``.

    ``ranking`` is the chance that a random buyer has a higher probability than a random other shopper; equal
    ones count half. It is null if all or none bought. At most ``STEPS`` + 1 rows are put in order.
    """
    steps = predicted.groupBy(F.round(F.col("buy_probability") * STEPS).alias("step")).agg(
        F.count_if("bought").alias("buyers"), F.count_if(~F.col("bought")).alias("others"), F.sum("buy_probability").alias("expected"))
    below = F.coalesce(F.sum("others").over(Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    buyers, others = F.sum("buyers"), F.sum("others")
    return steps.withColumn("wins", F.col("buyers") * (below + F.col("others") / 2)).agg(
        (buyers + others).alias("shoppers"), F.try_divide(buyers, buyers + others).alias("share_bought"),
        F.try_divide(F.sum("expected"), buyers + others).alias("mean_probability"),
        F.try_divide(F.sum("wins"), buyers.cast("double") * others).alias("ranking"))
