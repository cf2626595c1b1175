"""Mixing sources by weights that change over the training run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstar.session import materialize

#: Documents of a source are added up in this many parts, so that no task orders a whole source.
PARTS = 4096


def _curves(schedule: DataFrame) -> DataFrame:
    """Per source the straight pieces of its weight curve, and the area below it."""
    by_time = Window.partitionBy("source").orderBy("at", "weight")
    span = F.lead("at").over(by_time) - F.col("at")
    ahead = F.lead("weight").over(by_time)
    pieces = (schedule.select("source", F.col("at").cast("double"), F.col("weight").cast("double"))
              .select("*", ((F.col("weight") + ahead) / 2 * span).alias("area"),
                      F.when(span > 0, (ahead - F.col("weight")) / span).alias("slope"))
              .withColumn("done", F.coalesce(F.sum("area").over(by_time.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
              .where("slope is not null"))
    return pieces.groupBy("source").agg(
        F.array_sort(F.collect_list(F.struct("done", "at", "weight", "slope"))).alias("pieces"),
        F.sum(F.col("area").cast("decimal(38,9)")).alias("weight"))


def _moment(pieces: Column, area: Column) -> Column:
    """When the area below a weight curve reaches ``area``."""
    piece = F.element_at(F.filter(pieces, lambda p: p["done"] <= area), -1)
    rest = area - piece["done"]
    root = F.sqrt(F.greatest(piece["weight"] * piece["weight"] + 2 * piece["slope"] * rest, F.lit(0.0)))
    return piece["at"] + F.coalesce(F.try_divide(2 * rest, piece["weight"] + root), F.lit(0.0))


def _words_per_weight(sources: DataFrame, total: float) -> float:
    """Words that a weight of 1 earns, once what sources can't take is shared among the others."""
    rate, full = 0.0, F.lit(False)
    while True:
        taken, weight = sources.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        new = max(rate, (total - float(taken or 0)) / float(weight)) if weight else rate
        if new == rate:
            return rate if weight else float("inf")
        rate, full = new, F.col("weight") * F.lit(new) > F.col("most")


def mix_sources(docs: DataFrame, schedule: DataFrame, share: float = 1.0, repeats: int = 1, id_col: str = "doc_id",
                source_col: str = "source", size_col: str = "size") -> DataFrame:
    """When, and how often, each document is read in a training run that mixes sources by weight.

    ``schedule`` has source, at, weight: points of a curve, joined by straight lines, that gives
    a source's weight at every moment of the run. The area below it is the source's weight over
    the whole run. All sources together share ``share`` times the sum of sizes by these weights. No
    source gives more than ``repeats`` times its size; what it can't take goes to the others by weight.

    The documents of a source follow each other in an order drawn from their identifiers, again and
    again, until the target is reached; the last one may be read in part. A document's place in
    this sequence is a share of the source's demand, and the moment at which the curve
    has asked for that share is the position at which it is read.

    Returns ``id_col``, ``source_col``, ``size_col``, source_size, target (words of its source), taken
    (words of the document, repeats counted) and readings (position and words of each time it is
    read), one row per row of ``docs``, sorted by the first position; documents that aren't read come last.
    Null or negative sizes count as 0; a null source is a source like any other; sources without a curve get
    nothing. Equal rows can't be told apart and are read one after the other. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    order = F.xxhash64("id", "size")
    slim = materialize(spark, docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.greatest(F.coalesce(F.col(size_col).cast("long"), F.lit(0)), F.lit(0)).alias("size"))
        .select("*", order.alias("order"), F.pmod(order, F.lit(PARTS)).alias("part")), "mix-sizes")
    parts = slim.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    curves = _curves(schedule).withColumnRenamed("source", "named")
    sources = materialize(spark, parts.groupBy("source").agg(F.sum("part_size").alias("source_size"))
                          .join(curves, F.col("source").eqNullSafe(F.col("named")), "left").drop("named")
                          .withColumns({"weight": F.coalesce("weight", F.lit(0)), "most": F.col("source_size") * repeats}),
                          "mix-sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    rate = _words_per_weight(sources.where("weight > 0 and most > 0"), share * total)
    wanted = F.when(F.col("weight") > 0, F.least(F.col("weight").cast("double") * rate, F.col("most").cast("double")))
    targets = sources.select(F.col("source").alias("s"), "source_size", "pieces", F.col("weight").cast("double").alias("weight"),
                             F.coalesce(wanted, F.lit(0.0)).alias("target"))
    before = F.sum("part_size").over(Window.partitionBy("source").orderBy("part")) - F.col("part_size")
    starts = (parts.withColumn("part_start", before)
              .join(targets, F.col("source").eqNullSafe(F.col("s")))
              .select("s", F.col("part").alias("p"), "part_start", "source_size", "pieces", "weight", "target"))
    within = (F.sum("size").over(Window.partitionBy("source", "part").orderBy("order", "id", "size")
                                 .rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    placed = (slim.withColumn("within", within)
              .join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p"))))

    def reading(again: Column) -> Column:
        start = again * F.col("source_size") + F.col("part_start") + F.col("within")
        words = F.greatest(F.least("size", F.round("target").cast("long") - start), F.lit(0))
        return F.struct(F.when(words > 0, _moment(F.col("pieces"), F.try_divide(F.col("weight") * start, F.col("target")))).alias("position"),
                        words.alias("words"))

    readings = F.filter(F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), reading), lambda r: r["words"] > 0)
    return (placed.select(F.col("id").alias(id_col), F.col("source").alias(source_col), F.col("size").alias(size_col),
                          "source_size", "target", readings.alias("readings"))
            .select(id_col, source_col, size_col, "source_size", "target",
                    F.aggregate("readings", F.lit(0).cast("long"), lambda n, r: n + r["words"]).alias("taken"), "readings")
            .orderBy(F.get("readings", F.lit(0))["position"].asc_nulls_last(), id_col))
