"""Exact duplicates by sorting the texts themselves.

Sampled splitters deal the normalised texts out over ranges, each range is
sorted on disk if need be, and equal texts come to lie side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstar.llm.text import lower_ascii
from clickstar.session import materialize

#: Rows with the same text, and in the same slice of it.
_RUN = ("head", "digest", "slice", "content")
#: A range is filled to about 1/8 by one text at most; copies beyond that are sliced.
SLICES_PER_RANGE = 8


def _side_by_side(rows: DataFrame) -> DataFrame:
    """Deal rows (id, text and others) out so that equal texts, or their slices, share a range.

    Splitters are sampled from the first characters, a digest and the slice of a
    text, so they stay small however long texts are, and a header that many texts
    share does not fill one range. A text with very many copies is cut into slices
    by identifier; such texts are at most ``SLICES_PER_RANGE`` for each shuffle partition.
    """
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    content = lower_ascii(F.coalesce("text", F.lit("")))
    rows = rows.withColumn("digest", F.xxhash64(content))
    share = max(1, rows.count() // (SLICES_PER_RANGE * ranges))
    many = (rows.groupBy("digest").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > share)
            .select("digest", F.ceil(F.col("copies") / share).alias("slices")))
    return (rows.join(F.broadcast(many), "digest", "left")
            .withColumn("slice", F.when(F.col("slices").isNull(), 0)
                        .otherwise(F.pmod(F.xxhash64("id"), F.col("slices"))))
            .withColumn("head", F.substring(content, 1, 32))
            .repartitionByRange("head", "digest", "slice")
            .withColumn("content", content))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "smallest") -> DataFrame:
    """One row per document, telling which of its equals stays.

    Texts are equal when identical after lower-casing A to Z; a null text counts
    as empty. ``keep`` names the identifier that stays, ``smallest`` or ``largest``.

    Returns ``id_col``, keep_id, group_size, kept, text_sha256. Rows that repeat the
    staying identifier are all marked kept; null identifiers stay only among themselves.
    Other columns are not read. An empty table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    pick, run = F.min if keep == "smallest" else F.max, Window.partitionBy(*_RUN)
    runs = (_side_by_side(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
            .select("id", F.sha2("content", 256).alias("text_sha256"),
                    F.col("slices").isNotNull().alias("sliced"),
                    pick("id").over(run).alias("run_keep"),
                    F.count(F.lit(1)).over(run).alias("run_size")))
    runs = materialize(docs.sparkSession, runs, "content-sort")

    whole = (runs.where("sliced").groupBy("text_sha256")
             .agg(pick("id").alias("all_keep"), F.count(F.lit(1)).alias("all_size")))
    keep_id = F.when(F.col("all_size").isNull(), F.col("run_keep")).otherwise(F.col("all_keep"))
    return (runs.join(F.broadcast(whole), "text_sha256", "left")
            .select(F.col("id").alias(id_col), keep_id.alias("keep_id"),
                    F.coalesce("all_size", "run_size").alias("group_size"),
                    F.col("id").eqNullSafe(keep_id).alias("kept"), "text_sha256"))


def distinct_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One whole row for each different text: that with the smallest identifier.

    Texts are equal as in :func:`exact_duplicates`. Of rows that share the smallest
    identifier too, any one stays; a null identifier stays only among its like. All
    columns of ``docs`` are returned, whatever their names.
    """
    first = F.row_number().over(Window.partitionBy(*_RUN).orderBy(F.col("id").asc_nulls_last()))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                       F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    runs = (_side_by_side(rows).withColumn("place", first).where("place = 1")
            .select("row", "id", F.when(F.col("slices").isNotNull(), F.sha2("content", 256)).alias("sliced")))
    runs = materialize(docs.sparkSession, runs, "distinct-documents")
    # Each slice of a very frequent text has sent one row; the same identifier is always in the same slice.
    lowest = runs.where("sliced is not null").groupBy("sliced").agg(F.min("id").alias("lowest"))
    return (runs.join(F.broadcast(lowest), "sliced", "left")
            .where(F.col("sliced").isNull() | F.col("id").eqNullSafe(F.col("lowest"))).select("row.*"))
