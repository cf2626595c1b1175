"""The monthly extract on the raw CSV exports of all regions, with an account of every line.

Exports lie in one folder as ``<region>/<year>-<Mon>.csv``, each a file or a folder of part files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.functions.calendar import file_month, file_year, in_file_month
from clickstar.functions.money import money_sum
from clickstar.operators.clean import add_date_parts, complete_rows, split_category
from clickstar.operators.facts import is_type
from clickstar.operators.lines import is_skipped, parse_lines
from clickstar.schemas import CLEAN_COLUMNS, EVENT_COLUMNS
from clickstar.session import materialize
from clickstar.sources.lake import replace_lake_month

#: Region and file name within a path, whether or not part files follow.
_FILE_NAME = r"([^/]+/\d{4}-[A-Z][a-z]{2}\.csv)(?:/[^/]*)?$"


def read_export_lines(spark: SparkSession, exports: str) -> DataFrame:
    """Every line of every export, with ``file_name`` (``<region>/<year>-<Mon>.csv``)."""
    lines = (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(exports)
             .select(F.url_decode(F.col("_metadata.file_path")).alias("path"), F.col("value").alias("line")))
    return lines.select(F.regexp_extract("path", _FILE_NAME, 1).alias("file_name"), "line").where("file_name <> ''")


def judged_lines(lines: DataFrame) -> DataFrame:
    """Equal lines of a file once, with their number ``n`` and what becomes of them: ``fate``.

    Lines that hold no event are ``skipped``; others may be ``incomplete`` or of an ``other_month``. The rest are
    ``loaded``, and keep their nine event columns. All others are only counted.
    """
    skipped = is_skipped(F.col("line"))
    parsed = parse_lines(lines.where(~skipped), keep=("file_name",))
    loaded = F.col("fate") == "loaded"
    fate = (F.when(~complete_rows(), "incomplete")
            .when(F.coalesce(in_file_month("event_time", "file_name"), F.lit(False)), "loaded").otherwise("other_month"))
    events = (parsed.withColumn("fate", fate)
              .select("file_name", "fate", *(F.when(loaded, F.col(c)).alias(c) for c in EVENT_COLUMNS))
              .groupBy("file_name", "fate", *EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("n")))
    return events.unionByName(lines.where(skipped).groupBy("file_name").agg(F.count(F.lit(1)).alias("n"))
                              .withColumn("fate", F.lit("skipped")), allowMissingColumns=True)


def extract_exports(spark: SparkSession, exports: str, lake: str) -> DataFrame:
    """Clean every export against its month into the lake; what became of the lines of each file.

    Copies are dropped within a file. A month named by any file is replaced as a unit, so all its
    regions must be in the folder, and a repeated run leaves lake and result the same.
    """
    judged = materialize(spark, judged_lines(read_export_lines(spark, exports)), "judged-lines")
    months = (judged.select(file_year("file_name").alias("year"), file_month("file_name").alias("month")).distinct()
              .where("year is not null and month is not null").orderBy("year", "month").collect())
    events = judged.where("fate = 'loaded'")
    clean = events.transform(split_category).transform(add_date_parts)
    for year, month in months:
        own = (file_year("file_name") == year) & (file_month("file_name") == month)
        replace_lake_month(clean.where(own).select(*CLEAN_COLUMNS), lake, year, month)

    def lines_of(fate: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("fate") == fate, F.col("n"))), F.lit(0)).alias(fate)

    loaded = F.col("fate") == "loaded"
    return judged.groupBy("file_name").agg(
        F.sum("n").alias("lines"), lines_of("skipped"), lines_of("incomplete"), lines_of("other_month"),
        F.coalesce(F.sum(F.when(loaded, F.col("n") - 1)), F.lit(0)).alias("copies"), F.count_if(loaded).alias("loaded"),
        money_sum("price", where=loaded & is_type("purchase")).alias("revenue"))
