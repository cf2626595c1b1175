"""Replacing days of a table that is partitioned by ``year``, ``month`` and ``day``.

New rows are written beside the table first, with a list of the days they replace. Only
then are those days overwritten. A run that stops before the list is written has changed
nothing; one that stops later is finished by the next run, from the rows it left. Days
that aren't on the list keep their files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.session import read_parquet_if_exists

DAY = ("year", "month", "day")
#: Bytes that one data file of a day should hold.
FILE_BYTES = 128 << 20


def in_days(days: Iterable[tuple[int, int, int]]) -> Column:
    """Rows of the given days; on the table itself, only their folders are read."""
    return (F.col("year") * 10_000 + F.col("month") * 100 + F.col("day")).isin([y * 10_000 + m * 100 + d for y, m, d in days])


def day_files(table: DataFrame) -> DataFrame:
    """Rows, data files and bytes of every day, without reading any column."""
    files = table.groupBy(*DAY, F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("_metadata.file_size").alias("bytes"))
    return files.groupBy(*DAY).agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"))


def _journal(path: str) -> str:
    return f"{path.rstrip('/')}.rewrite"


def finish_replacement(spark: SparkSession, path: str) -> None:
    """Finish what a stopped replacement left undone; does nothing if there is none."""
    journal = _journal(path)
    listed = read_parquet_if_exists(spark, f"{journal}/days", "year int, month int, day int, files int")
    days = listed.collect() if listed is not None else []
    if not days:
        return
    rows = spark.read.parquet(f"{journal}/rows")
    placed = rows
    if any(r.files for r in days):
        files = F.broadcast(spark.createDataFrame(days, listed.schema))  # one short row a day
        part = F.pmod(F.xxhash64(*rows.columns), F.col("files")).alias("part")
        placed = rows.join(files, [*DAY]).select(*rows.columns, part).repartition(*DAY, "part").drop("part")
    placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*DAY).parquet(path)
    filled = {tuple(r) for r in rows.select(*DAY).distinct().collect()}
    for year, month, day, _ in days:
        if (year, month, day) not in filled:  # an overwrite by partition leaves out days without rows
            rows.drop(*DAY).limit(0).write.mode("overwrite").parquet(f"{path.rstrip('/')}/year={year}/month={month}/day={day}")
    _list(spark, path, [])


def _list(spark: SparkSession, path: str, days: list[tuple[int, int, int, int]]) -> None:
    (spark.createDataFrame(days, "year int, month int, day int, files int").coalesce(1)
     .write.mode("overwrite").parquet(f"{_journal(path)}/days"))


def replace_days(rows: DataFrame, path: str, days: Iterable[tuple[int, int, int, int]]) -> None:
    """Replace ``days`` (year, month, day, bytes expected) of the table at ``path`` by ``rows``.

    The rows of a day are merged into as few files as its bytes need. With 0 bytes for every day,
    rows stay in the files they come in, without a shuffle: right for rows read from the table itself.
    No other job may write these days meanwhile.
    """
    spark = rows.sparkSession
    finish_replacement(spark, path)
    rows.write.mode("overwrite").parquet(f"{_journal(path)}/rows")
    _list(spark, path, [(*day, -(-size // FILE_BYTES)) for *day, size in days])
    finish_replacement(spark, path)
