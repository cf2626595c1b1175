"""The cleaned event lake: Parquet partitioned by ``year``, ``month`` and ``day``.

A month is replaced as a unit: its ``year=Y/month=M`` folder is overwritten
(static overwrite, partitioned by ``day`` below it), which leaves every other
month untouched and also removes days the new data no longer has. Dynamic
partition overwrite would keep such stale days.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.schemas import CLEAN_COLUMNS
from clickstar.session import read_parquet_if_exists


def cluster_for_write(clean: DataFrame) -> DataFrame:
    """Group rows by day for the write, letting adaptive execution split big days
    and merge small ones (a rebalance, not a fixed repartition)."""
    return clean.hint("rebalance", "day")


def write_event_lake(clean: DataFrame, root: str, mode: str = "append") -> None:
    """Write cleaned rows under ``root`` partitioned by year, month and day."""
    cluster_for_write(clean).write.mode(mode).partitionBy("year", "month", "day").parquet(root)


def write_days(rows: DataFrame, root: str, by: tuple[str, ...] = ("year", "month", "day")) -> None:
    """Append rows whose days already lie together, as :func:`clickstar.operators.clean.distinct_by_day` leaves them.

    No shuffle is needed. The rows of a session are stored side by side, which makes the files smaller.
    """
    rows.sortWithinPartitions(*by, "user_session").write.mode("append").partitionBy(*by).parquet(root)


def month_path(root: str, year: int, month: int) -> str:
    return os.path.join(root, f"year={year}", f"month={month}")


def replace_lake_month(clean_month: DataFrame, root: str, year: int, month: int) -> int:
    """Replace month ``(year, month)`` of the lake with ``clean_month``; return rows written.

    ``clean_month`` must hold only rows of that month (as
    :func:`clickstar.operators.clean.clean_events` with a year gives). The rows
    are counted from the written files' footers.
    """
    rows = clean_month.where((F.col("year") == year) & (F.col("month") == month)).drop("year", "month")
    (cluster_for_write(rows).write.mode("overwrite").partitionBy("day")
     .parquet(month_path(root, year, month)))
    written = read_parquet_if_exists(clean_month.sparkSession, month_path(root, year, month))
    return 0 if written is None else written.count()


def read_event_month(spark: SparkSession, root: str, year: int, month: int) -> DataFrame:
    """One month of the lake, pruned to its partition folders, in clean column order."""
    return (spark.read.parquet(root)
            .where((F.col("year") == year) & (F.col("month") == month))
            .select(*CLEAN_COLUMNS))


def read_event_lake(spark: SparkSession, root: str) -> DataFrame:
    """Every month of the lake in clean column order."""
    return spark.read.parquet(root).select(*CLEAN_COLUMNS)
