"""Readers for raw events: the event table, monthly CSV exports and raw text lines."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.schemas import EVENT_COLUMNS, RAW_EVENT_SCHEMA, export_file_name
from clickstar.session import reading_in_pieces

#: Header line of an export file.
EXPORT_HEADER = ",".join(EVENT_COLUMNS)
#: Bytes of exports that one task reads when it deals whole rows out by day. Until then it holds them, and they
#: take over ten times as much memory as in their file.
EXPORT_BYTES_PER_TASK = 48 << 20


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` (one Parquet dataset) inside ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_shop_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All raw event rows with their ``source_file``."""
    return read_table(spark, tables_dir, "shop_events")


def reading_exports(spark: SparkSession) -> SparkSession:
    """A session like ``spark`` for reading exports whose rows are dealt out by day, so that no task has to spill them."""
    return reading_in_pieces(spark, EXPORT_BYTES_PER_TASK)


def read_export(spark: SparkSession, tables_dir: str, year: int, month: int) -> DataFrame:
    """The raw rows of one monthly export file, nine event columns.

    The file is selected by an equality on ``source_file``, which the Parquet
    scan receives as a pushed filter.
    """
    return (read_shop_events(spark, tables_dir)
            .where(F.col("source_file") == export_file_name(year, month))
            .select(*EVENT_COLUMNS))


def read_events_csv(spark: SparkSession, root: str, year: int, month: int) -> DataFrame:
    """Read ``<root>/<year>-<Mon>.csv`` with a header and the fixed schema.

    Fields bind by position; unreadable fields become NULL, surplus fields
    are ignored. Times such as ``2024-01-05 10:00:00 UTC`` and
    ``2024-01-05T10:00:00Z`` are read as the instants they name.
    """
    return (spark.read
            .schema(RAW_EVENT_SCHEMA)
            .option("header", "true")
            .option("mode", "PERMISSIVE")
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(os.path.join(root, export_file_name(year, month))))
