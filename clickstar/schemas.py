"""Schemas and the fixed lookup values of the event model."""

from __future__ import annotations

from pyspark.sql import types as T

#: The nine columns of a monthly export, in file order.
EVENT_COLUMNS = (
    "event_time", "event_type", "product_id", "category_id", "category_code",
    "brand", "price", "user_id", "user_session",
)

#: Fixed schema of a monthly CSV export. Fields bind by position; a field
#: that cannot be read becomes NULL (``nullable`` is not enforced by a scan).
RAW_EVENT_SCHEMA = T.StructType([
    T.StructField("event_time", T.TimestampType(), True),
    T.StructField("event_type", T.StringType(), True),
    T.StructField("product_id", T.StringType(), True),
    T.StructField("category_id", T.StringType(), True),
    T.StructField("category_code", T.StringType(), True),
    T.StructField("brand", T.StringType(), True),
    T.StructField("price", T.DoubleType(), True),
    T.StructField("user_id", T.StringType(), True),
    T.StructField("user_session", T.StringType(), True),
])

#: Columns that must be present for a row to survive the monthly clean.
#: ``event_type`` is deliberately absent: rows with a missing type are kept.
REQUIRED_COLUMNS = (
    "event_time", "product_id", "category_id", "category_code", "brand",
    "price", "user_id", "user_session",
)

#: How many levels of the dotted category path are kept.
CATEGORY_DEPTH = 4
CATEGORY_LEVELS = tuple(f"category_level_{i}" for i in range(1, CATEGORY_DEPTH + 1))

#: Columns of the cleaned event lake, in order.
CLEAN_COLUMNS = (
    "event_time", "event_type", "product_id", "category_id", "brand", "price",
    "user_id", "user_session", *CATEGORY_LEVELS, "year", "month", "day",
)

#: The recognised event types and their ids in the event-type dimension.
EVENT_TYPE_IDS = (("view", 1), ("cart", 2), ("purchase", 3))

#: Day parts of the hour dimension: name, first hour, last hour (inclusive).
#: Night wraps midnight, so it is what the other three leave.
DAY_PARTS = (("Morning", 6, 11), ("Afternoon", 12, 17), ("Evening", 18, 21))
NIGHT = "Night"

#: English month abbreviations used in export file names, January first.
MONTH_ABBR = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
              "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

#: The eight tables the monthly load publishes, in publishing order.
PUBLISHED_TABLES = (
    "dim_date", "dim_time", "dim_event_type", "dim_category", "dim_product",
    "fact_events", "fact_summary", "predicted_revenue",
)


def export_file_name(year: int, month: int) -> str:
    """Name of a month's export file, e.g. ``2024-Jan.csv``."""
    if not 1 <= month <= 12:
        raise ValueError(f"month must be 1..12, got {month}")
    return f"{year:04d}-{MONTH_ABBR[month - 1]}.csv"
