"""Raw export lines: parsing into typed event rows and validation.

Lines are split into CSV fields with built-in regular-expression functions
(no Python per row): a field is either quoted (a double quote as its first
character, doubled quotes inside) or any text up to the next comma. Fields
bind by position to the fixed nine-column schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.functions.calendar import file_month, file_year, utc_date
from clickstar.schemas import EVENT_COLUMNS, RAW_EVENT_SCHEMA
from clickstar.sources.events import EXPORT_HEADER

# One CSV field after its comma (the line is given a leading comma, so every
# field has one): a quoted field (a double quote as its first character,
# doubled quotes inside) or any run of characters up to the next comma. The
# possessive repetition keeps the match off the stack, however long the field.
_FIELD = r',("(?:[^"]|"")*+"|[^,]*)'
# The two accepted time layouts and the accepted number layout.
_TIME_UTC = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC$"
_TIME_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _unquote(field: Column) -> Column:
    """Field text as written; a quoted field loses its quotes and doubled quotes.

    An empty field is NULL.
    """
    quoted = field.rlike(r'^".*"$') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, 2, 1 << 30), r'"$', "")
    text = F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)
    return F.when(field != "", text)


def parse_time_text(text: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS UTC`` or ``YYYY-MM-DDTHH:MM:SSZ`` (after trimming) as a UTC instant.

    Anything else, including impossible dates, is NULL.
    """
    t = F.trim(text)
    normal = F.concat(F.substring(t, 1, 10), F.lit(" "), F.substring(t, 12, 8), F.lit("Z"))
    ok = t.rlike(_TIME_UTC) | t.rlike(_TIME_ISO)
    return F.when(ok, F.try_to_timestamp(normal, F.lit("yyyy-MM-dd HH:mm:ssX")))


def parse_price_text(text: Column) -> Column:
    """A decimal number with optional sign and exponent (after trimming), else NULL."""
    t = F.trim(text)
    return F.when(t.rlike(_NUMBER), t.cast("double"))


def is_skipped(line: Column) -> Column:
    """Whether a line holds no event: it is empty or repeats the header, a trailing carriage return aside."""
    return F.regexp_replace(line, "\r$", "").isin("", EXPORT_HEADER)


def parse_lines(lines: DataFrame, line_col: str = "line",
                keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Turn raw export lines into typed event rows under the fixed schema.

    A trailing carriage return is removed; empty lines and header lines are
    skipped. Fields bind by position: missing ones are NULL, surplus ones are
    ignored, empty ones are NULL. Text fields are kept exactly as written.
    The output adds ``n_fields``, the number of fields the line split into, and
    ``raw_line``, the line as it came.
    """
    line = F.regexp_replace(F.col(line_col), "\r$", "")
    staged = (lines
              .select(*keep, line.alias("_line"), F.col(line_col).alias("raw_line"))
              .where((F.col("_line") != "") & (F.col("_line") != EXPORT_HEADER))
              .withColumn("_fields", F.regexp_extract_all(F.concat(F.lit(","), F.col("_line")), F.lit(_FIELD), 1)))
    field = [_unquote(F.get(F.col("_fields"), i)) for i in range(len(EVENT_COLUMNS))]
    typed = []
    for i, spec in enumerate(RAW_EVENT_SCHEMA.fields):
        if spec.name == "event_time":
            value = parse_time_text(field[i])
        elif spec.name == "price":
            value = parse_price_text(field[i])
        else:
            value = field[i]
        typed.append(value.alias(spec.name))
    return staged.select(*keep, *typed, F.size("_fields").alias("n_fields"), "raw_line")


#: Checks applied to parsed lines, in reporting order.
LINE_CHECKS = ("field_count", "bad_time", "bad_price", "missing_field", "wrong_month")


def check_lines(parsed: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Append ``reasons``: the failed checks of each parsed line, in :data:`LINE_CHECKS` order.

    ``field_count``: not exactly nine fields; ``bad_time``: no valid time;
    ``bad_price``: no valid price (or NaN); ``missing_field``: a required text
    field is missing; ``wrong_month``: a valid time outside the year and month
    the file name gives (UTC). The event type is not checked. An empty array
    means the line is accepted.
    """
    t = F.col("event_time")
    d = utc_date(t)
    required_text = [c for c in EVENT_COLUMNS if c not in ("event_time", "event_type", "price")]
    missing = F.lit(False)
    for c in required_text:
        missing = missing | F.col(c).isNull()
    outside = t.isNotNull() & ~((F.year(d) == file_year(file_col)) & (F.month(d) == file_month(file_col)))
    failed = {
        "field_count": F.col("n_fields") != len(EVENT_COLUMNS),
        "bad_time": t.isNull(),
        "bad_price": F.col("price").isNull() | F.isnan(F.col("price")),
        "missing_field": missing,
        "wrong_month": F.coalesce(outside, F.lit(True)),
    }
    reasons = F.array_compact(F.array(*[F.when(failed[name], F.lit(name)) for name in LINE_CHECKS]))
    return parsed.withColumn("reasons", reasons)
