"""UTC calendar parts of event timestamps.

Event times are instants. Their date and hour are taken in UTC from the epoch
value itself, so results do not depend on the session time zone. Month
filters compare against UTC instants, which Parquet scans can push down.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickstar.schemas import MONTH_ABBR

_SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    secs = F.unix_seconds(_col(ts))
    days = F.call_function("div", secs - F.pmod(secs, F.lit(_SECONDS_PER_DAY)), F.lit(_SECONDS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The UTC hour of day, 0 to 23."""
    secs = F.unix_seconds(_col(ts))
    return F.call_function("div", F.pmod(secs, F.lit(_SECONDS_PER_DAY)), F.lit(3600)).cast("int")


def weekday_sunday_first(date: Column | str) -> Column:
    """Day of week, Sunday 1 to Saturday 7."""
    return F.dayofweek(_col(date))


def is_weekend(day_of_week: Column | str) -> Column:
    """1 for Sunday or Saturday (1 or 7), else 0."""
    return _col(day_of_week).isin(1, 7).cast("int")


def weekday_name(date: Column | str) -> Column:
    """Full English weekday name, e.g. ``Monday``."""
    return F.date_format(_col(date), "EEEE")


def month_start(year: int, month: int) -> datetime:
    """First instant of a UTC month."""
    return datetime(year, month, 1, tzinfo=timezone.utc)


def next_month(year: int, month: int) -> tuple[int, int]:
    """The calendar month after ``(year, month)``."""
    return (year + 1, 1) if month == 12 else (year, month + 1)


def in_utc_month(ts: Column | str, year: int, month: int) -> Column:
    """``ts`` lies in the given UTC month (half-open range, pushdown friendly)."""
    start = month_start(year, month)
    end = month_start(*next_month(year, month))
    c = _col(ts)
    return (c >= F.lit(start)) & (c < F.lit(end))


def _file_base(source_file: Column | str) -> Column:
    """The file name without folders, e.g. ``2024-Jan.csv``."""
    return F.substring_index(_col(source_file), "/", -1)


def _well_formed(base: Column) -> Column:
    # ``<4 digits>-<Mon>.csv``: checked with plain string functions, which are
    # much cheaper per row than a regular expression.
    return ((F.length(base) == 12) & (F.substring(base, 5, 1) == "-") & base.endswith(".csv")
            & F.substring(base, 1, 4).rlike("^[0-9]{4}$"))


def file_year(source_file: Column | str) -> Column:
    """Year named by an export file name such as ``2024-Jan.csv``; NULL if none."""
    base = _file_base(source_file)
    return F.when(_well_formed(base), F.substring(base, 1, 4).cast("int"))


def file_month(source_file: Column | str) -> Column:
    """Month number named by an export file name; NULL if none."""
    base = _file_base(source_file)
    pos = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBR]), F.substring(base, 6, 3)).cast("int")
    return F.when(_well_formed(base) & (pos > 0), pos)


def in_file_month(ts: Column | str, source_file: Column | str) -> Column:
    """``ts`` lies in the UTC year and month the export file names."""
    d = utc_date(ts)
    return (F.year(d) == file_year(source_file)) & (F.month(d) == file_month(source_file))
