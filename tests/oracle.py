"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("shop_events", "event_lines", "load_runs")


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def diff(spark_df, sql: str, tables_dir: str, drop: tuple[str, ...] = ()) -> str | None:
    """None when equal as multisets of rows (floats to 6 places), else a short report."""
    cols, want = duckdb_rows(sql, tables_dir)
    got_cols = [c for c in spark_df.columns if c not in drop]
    if [c.lower() for c in got_cols] != [c.lower() for c in cols]:
        return f"columns differ: spark {got_cols} vs sql {cols}"
    got = normalised(spark_rows(spark_df.select(*got_cols)))
    want = normalised(want)
    if got == want:
        return None
    gs, ws = set(got), set(want)
    return (f"rows spark={len(got)} sql={len(want)}; only spark: {sorted(gs - ws, key=_key)[:3]}; "
            f"only sql: {sorted(ws - gs, key=_key)[:3]}")
