"""clickstar: monthly clickstream analytics for an online shop, on Spark.

Raw view/cart/purchase events are cleaned into a date-partitioned Parquet
lake, modelled as a star schema (five dimensions, an event fact and a
per-product funnel summary), forecast with Spark MLlib and published as
tables, one month at a time and safe to repeat.

Layout:

- ``functions``  column expressions: exact money, UTC calendar parts,
  category paths, half-up ratios.
- ``sources``    readers and writers: monthly CSV exports, raw text lines,
  the event lake, table sinks (Parquet or JDBC).
- ``operators``  ``DataFrame -> DataFrame`` building blocks: cleaning,
  dimensions, facts, metrics, audits, sessions, forecasting, histories.
- ``plans``      runnable jobs over a folder of tables: the monthly reports,
  the extract and load jobs, backfills and the load schedule.
- ``streaming``  Structured Streaming versions of the extract job and of
  the running funnel, hourly revenue and sessionisation.
"""

__version__ = "0.1.0"
