"""Command line: run the monthly jobs and reports, e.g. under ``spark-submit``.

    python -m clickstar extract --tables T --lake L --year 2024 --month 1
    python -m clickstar transform-load --lake L --warehouse W --year 2024 --month 1
    python -m clickstar load-month --tables T --lake L --warehouse W --log G --year 2024 --month 1
    python -m clickstar backfill --tables T --run-dir R
    python -m clickstar extract-exports --exports E --lake L
    python -m clickstar erase --lake L --user 512000041 [--user ...]
    python -m clickstar compact --lake L
    python -m clickstar report fact_summary --tables T [--out DIR] [--year 2024 --month 1]

``extract`` and ``load-month`` take ``--exports E``, a folder of monthly CSV
exports, in place of ``--tables``. ``--jdbc-url`` (with ``--jdbc-property key=value``, repeatable) publishes to a
database instead of the Parquet warehouse folder. A missing or invalid
argument ends the program with status 2.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from clickstar.plans import exports, jobs, lake_care, monthly, reports
from clickstar.session import build_session
from clickstar.sources.events import read_events_csv, read_export
from clickstar.sources.warehouse import JdbcWarehouse, ParquetWarehouse


def _month(value: str) -> int:
    month = int(value)
    if not 1 <= month <= 12:
        raise argparse.ArgumentTypeError("month must be 1..12")
    return month


def _sink(args):
    if args.jdbc_url:
        props = dict(p.split("=", 1) for p in args.jdbc_property)
        return JdbcWarehouse(args.jdbc_url, props)
    if not args.warehouse:
        raise SystemExit("give --warehouse or --jdbc-url")
    return ParquetWarehouse(args.warehouse)


def _raw_month(spark, args):
    """The month's raw rows, from the event table or from the CSV export that names the month."""
    read, folder = (read_events_csv, args.exports) if args.exports else (read_export, args.tables)
    return read(spark, folder, args.year, args.month)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="clickstar", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)

    def period(q, required=True):
        q.add_argument("--year", type=int, required=required)
        q.add_argument("--month", type=_month, required=required)

    def source(q):
        either = q.add_mutually_exclusive_group(required=True)
        either.add_argument("--tables")
        either.add_argument("--exports", help="folder of CSV exports such as 2024-Jan.csv")

    def sink(q):
        q.add_argument("--warehouse")
        q.add_argument("--jdbc-url")
        q.add_argument("--jdbc-property", action="append", default=[])

    q = sub.add_parser("extract", help="clean one month's export into the lake")
    source(q)
    q.add_argument("--lake", required=True)
    period(q)
    q = sub.add_parser("transform-load", help="build and publish the eight tables of a lake month")
    q.add_argument("--lake", required=True)
    sink(q)
    period(q)
    q = sub.add_parser("load-month", help="extract, transform and publish, then record the month")
    source(q)
    q.add_argument("--lake", required=True)
    q.add_argument("--log", required=True)
    sink(q)
    period(q)
    q = sub.add_parser("backfill", help="load every pending month in calendar order")
    q.add_argument("--tables", required=True)
    q.add_argument("--run-dir", required=True)
    q = sub.add_parser("extract-exports", help="clean the exports of all regions into the lake; an account of every line")
    q.add_argument("--exports", required=True, help="folder of exports such as north/2024-Jan.csv")
    q.add_argument("--lake", required=True)
    q = sub.add_parser("erase", help="erase every row of the named shoppers from the lake")
    q.add_argument("--lake", required=True)
    q.add_argument("--user", action="append", required=True)
    q = sub.add_parser("compact", help="merge the small files of each day of the lake")
    q.add_argument("--lake", required=True)
    q = sub.add_parser("report", help="run one report and show it or write it as Parquet")
    q.add_argument("name")
    q.add_argument("--tables", required=True)
    q.add_argument("--out")
    period(q, required=False)
    return p


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = build_session("clickstar-" + args.command)
    if args.command == "extract":
        rows = monthly.extract_month(_raw_month(spark, args), args.lake, args.year, args.month)
        print(f"wrote {rows} rows for {args.year}-{args.month:02d}")
    elif args.command == "transform-load":
        monthly.transform_load(spark, args.lake, _sink(args), args.year, args.month).show()
    elif args.command == "load-month":
        monthly.load_month(spark, _raw_month(spark, args), args.lake,
                           _sink(args), args.log, args.year, args.month).show()
    elif args.command == "backfill":
        jobs.backfill(spark, args.tables, args.run_dir).show()
    elif args.command == "extract-exports":
        exports.extract_exports(spark, args.exports, args.lake).orderBy("file_name").show(1000, truncate=False)
    elif args.command == "erase":
        users = spark.createDataFrame([(u,) for u in args.user], "user_id string")
        lake_care.erase_users(spark, args.lake, users).orderBy("year", "month", "day").show(1000)
    elif args.command == "compact":
        lake_care.compact_lake(spark, args.lake).where("files_after < files_before").orderBy("year", "month", "day").show(1000)
    else:
        run = getattr(reports, args.name, None) or getattr(jobs, args.name, None)
        if run is None or not callable(run):
            raise SystemExit(f"unknown report {args.name}")
        kwargs = {}
        if args.year is not None and "year" in inspect.signature(run).parameters:
            kwargs = {"year": args.year, "month": args.month}
        df = run(spark, args.tables, **kwargs)
        if args.out:
            # Never replace what is at a path the caller named: fail if it exists.
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
