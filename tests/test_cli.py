"""The command line validates its arguments and runs reports and jobs."""

from __future__ import annotations

import os

import pytest

from clickstar import cli


def test_month_is_validated():
    with pytest.raises(SystemExit) as stop:
        cli.parser().parse_args(["extract", "--tables", "t", "--lake", "l", "--year", "2024", "--month", "13"])
    assert stop.value.code == 2


def test_missing_arguments_stop():
    with pytest.raises(SystemExit) as stop:
        cli.parser().parse_args(["load-month", "--tables", "t"])
    assert stop.value.code == 2


def test_report_to_parquet_and_extract(spark, sf0001, scratch):
    out = os.path.join(scratch, "top")
    assert cli.main(["report", "top_brands", "--tables", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 20
    lake = os.path.join(scratch, "lake")
    assert cli.main(["extract", "--tables", sf0001, "--lake", lake, "--year", "2024", "--month", "1"]) == 0
    assert spark.read.parquet(lake).count() > 0


def test_extract_from_a_csv_export(spark, sf0001, scratch):
    """The same lake month comes from the event table and from its rows in a CSV file."""
    from clickstar.sources.events import read_export
    rows = read_export(spark, sf0001, 2024, 1).toPandas()
    rows["event_time"] = rows["event_time"].dt.strftime("%Y-%m-%d %H:%M:%S UTC")
    rows.to_csv(os.path.join(scratch, "2024-Jan.csv"), index=False)
    month = ["--year", "2024", "--month", "1"]
    lakes = [os.path.join(scratch, name) for name in ("from-table", "from-csv")]
    assert cli.main(["extract", "--tables", sf0001, "--lake", lakes[0], *month]) == 0
    assert cli.main(["extract", "--exports", scratch, "--lake", lakes[1], *month]) == 0
    table, csv = map(spark.read.parquet, lakes)
    assert table.count() == csv.count() > 0
    assert table.exceptAll(csv).count() == 0


def test_exports_are_loaded_and_a_shopper_is_erased(spark, scratch, capsys):
    # One made-up export with two shoppers.
    exports, lake = os.path.join(scratch, "exports"), os.path.join(scratch, "lake")
    os.makedirs(os.path.join(exports, "north"))
    with open(os.path.join(exports, "north", "2024-Jan.csv"), "w", encoding="utf-8") as file:
        file.writelines(f"2024-01-0{d} 10:00:00 UTC,view,1,2,a.b,c,1.5,{u},s\n" for d, u in ((3, "x"), (4, "x"), (4, "y")))
    assert cli.main(["extract-exports", "--exports", exports, "--lake", lake]) == 0
    assert "north/2024-Jan.csv" in capsys.readouterr().out
    assert cli.main(["erase", "--lake", lake, "--user", "x"]) == 0
    assert cli.main(["compact", "--lake", lake]) == 0
    assert [r.user_id for r in spark.read.parquet(lake).collect()] == ["y"]
