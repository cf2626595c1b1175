"""Exact money, half-up ratios and UTC calendar parts on hand-made values."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from clickstar.functions.calendar import file_month, file_year, in_file_month, utc_date, utc_hour
from clickstar.functions.money import div_half_up, mean_cents_half_up, money_sum, ratio_half_up


def test_half_up_ratios(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (1, 8), (-1, 8), (5, 0), (0, 7), (201, 200)], "n long, d long")
    got = [tuple(r) for r in df.select(
        ratio_half_up("n", "d", percent=True), div_half_up("n", "d", 1000), ratio_half_up("n", "d")).collect()]
    assert got == [(33.33, 333, 0.33), (66.67, 667, 0.67), (12.5, 125, 0.13), (-12.5, -125, -0.13),
                   (None, None, None), (0.0, 0, 0.0), (100.5, 1005, 1.01)]


def test_mean_of_cents_ties_round_away_from_zero(spark):
    df = spark.createDataFrame([(2015, 2), (-2015, 2), (1000, 3)], "s long, n long")
    assert [r[0] for r in df.select(mean_cents_half_up("s", "n")).collect()] == [10.08, -10.08, 3.33]


def test_money_sum_is_exact_to_the_cent(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (0.3,), (-0.05,), (None,)], "price double")
    assert df.agg(money_sum("price")).first()[0] == 0.55
    assert df.where(F.lit(False)).agg(money_sum("price")).first()[0] == 0.0
    assert df.where(F.lit(False)).agg(money_sum("price", zero_if_empty=False)).first()[0] is None


def test_utc_parts_ignore_the_session_zone(spark):
    other = spark.newSession()
    other.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    t = datetime(2024, 1, 31, 23, 30, tzinfo=timezone.utc)
    row = other.createDataFrame([(t, "north/2024-Jan.csv"), (t, "2024-Feb.csv"), (t, "bad.csv")],
                                "ts timestamp, f string").select(
        utc_date("ts").alias("d"), utc_hour("ts").alias("h"), file_year("f").alias("y"),
        file_month("f").alias("m"), in_file_month("ts", "f").alias("inside")).collect()
    assert [(r.d.isoformat(), r.h, r.y, r.m, r.inside) for r in row] == [
        ("2024-01-31", 23, 2024, 1, True), ("2024-01-31", 23, 2024, 2, False), ("2024-01-31", 23, None, None, None)]
