"""Product versions come out the same from the exports and from the lake that late events were added to."""

from __future__ import annotations

import os

from clickstar.plans import jobs
from clickstar.plans.late_events import recover_late_events


def test_versions_from_the_lake_leave_out_late_rows(spark, sf0001, scratch):
    lake = os.path.join(scratch, "lake")
    recover_late_events(spark, sf0001, lake)
    table = spark.read.parquet(lake)
    assert not table.where("recovered").isEmpty()
    from_lake = jobs.product_history_scd2(spark, sf0001, lake=table.where("not recovered"))
    assert sorted(map(repr, from_lake.collect())) == sorted(map(repr, jobs.product_history_scd2(spark, sf0001).collect()))
