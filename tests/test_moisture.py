"""Soil moisture around waterings against a plain search, across midnights and with nulls."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from rainmill.operators import moisture as MO

START = datetime(2026, 9, 1)


@pytest.mark.parametrize("hours", [0, 5, 24, 75])
def test_response_matches_a_plain_search_without_a_join(spark, hours):
    def at(hour: int) -> datetime:
        return START + timedelta(hours=hour)

    waterings = [("a", at(10), at(12)), ("a", at(24), at(48)), ("a", at(47), at(49)), ("b", at(30), at(31)),
                 ("none", at(30), at(31)), (None, at(30), at(31)), ("a", None, at(20))]
    readings = [(zone, at(hour), float(hour % 7)) for zone in ("a", "b") for hour in range(0, 120, 3)] * 2
    span = timedelta(hours=hours)
    found = MO.irrigation_response(
        spark.createDataFrame(waterings, "device_id string, start_time timestamp, end_time timestamp"),
        spark.createDataFrame(readings, "device_id string, ts timestamp, moisture double"),
        F.make_dt_interval(F.lit(0), F.lit(hours)))

    def expected(zone, start, end) -> tuple:
        sides = [[m for z, t, m in readings if z == zone and since is not None and since <= t < since + span]
                 for since in (start and start - span, end)]
        return *map(len, sides), *[sum(s) / len(s) if s else None for s in sides]

    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == {
        w: pytest.approx(expected(*w)) for w in waterings}
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
