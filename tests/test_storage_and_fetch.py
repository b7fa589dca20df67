"""Append-then-resolve storage, range scans, provision export and live lookups."""

# Every device, message, payload and weather body in this file is made up for the test.

from __future__ import annotations

import json
import sys
from datetime import datetime as T

from pyspark import cloudpickle
from rainmill.operators.weather import fetch_weather, parse_responses
from rainmill.schemas import TABLES
from rainmill.sources.storage import append_rows, read_resolved, scan_time_range

# The fake provider below runs in Python workers that cannot import this file.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_append_then_resolve(spark, tmp_path):
    path = str(tmp_path / "log")
    schema = TABLES["sprinkler_states"]
    append_rows(spark.createDataFrame([(1, "SP_1", "SP", T(2024, 1, 1), 1.0, 2.0, "ON")], schema), path)
    append_rows(spark.createDataFrame([(2, "SP_1", "SP", T(2024, 1, 1), 1.0, 2.0, "OFF")], schema), path)
    rows = read_resolved(spark, path).collect()
    assert [(r.seq, r.sprinkler_state) for r in rows] == [(2, "OFF")]


def test_range_scan_bounds(spark):
    schema = TABLES["sprinkler_states"]
    df = spark.createDataFrame([
        (1, "SP_1", "SP", T(2024, 1, 1, 0, 0), 1.0, 2.0, "ON"),
        (2, "SP_1", "SP", T(2024, 1, 1, 0, 15), 1.0, 2.0, "OFF"),
        (3, "SP_1", "SP", T(2024, 1, 1, 0, 16), 1.0, 2.0, "ON")], schema)
    inclusive = scan_time_range(df, "2024-01-01 00:00:00", "2024-01-01 00:15:00")
    assert sorted(r.seq for r in inclusive.collect()) == [1, 2]
    latest = scan_time_range(df, "2024-01-01 00:00:00", "2024-01-01 00:15:00", latest=True)
    assert [r.seq for r in latest.collect()] == [2]
    assert [r.seq for r in scan_time_range(df, "2024-01-01 00:15:00").collect()] == [2]


def test_fetch_weather_once_per_location(spark):
    def fake_provider(lat, lon):
        # made-up provider responses for the test: one failure, one success
        if lat < 0:
            return json.dumps({"cod": "404", "message": "city not found"})
        return json.dumps({"cod": 200, "main": {"temp": lat + 50, "humidity": lon}})

    coords = spark.createDataFrame([(10.0, 20.0), (10.0, 20.0), (-5.0, 1.0), (None, 3.0)],
                                   "lat double, lon double")
    got = parse_responses(fetch_weather(coords, fake_provider, "2024-01-01 00:00:00")).collect()
    by_place = {(r.lat, r.lon): (r.weather_ok, r.temperature, r.humidity) for r in got}
    assert by_place == {(10.0, 20.0): (True, 60.0, 20.0), (-5.0, 1.0): (False, 0.0, 0.0)}
