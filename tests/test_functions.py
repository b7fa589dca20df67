"""Column helpers: strict device times, JSON typing, id suffixes and labels.

All payloads here are made up for the test.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from rainmill.functions.json import is_json_object, json_number, json_text, parse_json
from rainmill.functions.text import is_reading_topic, numeric_suffix, short_decimal
from rainmill.functions.time import format_device_time, parse_device_time


def one_column(spark, values, kind, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_device_time_is_strict(spark):
    got = one_column(spark, ["2026-09-01 00:05:29", "2026-09-01T00:05:29Z", "2026-02-30 00:00:00",
                             "2026-09-01 24:00:00", "2026-9-01 00:05:29", " 2026-09-01 00:05:29", None],
                     "string", parse_device_time)
    assert got == [datetime(2026, 9, 1, 0, 5, 29), None, None, None, None, None, None]


def test_device_time_round_trip(spark):
    got = one_column(spark, ["2026-10-31 23:59:59"], "string",
                     lambda c: format_device_time(parse_device_time(c)))
    assert got == ["2026-10-31 23:59:59"]


def test_json_numbers_and_text(spark):
    payloads = ['{"a": 68, "b": "x"}', '{"a": "68", "b": 5}', '{"a": 6.5e1, "b": null}',
                '{"a": "NaN"}', "[1]", "not json", '  {"a": -0.5}']
    df = spark.createDataFrame([(p,) for p in payloads], "p string").withColumn("v", parse_json("p"))
    rows = df.select(json_number(F.col("v"), "a").alias("a"), json_text(F.col("v"), "b").alias("b"),
                     is_json_object(F.col("p"), F.col("v")).alias("obj")).collect()
    assert [(r.a, r.b, r.obj) for r in rows] == [
        (68.0, "x", True), (None, None, True), (65.0, None, True), (None, None, True),
        (None, None, False), (None, None, False), (-0.5, None, True)]


def test_suffixes_and_topics(spark):
    assert one_column(spark, ["SS_12", "SP_007", "SS_x", "Gateway", "SS_1_2"], "string",
                      lambda c: numeric_suffix(c).cast("long")) == [12, 7, None, None, 2]
    topics = ["iot_data/agri/soil_sensor", "iot_data/agri/soil_sensor/zone_1",
              "iot_data/agri/soil_sensors/zone_1", "IOT_DATA/agri/soil_sensor/zone_1"]
    assert one_column(spark, topics, "string", is_reading_topic) == [True, True, False, False]


def test_short_decimal_labels(spark):
    values = [51.4829871234, -5.0, 1.00005, 0.0001, -12.34567890123, 12345678.0, None]
    assert one_column(spark, values, "double", short_decimal) == [
        "51.483", "-5.0", "1.0", "0.0001", "-12.3457", "12345678.0", None]
