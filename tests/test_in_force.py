"""The carry-forward lookup against a plain search, with ties, gaps and null keys."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from rainmill.functions.json import is_json_object
from rainmill.functions.text import numeric_suffix
from rainmill.operators.sequence import attach_in_force
from rainmill.operators.weather import split_by_weather


def test_lookup_matches_a_plain_search(spark):
    rng = random.Random(8)
    start = datetime(2026, 9, 1)
    periods = sorted({(rng.choice("abc"), start + timedelta(minutes=20 * rng.randint(0, 40)))
                      for _ in range(40)})
    events = [(i, rng.choice(["a", "b", "c", "d", None]),
               start + timedelta(minutes=10 * rng.randint(-5, 90))) for i in range(200)]
    events.append((200, "a", None))
    found = attach_in_force(
        spark.createDataFrame(events, "id int, key string, at timestamp"),
        spark.createDataFrame([(k, t, n) for n, (k, t) in enumerate(periods)] + [(None, start, -1)],
                              "name string, since timestamp, n int"),
        {"key": "name"}, F.col("at"), "since", ["n"])
    expected = {i: max((n for n, (k, t) in enumerate(periods) if k == key and at and t <= at),
                       default=None) for i, key, at in events}
    assert {r.id: r.in_force and r.in_force.n for r in found.collect()} == expected


def test_json_objects_stand_alone(spark):
    texts = ['{"a":1}', ' {"a":{"b":[1]}} ', '{"a":1} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1},7',
             '{"a":1},7,null', '{"a":1},7] junk', '{"a":1}]', "[1]", "1", "", None, '{"a":']
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    assert [r.i for r in rows.where(is_json_object("t")).orderBy("i").collect()] == [0, 1]


def test_a_line_feed_is_no_digit(spark):
    rows = spark.createDataFrame([("SS_12",), ("SS_12\n",)], "id string")
    assert [r[0] for r in rows.select(numeric_suffix("id").cast("int")).collect()] == [12, None]


def test_stays_are_split_where_the_weather_changes(spark):
    def at(hour: int) -> datetime:
        return datetime(2026, 9, 1) + timedelta(hours=hour)

    stays = spark.createDataFrame([(1, 1.0, 1.0, at(2), None), (2, 1.0, 1.0, at(7), at(9)),
                                   (3, 2.0, 2.0, at(2), at(9)), (4, None, 1.0, at(2), at(9))],
                                  "id int, lat double, lon double, valid_from timestamp, valid_to timestamp")
    weather = spark.createDataFrame(
        [(1.0, 1.0, at(5), at(8), 60.0, 40.0, True), (1.0, 1.0, at(8), None, None, 50.0, False)],
        "lat double, lon double, fetched_at timestamp, valid_to timestamp, temperature double, "
        "humidity double, weather_ok boolean")
    parts = split_by_weather(stays.withColumn("_day", F.to_date("valid_from")), weather, F.lit(at(20)))
    found = parts.select("id", "valid_from", "valid_to", "temperature", "humidity", "weather_ok")
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == [
        (1, at(2), at(5), 0.0, 0.0, False), (1, at(5), at(8), 60.0, 40.0, True), (1, at(8), None, None, 50.0, False),
        (2, at(7), at(8), 60.0, 40.0, True), (2, at(8), at(9), None, 50.0, False),
        (3, at(2), at(9), 0.0, 0.0, False), (4, at(2), at(9), 0.0, 0.0, False)]
