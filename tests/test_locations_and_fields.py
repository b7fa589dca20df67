"""Repaired longitudes, planned weather lookups and the inventory of message fields."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import pytest

from rainmill.operators.locations import lookup_places, repair_longitudes
from rainmill.plans.locations import repair_state_locations, weather_lookup_plan
from rainmill.schemas import TABLES

START = datetime(2026, 10, 1)


def state(seq, hours, lat, lon, device="SP_1"):
    return seq, device, "SP", START + timedelta(hours=hours), lat, lon, "ON"


STATES = [
    state(1, 0, 5.0, 5.0), state(2, 1, 5.0, 70.0), state(3, 2, 5.0, 5.0), state(4, 3, 5.0, 80.0),
    state(5, 3, 5.0, 5.0), state(6, 9, 6.0, 6.0), state(7, 9, None, None), state(8, 9, math.nan, math.nan),
    state(9, 9, 5.0, 5.0, "SP_2"), state(3, 2, 5.0, 5.0)]


def test_longitudes_come_from_the_same_sprinkler_and_latitude(spark):
    rows = repair_longitudes(spark.createDataFrame(STATES, TABLES["sprinkler_states"])).collect()
    assert len(rows) == len(STATES)
    assert {r["seq"]: (r["lon"], r["status"]) for r in rows if r["seq"] != 8} == {
        1: (70.0, "repaired"), 2: (70.0, "sound"), 3: (70.0, "repaired"), 4: (80.0, "sound"),
        5: (80.0, "repaired"), 6: (6.0, "unrepaired"), 7: (None, "sound"), 9: (5.0, "unrepaired")}


def test_a_repaired_log_is_stored_for_other_jobs_and_repairs_to_itself(spark, make_tables, tmp_path):
    base = make_tables({"sprinkler_states": STATES})
    once = repair_state_locations(spark, base, str(tmp_path / "once"))
    twice = repair_state_locations(spark, str(tmp_path / "once"), str(tmp_path / "twice"))
    assert once.count() == len(STATES)
    assert once.drop("status").exceptAll(twice.drop("status")).isEmpty()
    assert twice.where("status = 'repaired'").isEmpty()


def kilometres(a, b):
    """Great-circle distance by the haversine formula."""
    (lat1, lon1), (lat2, lon2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1.0, math.sqrt(h)))


@pytest.mark.parametrize("radius", [5.0, 300.0, 30_000.0])
def test_lookup_places_are_near_all_and_apart(spark, radius):
    dice = random.Random(7)
    around = [(10.0, 20.0), (89.99, 0.0), (-0.01, 179.99), (0.0, -180.0)]
    places = {(0.0, 0.0), (0.0, 360.0), (90.0, 1.0), (90.0, 2.0), (-90.0, 0.0)} | {
        (min(90.0, lat + dice.uniform(-0.1, 0.1)), lon + dice.uniform(-0.1, 0.1)) for lat, lon in around
        for _ in range(60)}
    rows = lookup_places(spark.createDataFrame(sorted(places), "lat double, lon double"), radius).collect()
    assert sorted((r["lat"], r["lon"]) for r in rows) == sorted(places)
    lookups = {(r["lookup_lat"], r["lookup_lon"]) for r in rows}
    assert lookups <= places
    assert all(kilometres(a, b) > radius - 0.001 for a in lookups for b in lookups if a != b)
    for r in rows:
        nearest = min(kilometres((r["lat"], r["lon"]), p) for p in lookups)
        assert r["distance_km"] <= radius + 0.001 and abs(r["distance_km"] - nearest) < 0.001


def test_lookup_plan_without_valid_places(spark, make_tables):
    rows = [(i, f"SS_{i}", "SS", START, lat, lon, "SP_1") for i, (lat, lon) in enumerate(
        [(None, 1.0), (1.0, math.nan), (1.0, math.inf), (91.0, 1.0), (math.nan, 1.0)])]
    assert weather_lookup_plan(spark, make_tables({"sensor_provisions": rows})).isEmpty()
