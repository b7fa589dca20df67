"""Rebuilt history and moisture forecasts, on stored tables and on made-up rows."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from compare import diff
from conftest import data_dir
from rainmill.operators.moisture import zone_moisture
from rainmill.plans.moisture import forecast_zone_moisture
from rainmill.plans.recovery import recover_history_from_messages
from rainmill.plans.registry import registered_readings
from rainmill.schemas import TABLES
from rainmill.sources.tables import read_table

REBUILT = """
WITH prov AS (
  SELECT * FROM read_parquet('{out}/state_log/*.parquet')
  QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY seq DESC) = 1
), d AS ({replay})
SELECT device_id, ts, 'provision' AS source, type, lat, lon, sprinkler_state FROM prov
UNION ALL
SELECT d.device_id, d.window_end, 'controller', p.type, p.lat, p.lon, d.sprinkler_state
FROM d ASOF JOIN prov p ON p.device_id = d.device_id AND d.window_end >= p.ts
"""


@pytest.fixture(scope="module")
def rebuilt(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("recovered") / "history")
    return out, recover_history_from_messages(spark, data_dir("sf0.001"), out_dir=out)


def test_history_is_completed_after_a_failure(spark, rebuilt, tmp_path):
    """Half of the typed rows and none of the history: the next run adds what is missing."""
    out, history = rebuilt
    partly = str(tmp_path / "partly")
    spark.read.parquet(f"{out}/readings").where("seq % 2 = 0").write.parquet(f"{partly}/readings")
    spark.read.parquet(f"{out}/state_log").where("seq % 2 = 0").write.parquet(f"{partly}/state_log")
    for _ in range(2):
        again = recover_history_from_messages(spark, data_dir("sf0.001"), out_dir=partly)
        assert again.exceptAll(history).isEmpty() and history.exceptAll(again).isEmpty()


def test_forecast_beats_the_last_value(spark):
    as_of = "2026-10-24 00:00:00"
    base = data_dir("sf0.01")
    daily = (zone_moisture(registered_readings(read_table(spark, base, "soil_readings"),
                                               read_table(spark, base, "sensor_provisions")))
             .groupBy("device_id", F.to_date("ts").alias("day")).agg(F.avg("moisture").alias("actual"))).cache()
    last = daily.where(F.col("day") < F.lit(as_of).cast("date")).groupBy("device_id").agg(
        F.max(F.struct("day", "actual")).alias("last"))
    forecast = forecast_zone_moisture(spark, base).cache()
    assert forecast.count() == 7 * last.count()
    assert forecast.where("moisture IS NULL OR moisture NOT BETWEEN 0 AND 100").isEmpty()
    ours, theirs = forecast.join(daily, ["device_id", "day"]).join(last, "device_id").select(
        F.avg(F.abs(F.col("moisture") - F.col("actual"))),
        F.avg(F.abs(F.col("last.actual") - F.col("actual")))).first()
    assert ours < 0.9 * theirs


def test_later_rows_do_not_change_the_forecast(spark, tmp_path):
    start, as_of = datetime(2026, 10, 1), datetime(2026, 10, 10)
    readings = [(i, "SS_1", "SS", start + timedelta(hours=6 * i), 40.0 + i % 5, 60.0) for i in range(36)]
    provisions = [(1, "SS_1", "SS", start, 1.0, 2.0, "SP_1")]
    later = [(99, "SS_1", "SS", as_of, 99.0, 60.0)], [(2, "SS_1", "SS", as_of, 1.0, 2.0, "SP_2")]
    found = []
    for name, more in [("before", ([], [])), ("after", later)]:
        for table, rows in zip(["soil_readings", "sensor_provisions"], [readings + more[0], provisions + more[1]]):
            spark.createDataFrame(rows, TABLES[table]).write.parquet(f"{tmp_path}/{name}/{table}.parquet")
        rows = forecast_zone_moisture(spark, f"{tmp_path}/{name}", as_of="2026-10-10 00:00:00")
        found.append(sorted(map(tuple, rows.collect())))
    assert found[0] == found[1]
    assert [(r[0], r[1]) for r in found[0]] == [("SP_1", as_of.date() + timedelta(days=n)) for n in range(7)]
    assert all(38 < r[2] < 46 for r in found[0])
