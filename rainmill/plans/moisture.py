"""Soil moisture jobs: the effect of watering and the forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainmill.operators import moisture as MO
from rainmill.operators import usage as U
from rainmill.plans._common import tables
from rainmill.plans.registry import registered_readings

FORECAST_AS_OF = "2026-10-24 00:00:00"
RESPONSE_HOURS = 24


def irrigation_response(spark: SparkSession, base_dir: str, hours: int = RESPONSE_HOURS) -> DataFrame:
    """A zone's soil moisture in the hours before and after each watering, which shows
    sprinklers that run without wetting the soil."""
    states, readings, prov = tables(spark, base_dir, "sprinkler_states", "soil_readings", "sensor_provisions")
    waterings = U.on_intervals(states).where("NOT is_open")
    registered = registered_readings(readings, prov, ["soil_moisture"])
    return MO.irrigation_response(waterings, MO.zone_moisture(registered),
                                  F.make_dt_interval(F.lit(0), F.lit(hours)))


def forecast_zone_moisture(spark: SparkSession, base_dir: str, as_of: str = FORECAST_AS_OF,
                           days: int = MO.FORECAST_DAYS) -> DataFrame:
    """Each zone's expected daily soil moisture for the week from ``as_of`` (a midnight).

    Readings and registrations from ``as_of`` on are left out before anything else, so
    they cannot influence the forecast.
    """
    earlier = F.col("ts") < F.lit(as_of).cast("timestamp")
    readings, prov = (t.where(earlier) for t in tables(spark, base_dir, "soil_readings", "sensor_provisions"))
    return MO.forecast_moisture(MO.zone_moisture(registered_readings(readings, prov)), as_of, days)
