"""Jobs on device locations: the repaired state log and the plan of weather lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainmill.operators import locations as L
from rainmill.operators.latest import latest_as_of
from rainmill.plans._common import output_dir, tables
from rainmill.plans.registry import STATE_AS_OF
from rainmill.sources.tables import table_path, write_table

LOOKUP_RADIUS_KM = 5.0


def repair_state_locations(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The state log with true longitudes where an old controller stored latitude twice.

    Writes the repaired log as ``sprinkler_states.parquet`` under ``out_dir``, in order of
    time, so that other jobs can read it from there as they read the original.
    """
    (states,) = tables(spark, base_dir, "sprinkler_states")
    path = table_path(output_dir(spark, out_dir, "repaired_states"), "sprinkler_states")
    repaired = L.repair_longitudes(states)
    write_table(repaired.repartitionByRange("ts", "seq").sortWithinPartitions("ts", "seq"), path)
    return spark.read.schema(repaired.schema).parquet(path).select(
        "seq", "device_id", "type", "ts", "lat", "lon", "sprinkler_state", "status")


def weather_lookup_plan(spark: SparkSession, base_dir: str, as_of: str = STATE_AS_OF,
                        radius: float = LOOKUP_RADIUS_KM) -> DataFrame:
    """The place whose weather each registered sensor should use, so that a control cycle
    makes few lookups and no sensor is farther than ``radius`` km from its own.

    Sensors without a valid location get no row.
    """
    (prov,) = tables(spark, base_dir, "sensor_provisions")
    finite = F.abs("lon") < float("inf")
    sensors = latest_as_of(prov, as_of).where(F.col("lat").between(-90, 90) & finite).select("device_id", "lat", "lon")
    plan = L.lookup_places(sensors.select("lat", "lon").distinct(), radius)
    return sensors.join(plan, ["lat", "lon"]).select(
        "device_id", "lat", "lon", "lookup_lat", "lookup_lon", "distance_km")
