"""Fleet jobs: zone maps, id allocation and provisioning checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainmill.operators import fleet as FL
from rainmill.operators.latest import latest_as_of
from rainmill.plans._common import tables


def fleet_id_high_water(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest numeric id suffix in use for sensors and for sprinklers."""
    (things,) = tables(spark, base_dir, "things")
    return FL.id_high_water(things)


def explode_zone_maps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every saved map version flattened to one row per mapped sensor."""
    (maps,) = tables(spark, base_dir, "zone_maps")
    return FL.explode_lists(FL.map_entries(maps), ["version_id", "saved_at", "sprinkler_id"]) \
        .select("version_id", "saved_at", "sprinkler_id", "pos", "sensor_id")


def merge_zone_maps(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current map: every version applied in order, replacing whole lists."""
    (maps,) = tables(spark, base_dir, "zone_maps")
    return FL.explode_lists(FL.current_lists(maps), ["sprinkler_id", "version_id"]) \
        .select("sprinkler_id", "pos", "sensor_id", "version_id")


def zone_map_vs_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sensors whose sprinkler in the current map differs from their latest registration."""
    maps, prov = tables(spark, base_dir, "zone_maps", "sensor_provisions")
    m = FL.map_assignments(maps)
    r = (latest_as_of(prov, None).where(F.col("mapped_sprinkler_id").isNotNull())
         .select(F.col("device_id").alias("sensor_id"),
                 F.col("mapped_sprinkler_id").alias("registry_sprinkler")))
    both = m.join(r, "sensor_id", "full_outer")
    status = (F.when(F.col("registry_sprinkler").isNull(), "only_map")
              .when(F.col("map_sprinkler").isNull(), "only_registry")
              .otherwise("different"))
    return (both.where(~F.col("map_sprinkler").eqNullSafe(F.col("registry_sprinkler")))
            .select("sensor_id", "map_sprinkler", "registry_sprinkler", status.alias("status")))


def unprovisioned_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed sensors with no registration and sprinklers with no state row."""
    things, prov, states = tables(spark, base_dir, "things", "sensor_provisions",
                                  "sprinkler_states")
    sensors = (things.where(F.col("thing_type_name") == "Soil_Sensor")
               .join(prov.select(F.col("device_id").alias("thing_name")), "thing_name", "left_anti"))
    sprinklers = (things.where(F.col("thing_type_name") == "Sprinkler")
                  .join(states.select(F.col("device_id").alias("thing_name")), "thing_name",
                        "left_anti"))
    return sensors.unionByName(sprinklers).select("thing_name", "thing_type_name", "created_at")
