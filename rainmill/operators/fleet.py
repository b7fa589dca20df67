"""Fleet bookkeeping: zone maps, id allocation and provisioning gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainmill.functions.text import numeric_suffix
from rainmill.operators.latest import greatest_per_group

ZONE_MAP_TYPE = "map<string,array<string>>"


def map_entries(maps: DataFrame) -> DataFrame:
    """One row per (version, sprinkler) with its whole sensor list.

    Documents that are not a JSON object of string lists give no rows.
    """
    parsed = maps.select("version_id", "saved_at",
                         F.from_json("ss_sp_map", ZONE_MAP_TYPE).alias("_m"))
    return parsed.select("version_id", "saved_at",
                         F.explode("_m").alias("sprinkler_id", "sensors"))


def explode_lists(entries: DataFrame, keep: list[str]) -> DataFrame:
    """One row per list element; an empty list keeps one row with null pos/sensor."""
    out = entries.select(*keep, F.posexplode_outer("sensors").alias("pos", "sensor_id"))
    return out.withColumn("pos", F.col("pos").cast("int"))


def current_lists(maps: DataFrame) -> DataFrame:
    """Each sprinkler's list from the last version (saved_at, version_id) naming it."""
    return greatest_per_group(map_entries(maps), ["sprinkler_id"], ["saved_at", "version_id"])


def map_assignments(maps: DataFrame) -> DataFrame:
    """Sensor -> sprinkler under the current map; a sensor listed twice takes
    the latest version, then the least sprinkler id."""
    rows = explode_lists(current_lists(maps), ["sprinkler_id", "version_id", "saved_at"]) \
        .where(F.col("sensor_id").isNotNull())
    best = F.min(F.struct((-F.unix_micros("saved_at")).alias("a"),
                          (-F.col("version_id")).alias("b"),
                          F.col("sprinkler_id").alias("c")))
    return rows.groupBy("sensor_id").agg(best.getField("c").alias("map_sprinkler"))


def id_high_water(things: DataFrame) -> DataFrame:
    """Greatest numeric id suffix per kind (Soil_Sensor, Sprinkler), or 0.

    Suffixes beyond the range of a long are no ids that could be counted on from, and
    are left out.
    """
    n = numeric_suffix(F.col("thing_name")).try_cast("long")
    kind = F.col("thing_type_name")

    def top(k: str):
        return F.coalesce(F.max(F.when(kind == k, n)), F.lit(0))

    return things.agg(top("Soil_Sensor").alias("max_sensor"), top("Sprinkler").alias("max_sprinkler"))
