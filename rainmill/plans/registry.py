"""Jobs over the keyed logs: registrations, state log and readings storage.

The logs are appended, not keyed: a (device_id, ts) key written twice is one
stored item whose highest ``seq`` wins.  Compaction writes that resolved view
to a new folder, never over the one being read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainmill.operators import control as C
from rainmill.operators.latest import latest_as_of, resolve_last_write
from rainmill.operators.sequence import previous_row
from rainmill.plans._common import output_dir, tables
from rainmill.sources.storage import read_days, scan_time_range, write_by_day

STATE_AS_OF = "2026-10-15 12:00:00"
FLEET_AS_OF = "2026-10-31 00:00:00"
RANGE_START = "2026-10-01 00:00:00"
RANGE_END = "2026-10-01 00:15:00"


def latest_sensor_registration(spark: SparkSession, base_dir: str,
                               as_of: str = FLEET_AS_OF) -> DataFrame:
    """Each sensor's registration in force at ``as_of``."""
    (prov,) = tables(spark, base_dir, "sensor_provisions")
    return latest_as_of(prov, as_of).select(
        "device_id", "seq", "type", "ts", "lat", "lon", "mapped_sprinkler_id")


def latest_sprinkler_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sprinkler's newest state row over the whole log."""
    (states,) = tables(spark, base_dir, "sprinkler_states")
    return latest_as_of(states, None).select(
        "device_id", "seq", "type", "ts", "lat", "lon", "sprinkler_state")


def current_sprinkler_state(spark: SparkSession, base_dir: str, as_of: str = STATE_AS_OF,
                            lookback_minutes: int = 15) -> DataFrame:
    """Each sprinkler's state at ``as_of``, flagged stale beyond the look-back."""
    (states,) = tables(spark, base_dir, "sprinkler_states")
    at = F.lit(as_of).cast("timestamp")
    bound = at - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(lookback_minutes))
    return latest_as_of(states, as_of).select(
        "device_id", "seq", "ts", "type", "lat", "lon", "sprinkler_state",
        (F.col("ts") < bound).alias("is_stale"))


def sensor_registration_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registrations as validity periods [valid_from, valid_to) per sensor."""
    (prov,) = tables(spark, base_dir, "sensor_provisions")
    return C.registration_periods(prov).select(
        "device_id", "valid_from", "valid_to", "seq", "lat", "lon", "mapped_sprinkler_id")


def registered_readings(readings: DataFrame, prov: DataFrame,
                        values: Sequence[str] = ("soil_moisture", "soil_temperature")) -> DataFrame:
    """Stored readings, one per device and second, with the registration in force then.
    Only the ``values`` named are carried along."""
    # One shuffle by sensor and day serves both steps.
    needed = readings.select("device_id", "ts", "seq", *values,
                             F.to_date("ts").alias("_day")).repartition("device_id", "_day")
    resolved = resolve_last_write(needed, ("device_id", "_day", "ts"))
    return C.attach_registration(resolved, C.registration_periods(prov), F.col("ts"),
                                 readings.select(F.max("ts")).scalar(), "_day").drop("_day")


def enrich_readings_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored reading with the registration in force at its own time."""
    readings, prov = tables(spark, base_dir, "soil_readings", "sensor_provisions")
    return registered_readings(readings, prov).select(
        "device_id", "ts", "seq", "soil_moisture", "soil_temperature",
        "mapped_sprinkler_id", "lat", "lon")


def sprinkler_relocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sprinklers seen at more than one location, with when each was seen."""
    (states,) = tables(spark, base_dir, "sprinkler_states")
    per_loc = (states.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
               .groupBy("device_id", "lat", "lon")
               .agg(F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
                    F.count(F.lit(1)).alias("state_rows")))
    moved = per_loc.groupBy("device_id").agg(F.count(F.lit(1)).alias("_locs")) \
        .where("_locs >= 2").select("device_id")
    return per_loc.join(moved, "device_id", "left_semi")


def _compact(spark: SparkSession, base_dir: str, name: str, columns: list[str],
             out_dir: str | None, label: str) -> DataFrame:
    (log,) = tables(spark, base_dir, name)
    out = output_dir(spark, out_dir, label)
    return read_days(spark, write_by_day(resolve_last_write(log).select(*columns), out))


def compact_soil_readings(spark: SparkSession, base_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Soil readings resolved to one row per (device_id, ts), written to a new folder."""
    return _compact(spark, base_dir, "soil_readings",
                    ["device_id", "ts", "seq", "type", "soil_moisture", "soil_temperature"],
                    out_dir, "soil_readings_compacted")


def compact_sensor_registry(spark: SparkSession, base_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Registrations resolved to one row per (device_id, ts), written to a new folder."""
    return _compact(spark, base_dir, "sensor_provisions",
                    ["device_id", "ts", "seq", "type", "lat", "lon", "mapped_sprinkler_id"],
                    out_dir, "sensor_registry_compacted")


def compact_state_log(spark: SparkSession, base_dir: str,
                      out_dir: str | None = None) -> DataFrame:
    """State log resolved to one row per (device_id, ts), written to a new folder."""
    return _compact(spark, base_dir, "sprinkler_states",
                    ["device_id", "ts", "seq", "type", "lat", "lon", "sprinkler_state"],
                    out_dir, "state_log_compacted")


def scan_state_range(spark: SparkSession, base_dir: str, start: str = RANGE_START,
                     end: str | None = RANGE_END) -> DataFrame:
    """Resolved state rows with start <= ts <= end, or ts = start with no end."""
    (states,) = tables(spark, base_dir, "sprinkler_states")
    return resolve_last_write(scan_time_range(states, start, end)).select(
        "device_id", "ts", "seq", "type", "lat", "lon", "sprinkler_state")


def sensor_zone_reassignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every re-registration of a sensor to a different sprinkler."""
    (prov,) = tables(spark, base_dir, "sensor_provisions")
    resolved = resolve_last_write(prov.select("device_id", "ts", "seq", "mapped_sprinkler_id"))
    prev = previous_row(resolved, ["device_id"], ["ts"], ["mapped_sprinkler_id"])
    return (prev.where(F.col("prev_ts").isNotNull()
                       & ~F.col("prev_mapped_sprinkler_id").eqNullSafe(F.col("mapped_sprinkler_id")))
            .select("device_id", "ts", F.col("prev_mapped_sprinkler_id").alias("from_sprinkler"),
                    F.col("mapped_sprinkler_id").alias("to_sprinkler")))


def co_located_sensors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Locations shared by two or more sensors (one weather lookup serves them)."""
    (prov,) = tables(spark, base_dir, "sensor_provisions")
    reg = latest_as_of(prov, None).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return (reg.groupBy("lat", "lon")
            .agg(F.count(F.lit(1)).alias("sensors"),
                 F.count_distinct("mapped_sprinkler_id").alias("sprinklers"),
                 F.sort_array(F.collect_list("device_id")).alias("device_ids"))
            .where("sensors >= 2"))


def silent_sensors(spark: SparkSession, base_dir: str, as_of: str = FLEET_AS_OF,
                   quiet_hours: int = 24) -> DataFrame:
    """Registered sensors that sent no reading in the ``quiet_hours`` before ``as_of``."""
    prov, readings = tables(spark, base_dir, "sensor_provisions", "soil_readings")
    at = F.lit(as_of).cast("timestamp")
    since = at - F.make_dt_interval(F.lit(0), F.lit(quiet_hours))
    reg = latest_as_of(prov, as_of)
    seen = (readings.where(F.col("ts") <= at)
            .groupBy("device_id")
            .agg(F.max("ts").alias("last_reading")))
    joined = reg.join(seen, "device_id", "left")
    return (joined.where(F.col("last_reading").isNull() | (F.col("last_reading") <= since))
            .select("device_id", "mapped_sprinkler_id", F.col("ts").alias("registered_at"),
                    "last_reading"))


def zone_sensor_counts(spark: SparkSession, base_dir: str, as_of: str = FLEET_AS_OF) -> DataFrame:
    """Sensors mapped to each sprinkler at ``as_of`` and how many reported in the last day."""
    prov, readings = tables(spark, base_dir, "sensor_provisions", "soil_readings")
    at = F.lit(as_of).cast("timestamp")
    since = at - F.make_dt_interval(F.lit(1))
    reg = latest_as_of(prov, as_of).where(F.col("mapped_sprinkler_id").isNotNull())
    recent = (readings.where((F.col("ts") > since) & (F.col("ts") <= at))
              .select("device_id").distinct().withColumn("_seen", F.lit(True)))
    joined = reg.join(recent, "device_id", "left")
    loc = F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(), F.struct("lat", "lon"))
    return (joined.groupBy(F.col("mapped_sprinkler_id").alias("device_id"))
            .agg(F.count(F.lit(1)).alias("sensors"),
                 F.count(F.col("_seen")).alias("reporting"),
                 F.count_distinct(loc).alias("locations")))


def stuck_on_sprinklers(spark: SparkSession, base_dir: str, as_of: str = FLEET_AS_OF) -> DataFrame:
    """Sprinklers not OFF whose mapped sensors sent nothing since the state was set."""
    states, prov, readings = tables(spark, base_dir, "sprinkler_states", "sensor_provisions",
                                    "soil_readings")
    at = F.lit(as_of).cast("timestamp")
    cur = latest_as_of(states, as_of).where(~F.col("sprinkler_state").eqNullSafe(F.lit("OFF")))
    reg = latest_as_of(prov, as_of).where(F.col("mapped_sprinkler_id").isNotNull())
    last = readings.where(F.col("ts") <= at).groupBy("device_id") \
        .agg(F.max("ts").alias("_last"))
    sensors = reg.join(last, "device_id", "left").select(
        F.col("mapped_sprinkler_id").alias("_sp"), "_last")
    per_sp = sensors.groupBy("_sp").agg(F.count(F.lit(1)).alias("mapped_sensors"),
                                        F.max("_last").alias("_fresh"))
    joined = cur.join(per_sp, cur["device_id"] == per_sp["_sp"], "left")
    keep = F.col("_fresh").isNull() | (F.col("_fresh") <= F.col("ts"))
    quiet = (F.unix_micros(at) - F.unix_micros("ts")) / F.lit(3_600_000_000.0)
    return joined.where(keep).select(
        "device_id", F.col("ts").alias("state_ts"), "sprinkler_state",
        F.coalesce("mapped_sensors", F.lit(0)).cast("long").alias("mapped_sensors"),
        quiet.alias("quiet_hours"))


def unregistered_reading_sensors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device ids that send readings but never registered (their readings are dropped)."""
    readings, prov = tables(spark, base_dir, "soil_readings", "sensor_provisions")
    stats = readings.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"))
    return stats.join(prov.select("device_id"), "device_id", "left_anti")
