"""Rebuilding the stored history from the raw message archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainmill.operators.control import DEFAULT_CUTOFF
from rainmill.operators.latest import resolve_last_write, validity_periods
from rainmill.operators.sequence import attach_in_force
from rainmill.plans._common import append_missing, output_dir, tables
from rainmill.plans.ingest import ingest_device_messages
from rainmill.plans.replay import WINDOW_SECONDS, decisions, window_scores
from rainmill.schemas import TABLES

HISTORY = ["device_id", "ts", "source", "type", "lat", "lon", "sprinkler_state"]


def recover_history_from_messages(spark: SparkSession, base_dir: str, cutoff: float = DEFAULT_CUTOFF,
                                  window_seconds: int = WINDOW_SECONDS,
                                  out_dir: str | None = None) -> DataFrame:
    """Rebuild readings, registrations and the state log from messages and weather alone.

    1. Messages are routed into typed tables under ``out_dir``, bad ones into a quarantine.
    2. The controller is replayed over the readings and registrations written there.
    3. Provisions and the controller's decisions form the state log, in ``state_history``.
       A decision takes type and coordinates from the sprinkler's provision in force at
       the time; sprinklers without one get none.

    Each table is derived from those written before it and gains only rows that it does
    not hold yet, so a run that failed part way is completed by running it again with the
    same ``out_dir``.  Returns the state log.
    """
    out = output_dir(spark, out_dir, "recovered")
    ingest_device_messages(spark, base_dir, out)

    def written(route: str, table: str) -> DataFrame:
        # A route without messages leaves no file to take the columns from.
        return spark.read.schema(TABLES[table]).parquet(f"{out}/{route}")

    readings = written("readings", "soil_readings")
    provisions = resolve_last_write(written("state_log", "sprinkler_states")).drop("seq")
    (weather,) = tables(spark, base_dir, "weather_responses")
    scores = window_scores(readings, written("sensor_registry", "sensor_provisions"), weather, window_seconds)
    decided = decisions(scores, cutoff).select("device_id", F.col("window_end").alias("ts"), "sprinkler_state")
    periods = validity_periods(provisions.select("device_id", F.col("ts").alias("since"), "type", "lat", "lon"),
                               ["device_id"], "since")
    until = readings.select(F.max("ts")).scalar() + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), F.lit(window_seconds))
    placed = attach_in_force(decided, periods, {"device_id": "device_id"}, F.col("ts"), "since",
                             ["type", "lat", "lon"], "_place", "valid_to", until)
    rows = placed.where("_place IS NOT NULL").select(
        "device_id", "ts", F.lit("controller").alias("source"), "_place.*", "sprinkler_state")
    history = provisions.withColumn("source", F.lit("provision")).select(*HISTORY).unionByName(rows)
    append_missing(history, f"{out}/state_history", ["device_id", "ts", "source"])
    return spark.read.schema(history.schema).parquet(f"{out}/state_history")
