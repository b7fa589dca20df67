"""The irrigation control cycle as DataFrame operators.

One cycle: decode the batch of readings, match each reading to the sensor's
registration in force at the cycle time, attach the weather at the sensor's
location, average per sprinkler zone, score, compare with the sprinkler's
current state and emit state rows, weather rows and change commands.

The score is the plain mean of four means (soil moisture %, soil temperature
°F, air temperature °F, humidity %).  Units are mixed and wetter soil pushes
the score up; that is the rule the devices were built around, so it is kept.
Weather is weighted by reading count because the join comes before the mean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainmill.functions.json import is_json_object, json_number, json_text, with_json
from rainmill.functions.text import command_topic
from rainmill.functions.time import format_device_time, parse_device_time
from rainmill.operators.latest import resolve_last_write, validity_periods
from rainmill.operators.sequence import attach_in_force
from rainmill.operators.weather import attach_weather

DEFAULT_CUTOFF = 75.0
MEANS = ("moisture_mean", "soil_temp_mean", "air_temp_mean", "humidity_mean")


def decode_batches(batches: DataFrame) -> DataFrame:
    """One row per record of each batch: base64 JSON decoded into a reading.

    ``ok`` is false, with null reading columns, when the data is not base64
    of a JSON object.  Repeated records stay repeated.
    """
    rec = batches.select("batch_id", "invoked_at",
                         F.posexplode("records").alias("pos", "rec"))
    raw = F.try_to_binary(F.col("rec.kinesis.data"), F.lit("base64"))
    text = F.try_validate_utf8(raw.cast("string"))
    parsed = rec.select(
        "batch_id", "invoked_at", F.col("pos").cast("int").alias("pos"),
        F.col("rec.kinesis.sequenceNumber").alias("sequence_number"),
        text.alias("_text"))
    parsed = with_json(parsed, "_text", "_v").withColumn("ok", is_json_object("_text", F.col("_v")))

    def when_ok(c: Column) -> Column:
        return F.when(F.col("ok"), c)

    return parsed.select(
        "batch_id", "invoked_at", "pos", "sequence_number",
        when_ok(json_text(F.col("_v"), "device_id")).alias("device_id"),
        when_ok(parse_device_time(json_text(F.col("_v"), "timestamp"))).alias("ts"),
        when_ok(json_number(F.col("_v"), "soil_moisture")).alias("soil_moisture"),
        when_ok(json_number(F.col("_v"), "soil_temperature")).alias("soil_temperature"),
        "ok")


def registration_periods(provisions: DataFrame) -> DataFrame:
    """Sensor registrations as [valid_from, valid_to) periods per device."""
    needed = provisions.select("device_id", "ts", "seq", "lat", "lon", "mapped_sprinkler_id")
    resolved = resolve_last_write(needed)
    return validity_periods(resolved, ["device_id"], "ts", "valid_to") \
        .withColumnRenamed("ts", "valid_from")


def attach_registration(rows: DataFrame, periods: DataFrame, at: Column,
                        until: Column | None = None, day: str | None = None) -> DataFrame:
    """Each row with the registration of its exact device_id in force at ``at``;
    rows without one are left out.  ``until``, ``day``: see ``attach_in_force``."""
    found = attach_in_force(rows, periods, {"device_id": "device_id"}, at, "valid_from",
                            ["mapped_sprinkler_id", "lat", "lon"], "_registration", "valid_to", until, day)
    return found.where("_registration is not null").select(*rows.columns, "_registration.*")


def enrich_batch_readings(decoded: DataFrame, reg_periods: DataFrame,
                          weather_periods: DataFrame, until: Column | None = None) -> DataFrame:
    """Batch readings with sprinkler and weather as of the cycle time; no cycle is later
    than ``until``."""
    readings = decoded.where(F.col("ok") & F.col("device_id").isNotNull())
    with_reg = attach_registration(readings, reg_periods, F.col("invoked_at"), until)
    return attach_weather(with_reg, weather_periods, F.col("invoked_at"), until=until)


def zone_means(enriched: DataFrame, group: list[str]) -> DataFrame:
    """Per zone (and ``group``): reading count and the four means, nulls skipped."""
    def clean(c: str) -> Column:
        return F.when(~F.isnan(F.col(c)), F.col(c))

    return (enriched.where(F.col("mapped_sprinkler_id").isNotNull())
            .groupBy(*group, F.col("mapped_sprinkler_id").alias("device_id"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg(clean("soil_moisture")).alias("moisture_mean"),
                 F.avg(clean("soil_temperature")).alias("soil_temp_mean"),
                 F.avg(clean("temperature")).alias("air_temp_mean"),
                 F.avg(clean("humidity")).alias("humidity_mean")))


def score(means: list[Column]) -> Column:
    """Plain mean of the non-null means; null when all are null."""
    total = None
    for m in means:
        term = F.coalesce(m, F.lit(0.0))
        total = term if total is None else total + term
    present = None
    for m in means:
        term = F.when(m.isNotNull(), 1).otherwise(0)
        present = term if present is None else present + term
    return F.when(present > 0, total / present)


def is_high(score_col: Column, cutoff: float) -> Column:
    """score > cutoff, strictly; a null or NaN score is not high."""
    return F.coalesce((score_col > F.lit(cutoff)) & ~F.isnan(score_col), F.lit(False))


def next_state(prev: Column, high: Column) -> Column:
    """OFF -> ON when high, ON -> OFF when not; any other state stays."""
    return (F.when((prev == "OFF") & high, F.lit("ON"))
            .when((prev == "ON") & ~high, F.lit("OFF"))
            .otherwise(prev))


def state_periods(states: DataFrame) -> DataFrame:
    """Sprinkler state log as [ts, next ts) periods per device (last write wins)."""
    needed = states.select("device_id", "ts", "seq", "type", "lat", "lon", "sprinkler_state")
    resolved = resolve_last_write(needed)
    return validity_periods(resolved, ["device_id"], "ts", "valid_to")


def attach_state(scored: DataFrame, periods: DataFrame, at: Column,
                 until: Column | None = None) -> DataFrame:
    """Each scored sprinkler's stored state row in force at ``at``, however old;
    sprinklers without one are left out."""
    found = attach_in_force(scored, periods, {"device_id": "device_id"}, at, "ts",
                            ["ts", "sprinkler_state", "type", "lat", "lon"], "_state", "valid_to", until)
    return found.where("_state is not null").select(
        *scored.columns, F.col("_state.ts").alias("_s_ts"),
        F.col("_state.sprinkler_state").alias("prev_state"),
        "_state.type", "_state.lat", "_state.lon")


def decide(scored_with_state: DataFrame, cutoff: float) -> DataFrame:
    high = is_high(F.col("score"), cutoff)
    new = next_state(F.col("prev_state"), high)
    return (scored_with_state
            .withColumn("sprinkler_state", new)
            .withColumn("changed", ~F.col("sprinkler_state").eqNullSafe(F.col("prev_state"))))


def command_payload(device_id: Column, at: Column, state: Column) -> Column:
    """The outbound status change message as JSON text."""
    return F.to_json(F.struct(device_id.alias("device_id"),
                              format_device_time(at).alias("timestamp"),
                              state.alias("sprinkler_state"),
                              F.lit("status_change_command").alias("request")))


def change_commands(decisions: DataFrame, at: str, keys: list[str]) -> DataFrame:
    """One command message per changed decision, on the zone's command topic."""
    return (decisions.where("changed")
            .select(*keys, command_topic(F.col("device_id")).alias("topic"),
                    command_payload(F.col("device_id"), F.col(at),
                                    F.col("sprinkler_state")).alias("payload")))
