"""Backfill of the control history over stored readings.

Five-minute event-time windows stand in for stream batches.  Because the new
state depends only on ``score > cutoff`` (the old state only decides whether a
command goes out), a whole history needs one ordered look-back per sprinkler
and no iteration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainmill.operators import control as C
from rainmill.operators.latest import resolve_last_write
from rainmill.operators.sequence import previous_row
from rainmill.operators.weather import attach_weather, weather_periods
from rainmill.plans._common import output_dir, tables, write_parts

WINDOW_SECONDS = 300
SWEEP_CUTOFFS = (50.0, 60.0, 70.0, 75.0, 80.0, 90.0)


def _clean(c: str) -> Column:
    return F.when(~F.isnan(F.col(c)), F.col(c))


def window_scores(readings: DataFrame, prov: DataFrame, weather: DataFrame,
                  window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Zone score per sprinkler and window, with the previous window's score.

    Readings are reduced per (device, window) before any join, so the
    registration and weather joins see one row per sensor and window.  They are
    shuffled three times: by sensor and day up to the registration, by place and day for
    the weather, by sprinkler and day for the scores and their order.
    """
    micros = window_seconds * 1_000_000
    start = F.timestamp_micros(F.floor(F.unix_micros("ts") / micros) * micros)
    length = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(window_seconds))
    needed = readings.select("device_id", "ts", "seq", "soil_moisture", "soil_temperature",
                             F.to_date(start + length).alias("_day")).repartition("device_id", "_day")
    per_sensor = (resolve_last_write(needed, ("device_id", "_day", "ts"))
                  .withColumn("window_start", start)
                  .groupBy("device_id", "_day", "window_start")
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.sum(_clean("soil_moisture")).alias("m_sum"),
                       F.count(_clean("soil_moisture")).alias("m_cnt"),
                       F.sum(_clean("soil_temperature")).alias("t_sum"),
                       F.count(_clean("soil_temperature")).alias("t_cnt")))
    at = F.col("window_start") + length
    until = readings.select(F.max("ts")).scalar() + length
    with_reg = C.attach_registration(per_sensor, C.registration_periods(prov), at, until, "_day")
    with_reg = with_reg.where(F.col("mapped_sprinkler_id").isNotNull()).drop("device_id") \
        .withColumnRenamed("mapped_sprinkler_id", "device_id")
    enriched = attach_weather(with_reg, weather_periods(weather), at, until=until, day="_day")
    temp_ok = F.col("temperature").isNotNull() & ~F.isnan("temperature")
    hum_ok = F.col("humidity").isNotNull() & ~F.isnan("humidity")
    zone = (enriched.drop("lat", "lon", "weather_ok").repartition("device_id", "_day")
            .groupBy("device_id", "_day", "window_start")
            .agg((F.sum("m_sum") / F.sum("m_cnt")).alias("moisture_mean"),
                 (F.sum("t_sum") / F.sum("t_cnt")).alias("soil_temp_mean"),
                 (F.sum(F.when(temp_ok, F.col("temperature") * F.col("n")))
                  / F.sum(F.when(temp_ok, F.col("n")))).alias("air_temp_mean"),
                 (F.sum(F.when(hum_ok, F.col("humidity") * F.col("n")))
                  / F.sum(F.when(hum_ok, F.col("n")))).alias("humidity_mean")))
    scored = zone.select("device_id", "_day", "window_start", at.alias("window_end"),
                         C.score([F.col(m) for m in C.MEANS]).alias("score"))
    return previous_row(scored, ["device_id"], ["window_start"], ["score"], bucket="_day")


def _stored_scores(spark: SparkSession, base_dir: str, window_seconds: int) -> DataFrame:
    return window_scores(*tables(spark, base_dir, "soil_readings", "sensor_provisions",
                                 "weather_responses"), window_seconds)


def decisions(scores: DataFrame, cutoff: float | Column) -> DataFrame:
    high = F.coalesce((F.col("score") > cutoff) & ~F.isnan("score"), F.lit(False))
    prev_high = F.coalesce((F.col("prev_score") > cutoff) & ~F.isnan("prev_score"),
                           F.lit(False))
    state = F.when(high, "ON").otherwise("OFF")
    prev = F.when(F.col("prev_window_start").isNull(), "OFF") \
        .when(prev_high, "ON").otherwise("OFF")
    return scores.select("device_id", "window_start", "window_end", "score",
                         prev.alias("prev_state"), state.alias("sprinkler_state"),
                         (prev != state).alias("changed"))


def replay_control_cycles(spark: SparkSession, base_dir: str,
                          cutoff: float = C.DEFAULT_CUTOFF,
                          window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Every control decision over the reading history, one per sprinkler and window."""
    return decisions(_stored_scores(spark, base_dir, window_seconds), cutoff)


def replay_commands(spark: SparkSession, base_dir: str, cutoff: float = C.DEFAULT_CUTOFF,
                    window_seconds: int = WINDOW_SECONDS,
                    out_dir: str | None = None) -> DataFrame:
    """Command messages the backfilled history would have sent, written to an outbox."""
    decided = replay_control_cycles(spark, base_dir, cutoff, window_seconds)
    msgs = C.change_commands(decided, "window_end", ["device_id", "window_end"])
    out = output_dir(spark, out_dir, "replay_outbox")
    write_parts(msgs, out)
    return spark.read.parquet(out).select("device_id", "window_end", "topic", "payload")


def replay_cutoff_sweep(spark: SparkSession, base_dir: str,
                        cutoffs: tuple[float, ...] = SWEEP_CUTOFFS,
                        window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Decisions, ON decisions, commands and sprinklers ever ON per candidate cutoff.

    Scores are computed once; the cutoffs fan out with a generator, not a join.
    """
    scores = _stored_scores(spark, base_dir, window_seconds)
    fanned = scores.withColumn("cutoff", F.explode(F.array(*[F.lit(float(c)) for c in cutoffs])))
    high = F.coalesce((F.col("score") > F.col("cutoff")) & ~F.isnan("score"), F.lit(False))
    prev_high = F.coalesce((F.col("prev_score") > F.col("cutoff")) & ~F.isnan("prev_score"),
                           F.lit(False)) & F.col("prev_window_start").isNotNull()
    return (fanned.groupBy("cutoff")
            .agg(F.count(F.lit(1)).alias("decisions"),
                 F.count(F.when(high, 1)).alias("on_decisions"),
                 F.count(F.when(high != prev_high, 1)).alias("commands"),
                 F.count_distinct(F.when(high, F.col("device_id"))).alias("sprinklers_ever_on")))


def replay_vs_command_log(spark: SparkSession, base_dir: str,
                          cutoff: float = C.DEFAULT_CUTOFF,
                          window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Per sprinkler and UTC day: commands the backfilled history would have
    sent next to the valid commands seen on the command topics.

    A day where the two disagree points at a controller that diverged from
    the stored readings, or at commands lost on the way.
    """
    from rainmill.operators.commands import classify_commands

    decided = replay_control_cycles(spark, base_dir, cutoff, window_seconds)
    replayed = (decided.where("changed")
                .groupBy("device_id", F.to_date("window_end").alias("day"))
                .agg(F.count(F.lit(1)).alias("replayed"),
                     F.count(F.when(F.col("sprinkler_state") == "ON", 1)).alias("replayed_on")))
    commands, things = tables(spark, base_dir, "command_log", "things")
    logged = (classify_commands(commands, things).where(F.col("outcome") == "command")
              .groupBy(F.col("zone_sprinkler").alias("device_id"),
                       F.to_date("received_at").alias("day"))
              .agg(F.count(F.lit(1)).alias("logged"),
                   F.count(F.when(F.col("requested_state") == "ON", 1)).alias("logged_on")))
    both = replayed.join(logged, ["device_id", "day"], "full_outer")
    return both.select(
        "device_id", "day",
        F.coalesce("replayed", F.lit(0)).alias("replayed"),
        F.coalesce("replayed_on", F.lit(0)).alias("replayed_on"),
        F.coalesce("logged", F.lit(0)).alias("logged"),
        F.coalesce("logged_on", F.lit(0)).alias("logged_on"),
        (F.coalesce("replayed", F.lit(0)) - F.coalesce("logged", F.lit(0))).alias("difference"))


def zone_score_distribution(spark: SparkSession, base_dir: str,
                            cutoff: float = C.DEFAULT_CUTOFF, band: float = 5.0,
                            window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Per sprinkler and UTC day: how backfilled window scores sit around the cutoff.

    Many windows within ``band`` of the cutoff, or many switches, point at a
    zone where a hysteresis band would save valve wear.
    """
    decided = replay_control_cycles(spark, base_dir, cutoff, window_seconds)
    near = F.abs(F.col("score") - F.lit(cutoff)) <= F.lit(band)
    return (decided.groupBy("device_id", F.to_date("window_start").alias("day"))
            .agg(F.count(F.lit(1)).alias("windows"),
                 F.min("score").alias("score_min"), F.avg("score").alias("score_mean"),
                 F.max("score").alias("score_max"),
                 F.count(F.when(near, 1)).alias("near_cutoff"),
                 F.count(F.when(F.col("sprinkler_state") == "ON", 1)).alias("on_windows"),
                 F.count(F.when(F.col("changed"), 1)).alias("switches")))
