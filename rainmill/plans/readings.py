"""Reading quality and roll-up jobs over the stored soil readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainmill.operators import readings as R
from rainmill.operators.latest import resolve_last_write
from rainmill.operators.sequence import previous_row
from rainmill.operators.weather import failure_rate
from rainmill.plans._common import output_dir, tables
from rainmill.plans.registry import registered_readings
from rainmill.sources.tables import write_table

GAP_HOURS = 6
LATE_HOURS = 1
QUANTILE_ACCURACY = 1_000


def validate_soil_readings(spark: SparkSession, base_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Check every reading's value domains and id format.

    Writes the valid rows and a quarantine of invalid rows with reasons;
    returns seq, device_id, valid and reasons for every row.
    """
    (readings,) = tables(spark, base_dir, "soil_readings")
    checked = readings.withColumn("reasons", R.validation_reasons(readings)) \
        .withColumn("valid", F.size("reasons") == 0)
    out = output_dir(spark, out_dir, "validated_readings")
    write_table(checked, f"{out}/checked")
    stored = spark.read.parquet(f"{out}/checked")
    write_table(stored.where("valid").drop("valid", "reasons"), f"{out}/valid")
    write_table(stored.where("NOT valid").drop("valid"), f"{out}/quarantine")
    return stored.select("seq", "device_id", "valid", "reasons")


def duplicate_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """(device_id, ts) keys stored more than once, and whether the copies agree."""
    (readings,) = tables(spark, base_dir, "soil_readings")
    # NaN equals NaN, null equals null and -0.0 equals 0.0 (adding 0.0 drops the sign)
    # when counting distinct value pairs.
    pair = F.struct(
        F.when(F.isnan("soil_moisture"), "NaN").otherwise((F.col("soil_moisture") + 0.0).cast("string")),
        F.when(F.isnan("soil_temperature"), "NaN").otherwise((F.col("soil_temperature") + 0.0).cast("string")))
    pair = F.to_json(F.array(pair))
    return (readings.groupBy("device_id", "ts")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct(pair).alias("variants"),
                 F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
            .where("copies > 1"))


def reading_gaps(spark: SparkSession, base_dir: str, hours: int = GAP_HOURS) -> DataFrame:
    """Stretches of more than ``hours`` between consecutive readings of a sensor."""
    (readings,) = tables(spark, base_dir, "soil_readings")
    times = readings.select("device_id", "ts").distinct()
    prev = previous_row(times, ["device_id"], ["ts"], [])
    span = (F.unix_micros("ts") - F.unix_micros("prev_ts")) / F.lit(3_600_000_000.0)
    return (prev.where(F.col("prev_ts").isNotNull())
            .select("device_id", F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"),
                    span.alias("gap_hours"))
            .where(F.col("gap_hours") > hours))


def daily_sensor_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and UTC day: counts, missing moisture, moisture and temperature stats."""
    (readings,) = tables(spark, base_dir, "soil_readings")
    needed = readings.select("device_id", "ts", "seq", "soil_moisture", "soil_temperature")
    return R.daily_stats(resolve_last_write(needed))


def daily_zone_conditions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sprinkler zone and UTC day, from readings matched to the registration then in force."""
    rows = registered_readings(*tables(
        spark, base_dir, "soil_readings", "sensor_provisions")).where(F.col("mapped_sprinkler_id").isNotNull())
    m, t = R.clean(F.col("soil_moisture")), R.clean(F.col("soil_temperature"))
    return (rows.groupBy(F.col("mapped_sprinkler_id").alias("device_id"),
                         F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_distinct("device_id").alias("sensors"),
                 F.avg(m).alias("moisture_mean"), F.min(m).alias("moisture_min"),
                 F.max(m).alias("moisture_max"), F.avg(t).alias("soil_temp_mean")))


def approx_moisture_quantiles_by_zone(spark: SparkSession, base_dir: str,
                                      accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Daily moisture p10/p50/p90 per zone from mergeable sketches.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    map-side, so a hot zone never gathers its values in one place; relative
    rank error is at most 1/accuracy.
    """
    rows = registered_readings(*tables(
        spark, base_dir, "soil_readings", "sensor_provisions")).where(F.col("mapped_sprinkler_id").isNotNull())
    m = R.clean(F.col("soil_moisture"))
    q = F.percentile_approx(m, [0.1, 0.5, 0.9], accuracy)
    return (rows.where(m.isNotNull())
            .groupBy(F.col("mapped_sprinkler_id").alias("device_id"), F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("values"), q.alias("_q"))
            .select("device_id", "day", "values", F.col("_q")[0].alias("p10"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90")))


def late_readings_by_day(spark: SparkSession, base_dir: str, hours: int = LATE_HOURS) -> DataFrame:
    """How far readings arrive behind the stream's progress, per day of reading time."""
    (readings,) = tables(spark, base_dir, "soil_readings")
    rows = R.lateness(readings.select("seq", "ts"))
    return (rows.groupBy(F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count(F.when(F.col("lateness_s") > hours * 3600, 1)).alias("late"),
                 (F.max("lateness_s") / 3600.0).alias("max_lateness_hours")))


def approx_distinct_sensors_by_day(spark: SparkSession, base_dir: str,
                                   rsd: float = 0.01) -> DataFrame:
    """Readings and a HyperLogLog++ estimate of distinct sensors per UTC day."""
    (readings,) = tables(spark, base_dir, "soil_readings")
    return (readings.groupBy(F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.approx_count_distinct("device_id", rsd).cast("double").alias("sensors_est")))


def weather_failure_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per location: how often weather lookups fail, and the last success and failure."""
    (weather,) = tables(spark, base_dir, "weather_responses")
    return failure_rate(weather)


def sensor_reading_drift(spark: SparkSession, base_dir: str, margin: float = 15.0) -> DataFrame:
    """Sensor-days whose readings depart from the rest of their zone.

    Per sensor and UTC day (readings matched to the registration then in
    force): the sensor's mean soil moisture and temperature next to the mean
    of the other sensors of the same zone that day, taken from the zone's sums
    minus the sensor's own, so no sensor is compared pairwise.  Rows where
    either gap exceeds ``margin`` point at a failing or misplaced probe.
    """
    rows = registered_readings(*tables(
        spark, base_dir, "soil_readings", "sensor_provisions")).where(F.col("mapped_sprinkler_id").isNotNull())
    m, t = R.clean(F.col("soil_moisture")), R.clean(F.col("soil_temperature"))
    per_sensor = (rows.groupBy(F.col("mapped_sprinkler_id").alias("zone"), "device_id",
                               F.to_date("ts").alias("day"))
                  .agg(F.sum(m).alias("m_sum"), F.count(m).alias("m_cnt"),
                       F.sum(t).alias("t_sum"), F.count(t).alias("t_cnt")))
    per_zone = (per_sensor.groupBy("zone", "day")
                .agg(F.sum("m_sum").alias("zm_sum"), F.sum("m_cnt").alias("zm_cnt"),
                     F.sum("t_sum").alias("zt_sum"), F.sum("t_cnt").alias("zt_cnt")))
    both = per_sensor.join(per_zone, ["zone", "day"])
    own_m = F.col("m_sum") / F.col("m_cnt")
    own_t = F.col("t_sum") / F.col("t_cnt")
    # A sensor with no valid value that day contributes nothing to the zone sums.
    zero = F.lit(0.0)
    other_m = F.try_divide(F.col("zm_sum") - F.coalesce(F.col("m_sum"), zero),
                           F.col("zm_cnt") - F.col("m_cnt"))
    other_t = F.try_divide(F.col("zt_sum") - F.coalesce(F.col("t_sum"), zero),
                           F.col("zt_cnt") - F.col("t_cnt"))
    out = both.select(
        "device_id", "day", F.col("zone").alias("sprinkler_id"),
        own_m.alias("moisture_mean"), other_m.alias("zone_moisture_mean"),
        own_t.alias("soil_temp_mean"), other_t.alias("zone_soil_temp_mean"))
    gap_m = F.abs(F.col("moisture_mean") - F.col("zone_moisture_mean"))
    gap_t = F.abs(F.col("soil_temp_mean") - F.col("zone_soil_temp_mean"))
    return (out.withColumn("moisture_gap", gap_m).withColumn("soil_temp_gap", gap_t)
            .where((F.col("moisture_gap") > margin) | (F.col("soil_temp_gap") > margin)))
