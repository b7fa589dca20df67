"""Soil reading checks and roll-ups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainmill.operators.sequence import running_max_before, seq_bucket

# Value domains of the soil sensor: moisture in percent, temperature in °F.
MOISTURE_RANGE = (0.0, 100.0)
TEMPERATURE_RANGE = (-4.0, 158.0)
SENSOR_ID = r"^SS_[0-9]+\z"


def missing(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def clean(c: Column) -> Column:
    """The value, or null when it is null or NaN."""
    return F.when(~F.isnan(c), c)


def validation_reasons(df: DataFrame) -> Column:
    """Names of the failed checks in a fixed order (empty when valid)."""
    m, t = F.col("soil_moisture"), F.col("soil_temperature")
    checks = [
        ("moisture_missing", missing(m)),
        ("moisture_range", ~missing(m) & ~m.between(*MOISTURE_RANGE)),
        ("temperature_missing", missing(t)),
        ("temperature_range", ~missing(t) & ~t.between(*TEMPERATURE_RANGE)),
        ("bad_type", ~F.coalesce(F.col("type") == "SS", F.lit(False))),
        ("bad_device_id", ~F.coalesce(F.col("device_id").rlike(SENSOR_ID), F.lit(False))),
    ]
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                    lambda x: x.isNotNull())


def daily_stats(resolved: DataFrame, key: str = "device_id") -> DataFrame:
    m, t = clean(F.col("soil_moisture")), clean(F.col("soil_temperature"))
    return (resolved.groupBy(key, F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count(F.when(missing(F.col("soil_moisture")), 1)).alias("missing_moisture"),
                 F.avg(m).alias("moisture_mean"), F.min(m).alias("moisture_min"),
                 F.max(m).alias("moisture_max"),
                 F.avg(t).alias("soil_temp_mean"), F.min(t).alias("soil_temp_min"),
                 F.max(t).alias("soil_temp_max")))


def lateness(readings: DataFrame, block: int | None = None) -> DataFrame:
    """Add ``lateness_s``: how far each row's ts lies behind the greatest ts of
    all rows that arrived before it (by seq), in seconds, never negative."""
    bucket = seq_bucket("seq") if block is None else seq_bucket("seq", block)
    rm = running_max_before(readings, [], ["seq"], "ts", "_ahead", bucket=bucket)
    behind = (F.unix_micros("_ahead") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    return rm.withColumn("lateness_s", F.greatest(F.coalesce(behind, F.lit(0.0)), F.lit(0.0))) \
        .drop("_ahead")
