"""Water-usage jobs over the sprinkler state log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainmill.operators import usage as U
from rainmill.operators.weather import attach_weather, weather_periods
from rainmill.plans._common import output_dir, tables
from rainmill.plans.registry import registered_readings
from rainmill.session import work_dir
from rainmill.sources.versions import publish, read_published

REPORT_AS_OF = "2026-10-31 00:00:00"
REPORT_DAYS = 30


def _states(spark: SparkSession, base_dir: str) -> DataFrame:
    (states,) = tables(spark, base_dir, "sprinkler_states")
    return states


def on_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """ON intervals over the whole state history; running ones stay open."""
    return U.on_intervals(_states(spark, base_dir))


def usage_intervals(spark: SparkSession, base_dir: str, as_of: str = REPORT_AS_OF,
                    days: int = REPORT_DAYS) -> DataFrame:
    """Intervals of the report window, running ones closed at ``as_of``."""
    return U.usage_intervals(_states(spark, base_dir), as_of, days)


def usage_totals(spark: SparkSession, base_dir: str, as_of: str = REPORT_AS_OF,
                 days: int = REPORT_DAYS) -> DataFrame:
    """ON seconds per sprinkler and location over the report window."""
    return U.usage_totals(usage_intervals(spark, base_dir, as_of, days))


def sprinkler_water_volume(spark: SparkSession, base_dir: str, as_of: str = REPORT_AS_OF,
                           days: int = REPORT_DAYS) -> DataFrame:
    """Litres per sprinkler and location over the report window, by measured flow rates."""
    (rates,) = tables(spark, base_dir, "sprinkler_flow_rates")
    return U.water_volume(usage_intervals(spark, base_dir, as_of, days), rates, as_of)


def usage_extremes(spark: SparkSession, base_dir: str, as_of: str = REPORT_AS_OF,
                   days: int = REPORT_DAYS) -> DataFrame:
    """The single shortest and longest interval of the report window."""
    return U.usage_extremes(usage_intervals(spark, base_dir, as_of, days))


def usage_ranking(spark: SparkSession, base_dir: str, as_of: str = REPORT_AS_OF,
                  days: int = REPORT_DAYS) -> DataFrame:
    """Totals from least to most, labelled for the usage chart."""
    return U.usage_ranking(usage_totals(spark, base_dir, as_of, days))


def daily_usage_by_sprinkler(spark: SparkSession, base_dir: str, as_of: str = REPORT_AS_OF,
                             days: int = REPORT_DAYS) -> DataFrame:
    """ON seconds per sprinkler and UTC day of the report window."""
    return U.daily_usage(usage_intervals(spark, base_dir, as_of, days))


def water_use_vs_conditions(spark: SparkSession, base_dir: str, as_of: str = REPORT_AS_OF,
                            days: int = REPORT_DAYS) -> DataFrame:
    """Each sprinkler's daily ON time beside its zone's soil and weather over the report
    window, which shows whether irrigation follows need."""
    readings, prov, weather = tables(spark, base_dir, "soil_readings", "sensor_provisions", "weather_responses")
    registered = registered_readings(U.window_rows(readings, as_of, days), prov)
    zones = registered.where("mapped_sprinkler_id IS NOT NULL").select(
        F.col("mapped_sprinkler_id").alias("device_id"), "ts", "soil_moisture", "soil_temperature", "lat", "lon")
    conditions = attach_weather(zones, weather_periods(weather), F.col("ts"), until=F.lit(as_of).cast("timestamp"))
    return U.use_beside_conditions(daily_usage_by_sprinkler(spark, base_dir, as_of, days), conditions)


def sprinkler_switch_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Starts, closed runs, longest run and short runs per sprinkler and day."""
    return U.switch_counts(U.on_intervals(_states(spark, base_dir)))


def usage_report(spark: SparkSession, base_dir: str, as_of: str = REPORT_AS_OF,
                 days: int = REPORT_DAYS, out_dir: str | None = None,
                 report_dir: str | None = None) -> DataFrame:
    """The thirty-day usage report.

    Writes the intervals, totals and extremes (with the two summary lines)
    under ``out_dir``, publishes the chart data to ``report_dir`` in place of
    the previous report, and returns the chart data.  Without ``report_dir`` the
    report goes to ``usage_report`` in the shared working folder, always the same
    place.  Read it with ``sources.read_published``.
    """
    out = output_dir(spark, out_dir, "usage_report")
    intervals = usage_intervals(spark, base_dir, as_of, days)
    intervals.write.parquet(f"{out}/intervals")
    stored = spark.read.parquet(f"{out}/intervals")
    totals = U.usage_totals(stored)
    totals.write.parquet(f"{out}/totals")
    extremes = U.usage_extremes(stored)
    extremes.join(U.summary_lines(extremes), "kind") \
        .write.parquet(f"{out}/extremes")
    ranking = U.usage_ranking(spark.read.parquet(f"{out}/totals"))
    report = publish(ranking, report_dir or f"{work_dir(spark)}/rainmill/usage_report")
    return read_published(spark, report).select("rank", "label", "device_id", "lat", "lon", "sp_on_duration")
