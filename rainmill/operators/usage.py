"""Sprinkler ON intervals and water-usage figures from the state log.

Per sprinkler in time order, a row whose state is not exactly 'OFF' opens an
interval when none is open and the next 'OFF' row closes it.  Rows in
between change nothing, and 'OFF' rows with nothing open are ignored.  The
opening row gives start_time, prev_state and the coordinates; the closing row
gives end_time and current_state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainmill.functions.text import short_decimal
from rainmill.functions.time import seconds_between
from rainmill.operators.latest import resolve_last_write
from rainmill.operators.sequence import (
    attach_in_force, global_rank, next_row, previous_row, running_sums_before,
)

DAY_SECONDS = 86_400


def window_rows(states: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    """State rows with as_of - days <= ts <= as_of (pushed into the scan)."""
    end = F.lit(as_of).cast("timestamp")
    start = end - F.make_dt_interval(F.lit(days))
    return states.where((F.col("ts") >= start) & (F.col("ts") <= end))


def on_intervals(states: DataFrame) -> DataFrame:
    """ON intervals of a state log; still-running ones are open (null end)."""
    needed = states.select("device_id", "ts", "seq", "lat", "lon", "sprinkler_state")
    rows = resolve_last_write(needed).select(
        "device_id", "ts", "seq", "lat", "lon", "sprinkler_state",
        F.coalesce(F.col("sprinkler_state") != "OFF", F.lit(True)).alias("is_on"))
    with_prev = previous_row(rows, ["device_id"], ["ts"], ["is_on"], keep_bucket=True)
    changes = with_prev.where(
        F.col("is_on") != F.coalesce(F.col("prev_is_on"), F.lit(False))) \
        .drop("prev_ts", "prev_is_on")
    # The change rows keep their (device, hour) slices: no second shuffle.
    paired = next_row(changes, ["device_id"], ["ts"], ["sprinkler_state"], bucket="_bucket")
    opened = paired.where("is_on")
    return opened.select(
        "device_id",
        F.col("ts").alias("start_time"),
        F.col("sprinkler_state").alias("prev_state"),
        "lat", "lon",
        F.col("next_ts").alias("end_time"),
        F.col("next_sprinkler_state").alias("current_state"),
        seconds_between(F.col("ts"), F.col("next_ts")).alias("sp_on_duration"),
        F.col("next_ts").isNull().alias("is_open"))


def close_open(intervals: DataFrame, as_of: str) -> DataFrame:
    """End still-running intervals at ``as_of`` with current_state 'OFF'."""
    end = F.lit(as_of).cast("timestamp")
    end_time = F.coalesce(F.col("end_time"), end)
    return intervals.select(
        "device_id", "start_time", "prev_state", "lat", "lon",
        end_time.alias("end_time"),
        F.coalesce(F.col("current_state"), F.lit("OFF")).alias("current_state"),
        seconds_between(F.col("start_time"), end_time).alias("sp_on_duration"),
        "is_open")


def usage_intervals(states: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    """Intervals of the report window, open ones closed at ``as_of``.

    The time filter runs first, so an interval begun before the window starts
    at its first ON row inside it.
    """
    return close_open(on_intervals(window_rows(states, as_of, days)), as_of)


def usage_totals(intervals: DataFrame) -> DataFrame:
    """Summed ON seconds per sprinkler and location it ran at."""
    return intervals.groupBy("device_id", "lat", "lon") \
        .agg(F.sum("sp_on_duration").alias("sp_on_duration"))


def usage_extremes(intervals: DataFrame) -> DataFrame:
    """The single shortest and single longest interval ('lowest', 'highest').

    Ties go to the interval first by is_open (closed first), end_time,
    start_time, device_id.  Computed as two global min/max aggregates, each a
    partial aggregate per task plus a one-row merge.
    """
    cols = ["device_id", "lat", "lon", "sp_on_duration", "start_time", "is_open"]
    tie = [F.col("is_open"), F.col("end_time"), F.col("start_time"), F.col("device_id")]
    row = F.struct(*[F.col(c) for c in cols]).alias("r")
    low = F.min(F.struct(F.col("sp_on_duration").alias("k"), *[t.alias(f"t{i}") for i, t in enumerate(tie)], row))
    # For the highest, negate the duration so that a minimum applies the same tie order.
    high = F.min(F.struct((-F.col("sp_on_duration")).alias("k"),
                          *[t.alias(f"t{i}") for i, t in enumerate(tie)], row))
    agg = intervals.agg(low.alias("lowest"), high.alias("highest"))
    both = agg.select(F.explode(F.array(
        F.struct(F.lit("lowest").alias("kind"), F.col("lowest.r").alias("r")),
        F.struct(F.lit("highest").alias("kind"), F.col("highest.r").alias("r")))).alias("x"))
    return both.where(F.col("x.r").isNotNull()).select(
        F.col("x.kind").alias("kind"), *[F.col(f"x.r.{c}").alias(c) for c in cols])


def metered_periods(flow_rates: DataFrame) -> DataFrame:
    """Validity periods of measured flow rates, each with what a sprinkler that never
    stops would have used before it: ``litres_before``, and ``known_before``, the
    microseconds with a known rate."""
    resolved = resolve_last_write(flow_rates, ("device_id", "valid_from"))
    periods = next_row(resolved, ["device_id"], ["valid_from"], [])
    rate = F.when(~F.isnan("litres_per_second"), F.col("litres_per_second"))
    lasted = F.unix_micros("next_valid_from") - F.unix_micros("valid_from")
    periods = periods.select("device_id", "valid_from", F.col("next_valid_from").alias("valid_to"),
                             rate.alias("rate"), F.when(rate.isNotNull(), lasted).alias("known"))
    return running_sums_before(periods, ["device_id"], ["valid_from"], {
        "litres_before": F.col("rate") * F.col("known") / 1e6, "known_before": F.col("known")})


def water_volume(intervals: DataFrame, flow_rates: DataFrame, as_of: str) -> DataFrame:
    """Litres and unmetered ON seconds per sprinkler and location.

    Running totals of the flow are read at the start and the end of each interval, so an
    interval may span any number of rates.  ON time before a sprinkler's first rate, or
    while its rate is null or NaN, is unmetered; without any metered time, litres is null.
    """
    until = F.lit(as_of).cast("timestamp")
    values = ["valid_from", "rate", "litres_before", "known_before"]
    periods = metered_periods(flow_rates)
    read = intervals
    for end in ("start", "end"):
        read = attach_in_force(read, periods, {"device_id": "device_id"}, F.col(f"{end}_time"),
                               "valid_from", values, f"_{end}", "valid_to", until)

    def since(end: str, start: Column) -> Column:
        """Microseconds of known rate from ``start`` to an end of the interval."""
        known = F.col(f"_{end}.rate").isNotNull()
        return F.when(known, F.unix_micros(f"{end}_time") - F.unix_micros(start)).otherwise(0)

    def total(end: str) -> tuple[Column, Column]:
        before = since(end, F.col(f"_{end}.valid_from"))
        litres = F.coalesce(F.col(f"_{end}.rate"), F.lit(0.0)) * before / 1e6
        return (F.coalesce(F.col(f"_{end}.litres_before") + litres, F.lit(0.0)),
                F.coalesce(F.col(f"_{end}.known_before") + before, F.lit(0)))

    (litres_start, known_start), (litres_end, known_end) = total("start"), total("end")
    # Within one period the product is exact, and most intervals lie within one.
    single = F.col("_start.valid_from") == F.col("_end.valid_from")
    litres = F.when(single, F.col("_end.rate") * since("end", F.col("start_time")) / 1e6) \
        .otherwise(litres_end - litres_start)
    known = known_end - known_start
    lasted = F.unix_micros("end_time") - F.unix_micros("start_time")
    return read.select("device_id", "lat", "lon", F.when(known > 0, litres).alias("litres"),
                       (lasted - known).alias("unmetered")) \
        .groupBy("device_id", "lat", "lon") \
        .agg(F.sum("litres").alias("litres"), (F.sum("unmetered") / 1e6).alias("unmetered_seconds"))


def bar_label(device_id: Column, lat: Column, lon: Column) -> Column:
    """Chart label '<id>:<lat>,\\n<lon>' with coordinates rounded to 4 places."""
    return F.concat(device_id, F.lit(":"), short_decimal(lat), F.lit(",\n"),
                    short_decimal(lon))


def usage_ranking(totals: DataFrame) -> DataFrame:
    """Totals from least to most with chart labels; the duration stays numeric.

    The ranking is a range-partitioned global sort, numbered per partition
    plus an offset, so no single task holds every total.
    """
    ranked = global_rank(totals, ["sp_on_duration", "device_id", "lat", "lon"])
    return ranked.select(
        "rank",
        bar_label(F.col("device_id"), F.col("lat"), F.col("lon")).alias("label"),
        "device_id", "lat", "lon", "sp_on_duration")


def summary_lines(extremes: DataFrame) -> DataFrame:
    """The report's two sentences on the lowest and highest interval."""
    text = F.format_string(
        "%s consumption of water was by sprinkler %s at latitude %s and longitude %s: %s seconds",
        F.when(F.col("kind") == "lowest", "Lowest").otherwise("Highest"),
        F.col("device_id"), F.col("lat").cast("string"), F.col("lon").cast("string"),
        F.format_string("%.1f", F.col("sp_on_duration")))
    return extremes.select("kind", text.alias("line"))


def daily_usage(intervals: DataFrame) -> DataFrame:
    """ON seconds per sprinkler and UTC day, intervals cut at midnights."""
    days = intervals.select(
        "device_id", "start_time", "end_time",
        F.explode(F.sequence(F.to_date("start_time"), F.to_date("end_time"))).alias("day"))
    day_start = F.to_timestamp(F.col("day"))
    day_end = F.to_timestamp(F.date_add(F.col("day"), 1))
    lo = F.greatest(F.col("start_time"), day_start)
    hi = F.least(F.col("end_time"), day_end)
    pieces = days.select("device_id", "day", seconds_between(lo, hi).alias("secs"))
    return (pieces.where(F.col("secs") > 0)
            .groupBy("device_id", "day")
            .agg(F.sum("secs").alias("on_seconds"), F.count(F.lit(1)).alias("intervals")))


def use_beside_conditions(usage: DataFrame, readings: DataFrame) -> DataFrame:
    """ON time per sprinkler and UTC day beside the zone's soil and weather of that day.

    ``usage`` is the result of ``daily_usage``; ``readings`` holds device_id (the zone's
    sprinkler), ts, the soil values and the columns of ``attach_weather``.  A day with only
    one of the two gets 0 seconds, or 0 readings and null means.  Means skip null and NaN.
    """
    means = {"moisture_mean": "soil_moisture", "soil_temp_mean": "soil_temperature",
             "air_temp_mean": "temperature", "humidity_mean": "humidity"}
    # A failed lookup reads 0 and 0; a successful one that lacks a value leaves it null.
    failed = ~F.col("weather_ok") & F.col("temperature").isNotNull() & F.col("humidity").isNotNull()
    conditions = readings.groupBy("device_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(failed).alias("weather_failed"),
        *[F.avg(F.when(~F.isnan(c), F.col(c))).alias(n) for n, c in means.items()])
    both = usage.select("device_id", "day", "on_seconds").join(conditions, ["device_id", "day"], "full")
    return both.fillna(0, ["on_seconds", "readings", "weather_failed"]).select(
        "device_id", "day", "on_seconds", "readings", "weather_failed", *means)


def switch_counts(intervals: DataFrame, short_seconds: float = 300.0) -> DataFrame:
    """Per sprinkler and start day: starts, closed ones, longest, short runs."""
    closed = ~F.col("is_open")
    return (intervals.groupBy("device_id", F.to_date("start_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("starts"),
                 F.count(F.when(closed, 1)).alias("closed"),
                 F.max(F.when(closed, F.col("sp_on_duration"))).alias("longest_seconds"),
                 F.count(F.when(closed & (F.col("sp_on_duration") < short_seconds), 1))
                 .alias("short_runs")))
