"""What a zone's soil moisture does: its answer to watering, and its coming week.

A reading belongs to the sprinkler that its sensor was registered with at the time.  Only
values from 0 to 100 percent count.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainmill.operators.readings import MOISTURE_RANGE
from rainmill.operators.sequence import running_sums_before

#: Moisture as a decimal of 18 digits, so that sums over any number of readings are exact.
EXACT = "decimal(18,15)"
FORECAST_DAYS = 7


def zone_moisture(enriched: DataFrame) -> DataFrame:
    """(device_id, ts, moisture) per usable reading; device_id is the zone's sprinkler."""
    usable = F.col("mapped_sprinkler_id").isNotNull() & F.col("soil_moisture").between(*MOISTURE_RANGE)
    return enriched.where(usable).select(
        F.col("mapped_sprinkler_id").alias("device_id"), "ts", F.col("soil_moisture").alias("moisture"))


def irrigation_response(waterings: DataFrame, moisture: DataFrame, span: Column) -> DataFrame:
    """Mean moisture of the zone in the ``span`` before and after each watering.

    ``waterings`` holds device_id, start_time and end_time.  Running counts and sums per
    zone and day are read where a range starts, at each midnight in it and where it ends,
    so waterings may overlap and no reading is paired with any of them.
    """
    start, end = F.col("start_time"), F.col("end_time")

    def marks_of(side: str, since: Column, until: Column) -> Column:
        def mark(sign: int, day: Column, at: Column) -> Column:
            return F.struct(F.lit(side).alias("side"), F.lit(sign).alias("sign"), day.alias("day"), at.alias("at"))

        ends = F.transform(F.sequence(F.to_date(since), F.to_date(until)), lambda day: mark(
            1, day, F.least(until, F.date_add(day, 1).cast("timestamp"))))
        # A watering without a time keeps its row.
        return F.concat(F.array(mark(-1, F.to_date(since), since)), F.coalesce(ends, F.array()))

    marks = waterings.select("device_id", "start_time", "end_time", F.explode(F.concat(
        marks_of("before", start - span, start), marks_of("after", end, end + span))).alias("m")).select(
        "device_id", "start_time", "end_time", "m.*", F.lit(0).alias("is_reading"))
    readings = moisture.select("device_id", F.to_date("ts").alias("day"), F.col("ts").alias("at"),
                               F.lit(1).alias("is_reading"), F.col("moisture").cast(EXACT).alias("moisture"))
    # A mark comes before readings of its own instant: ranges include their start only.
    sums = running_sums_before(
        marks.unionByName(readings, allowMissingColumns=True), ["device_id", "day"], ["at", "is_reading"],
        {"count": F.col("is_reading").cast("long"), "total": F.coalesce("moisture", F.lit(0).cast(EXACT))},
        bucket="day")

    def between(side: str, value: str) -> Column:
        return F.sum(F.when(F.col("side") == side, F.col("sign") * F.col(value)))

    found = sums.where("is_reading = 0").groupBy("device_id", "start_time", "end_time").agg(
        between("before", "count").alias("readings_before"), between("after", "count").alias("readings_after"),
        between("before", "total").alias("_before"), between("after", "total").alias("_after"))

    def mean(side: str) -> Column:
        count = F.col(f"readings{side}")
        return F.when(count > 0, F.col(side).cast("double") / count).alias(f"moisture{side}")

    return found.select("device_id", "start_time", "end_time", "readings_before", "readings_after",
                        mean("_before"), mean("_after"))


FEATURES = ("last_day", "last_week", "all_days")


def moisture_history(moisture: DataFrame) -> DataFrame:
    """Per zone and day with readings its mean moisture, and the means up to that day of
    the day itself, of its week and of all readings."""
    daily = moisture.groupBy("device_id", F.to_date("ts").alias("day")).agg(
        F.sum("moisture").alias("total"), F.count(F.lit(1)).alias("count"))
    zone = Window.partitionBy("device_id").orderBy(F.unix_date("day"))

    def mean(window: Window) -> Column:
        return F.sum("total").over(window) / F.sum("count").over(window)

    return daily.select("device_id", "day", (F.col("total") / F.col("count")).alias("last_day"),
                        mean(zone.rangeBetween(-6, 0)).alias("last_week"),
                        mean(zone.rangeBetween(Window.unboundedPreceding, 0)).alias("all_days"))


def fit_forecast(history: DataFrame, days: int = FORECAST_DAYS, prior: float = 1e4) -> np.ndarray:
    """Weights of the three means, one row per number of days ahead.

    Least squares over every day of every zone whose later moisture is known.  Spark sums
    the products, a handful of numbers for each number of days ahead.  ``prior``
    pulls towards the mean of all days, which is what remains without any history.
    """
    ahead = history.select("device_id", *FEATURES, F.explode(F.sequence(F.lit(1), F.lit(days))).alias("ahead"),
                           "day").withColumn("day", F.date_add("day", F.col("ahead")))
    known = ahead.join(history.select("device_id", "day", F.col("last_day").alias("actual")),
                       ["device_id", "day"])
    terms = [(a, b) for a in FEATURES for b in (*FEATURES, "actual")]
    sums = known.groupBy("ahead").agg(*[F.sum(F.col(a) * F.col(b)).alias(f"{a}*{b}") for a, b in terms])
    by_ahead = {r["ahead"]: r for r in sums.collect()}
    usual = np.array([0.0, 0.0, 1.0])
    weights = []
    for n in range(1, days + 1):
        products = np.zeros((3, 4))
        if n in by_ahead:
            products += np.array([by_ahead[n][f"{a}*{b}"] for a, b in terms]).reshape(3, 4)
        weights.append(np.linalg.solve(products[:, :3] + prior * np.eye(3), products[:, 3] + prior * usual))
    return np.array(weights)


def forecast_moisture(moisture: DataFrame, as_of: str, days: int = FORECAST_DAYS) -> DataFrame:
    """Expected moisture per zone on each of the ``days`` from ``as_of`` (midnight) on.

    ``moisture`` must end before ``as_of``.  Each forecast weighs the zone's mean of its
    last day, last week and whole history.
    """
    history = moisture_history(moisture)
    weights = fit_forecast(history, days)
    newest = history.groupBy("device_id").agg(F.max(F.struct("day", *FEATURES)).alias("h"))
    rows = [F.struct(F.date_add(F.lit(as_of).cast("date"), n).alias("day"),
                     sum(F.lit(float(w)) * F.col(f"h.{f}") for w, f in zip(weights[n], FEATURES)).alias("value"))
            for n in range(days)]
    return newest.select("device_id", F.inline(F.array(*rows))).select(
        "device_id", "day", F.greatest(F.lit(0.0), F.least(F.lit(100.0), "value")).alias("moisture"))
