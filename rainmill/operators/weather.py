"""Weather lookups: provider responses turned into temperature and humidity.

A failed lookup (any ``cod`` other than the JSON number 200, or a broken body)
becomes 0 °F and 0 % humidity, which pulls a zone's score towards OFF; the
``weather_ok`` flag keeps failures visible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainmill.functions.json import json_number, with_json
from rainmill.operators.latest import greatest_per_group, validity_periods
from rainmill.operators.sequence import attach_in_force


def parse_responses(weather: DataFrame) -> DataFrame:
    """Add cod, weather_ok, temperature and humidity parsed from ``body``."""
    parsed = with_json(weather, "body", "_v")
    v = F.col("_v")
    cod = json_number(v, "cod")
    temp = json_number(v, "main.temp")
    hum = json_number(v, "main.humidity")
    ok200 = F.coalesce(cod == 200, F.lit(False))
    ok = ok200 & temp.isNotNull() & hum.isNotNull()
    return parsed.select(
        *weather.columns,
        cod.try_cast("int").alias("cod"),
        ok.alias("weather_ok"),
        F.when(ok200, temp).otherwise(F.lit(0.0)).alias("temperature"),
        F.when(ok200, hum).otherwise(F.lit(0.0)).alias("humidity"),
    )


def weather_in_force(weather: DataFrame, as_of: str) -> DataFrame:
    """Per location, the newest response fetched at or before ``as_of``."""
    rows = weather.where(F.col("fetched_at") <= F.lit(as_of).cast("timestamp"))
    latest = greatest_per_group(rows, ["lat", "lon"], ["fetched_at", "body"])
    return parse_responses(latest)


def weather_periods(weather: DataFrame) -> DataFrame:
    """Per location, [fetched_at, next fetched_at) periods of parsed weather.

    Responses fetched in the same instant resolve to the greatest body.
    """
    resolved = greatest_per_group(weather, ["lat", "lon", "fetched_at"], ["body"])
    periods = validity_periods(resolved, ["lat", "lon"], "fetched_at", "valid_to")
    return parse_responses(periods)


def attach_weather(points: DataFrame, periods: DataFrame, at: Column,
                   lat: str = "lat", lon: str = "lon", until: Column | None = None,
                   day: str | None = None) -> DataFrame:
    """Attach the weather in force at ``at`` for each point's location.

    No point is lost: a location with no response, or a null coordinate, gets
    0 and 0 and ``weather_ok`` false.  ``until``, ``day``: see ``attach_in_force``.
    """
    found = attach_in_force(points, periods, {lat: "lat", lon: "lon"}, at, "fetched_at",
                            ["temperature", "humidity", "weather_ok"], "_weather", "valid_to", until, day)
    known = F.col("_weather").isNotNull()
    return found.select(
        *points.columns,
        F.when(known, F.col("_weather.temperature")).otherwise(F.lit(0.0)).alias("temperature"),
        F.when(known, F.col("_weather.humidity")).otherwise(F.lit(0.0)).alias("humidity"),
        F.coalesce("_weather.weather_ok", F.lit(False)).alias("weather_ok"),
    )


def split_by_weather(stays: DataFrame, periods: DataFrame, until: Column) -> DataFrame:
    """Split ``stays`` wherever the weather at their location changes, and attach it.

    ``stays`` holds lat, lon, valid_from and valid_to, once per UTC date ``_day`` that the
    stay covers up to ``until``.  No stay is lost: before the first response of a location,
    or with a null coordinate, the weather is 0 and 0 and ``weather_ok`` false.
    """
    found = periods.select(F.col("lat").alias("_lat"), F.col("lon").alias("_lon"),
                           F.col("fetched_at").alias("_since"), F.col("valid_to").alias("_until"),
                           "temperature", "humidity", "weather_ok").dropna(subset=["_lat", "_lon", "_since"])
    # The part of a location's first day that precedes its first response.
    unknown = found.groupBy("_lat", "_lon").agg(F.min("_since").alias("_until")).select(
        "_lat", "_lon", F.date_trunc("day", "_until").alias("_since"), "_until",
        F.lit(0.0).alias("temperature"), F.lit(0.0).alias("humidity"), F.lit(False).alias("weather_ok"))
    by_day = found.unionByName(unknown).where(F.col("_since") <= until).select(
        "*", F.explode(F.sequence(F.to_date("_since"), F.to_date(F.least("_until", until)))).alias("_weather_day"))
    overlap = ((F.col("valid_to").isNull() | (F.col("_since") < F.col("valid_to")))
               & (F.col("_until").isNull() | (F.col("valid_from") < F.col("_until"))))
    parts = stays.join(by_day.hint("merge"), (F.col("lat") == F.col("_lat")) & (F.col("lon") == F.col("_lon"))
                       & (F.col("_day") == F.col("_weather_day")) & overlap, "left")
    others = [c for c in stays.columns if c not in ("valid_from", "valid_to")]
    return parts.select(*others, F.greatest("valid_from", "_since").alias("valid_from"),
                        F.least("valid_to", "_until").alias("valid_to"),
                        *[F.when(F.col("_since").isNull(), 0.0).otherwise(F.col(c)).alias(c)
                          for c in ("temperature", "humidity")],
                        F.coalesce("weather_ok", F.lit(False)).alias("weather_ok"))


def failure_rate(weather: DataFrame) -> DataFrame:
    """Per location: responses, failures, ratio, last success and failure time."""
    parsed = parse_responses(weather.dropDuplicates())
    return parsed.groupBy("lat", "lon").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(~F.col("weather_ok"), 1)).alias("failures"),
        F.max(F.when(F.col("weather_ok"), F.col("fetched_at"))).alias("last_ok"),
        F.max(F.when(~F.col("weather_ok"), F.col("fetched_at"))).alias("last_failure"),
    ).select("lat", "lon", "responses", "failures",
             (F.col("failures") / F.col("responses")).alias("failure_ratio"),
             "last_ok", "last_failure")


def fetch_weather(coords: DataFrame, fetch, fetched_at: str) -> DataFrame:
    """Call a weather provider once per distinct location, in parallel tasks.

    ``fetch(lat, lon) -> str`` returns the provider's JSON body; it runs inside
    ``mapInPandas`` over batches of locations, so the request rate follows the
    number of partitions.  The result has the stored responses' columns;
    write it once per cycle and read it back, because a retried task would
    call the provider again and live weather is not repeatable.
    """
    import pandas as pd

    def call(batches):
        for pdf in batches:
            bodies = [fetch(float(a), float(b)) for a, b in zip(pdf["lat"], pdf["lon"])]
            yield pd.DataFrame({"lat": pdf["lat"], "lon": pdf["lon"],
                                "fetched_at": pd.Timestamp(fetched_at), "body": bodies})

    places = coords.select("lat", "lon").where("lat IS NOT NULL AND lon IS NOT NULL").distinct()
    return places.mapInPandas(call, "lat double, lon double, fetched_at timestamp, body string")
