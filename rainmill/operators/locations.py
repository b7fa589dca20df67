"""Where devices are: repaired coordinates, and few places that are near all sensors."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainmill.operators.sequence import last_value_before
from rainmill.session import work_dir

EARTH_KM = 6371.0
#: Cells are so small that all places of one are within the radius of each other, so two
#: places within the radius are at most this many cells apart along each axis.
REACH = 2
CELL = ["cell_x", "cell_y", "cell_z"]


def _is_number(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value)


def repair_longitudes(states: DataFrame) -> DataFrame:
    """State rows with their true longitude and a ``status``; no row is lost or merged.

    A row that holds its latitude twice is damaged.  It gets the longitude that its
    sprinkler last had at this latitude in a sound row, or else the first one that it had
    there later ('repaired'), and keeps its own if there is neither ('unrepaired').
    Other rows, also those without coordinates, are 'sound'.
    """
    lat, lon = F.col("lat"), F.col("lon")
    located = _is_number(lat) & _is_number(lon)
    damaged = F.coalesce(located & (lat == lon), F.lit(False))
    marked = states.withColumns({
        "_damaged": damaged, "_sound_lon": F.when(located & (lat != lon), lon),
        # Ordered scans need a key; rows without a latitude share one and carry nothing.
        "_lat": F.coalesce(lat, F.lit(math.nan))})
    # At one instant sound rows come first, so damaged ones see them.
    carried = last_value_before(marked, ["device_id", "_lat"], ["ts", "_damaged", "seq"], "_sound_lon", "_last_lon")
    first = marked.where("_sound_lon IS NOT NULL").groupBy("device_id", "_lat").agg(
        F.min(F.struct("ts", "seq", "_sound_lon")).getField("_sound_lon").alias("_first_lon"))
    true_lon = F.coalesce("_last_lon", "_first_lon")
    status = F.when(~F.col("_damaged"), "sound").when(true_lon.isNull(), "unrepaired").otherwise("repaired")
    return carried.join(first, ["device_id", "_lat"], "left").withColumn("status", status).withColumn(
        "lon", F.when(F.col("status") == "repaired", true_lon).otherwise(lon)).select(*states.columns, "status")


def on_sphere(places: DataFrame, side: float) -> DataFrame:
    """Add the point x, y, z in km on the sphere and its cell of ``side`` km."""
    lat, lon = F.radians("lat"), F.radians("lon")
    at = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    points = places.withColumns({n: EARTH_KM * v for n, v in at.items()})
    return points.withColumns({f"cell_{n}": F.floor(F.col(n) / side) for n in at})


def _straight(a: str, b: str) -> Column:
    """Straight-line distance in km of two points."""
    return F.sqrt(sum((F.col(f"{a}.{n}") - F.col(f"{b}.{n}")) ** 2 for n in "xyz"))


def _around(places: DataFrame, name: str) -> DataFrame:
    """Each place as a struct ``name``, once for every cell that its radius may touch."""
    steps = F.array(*[F.lit(n) for n in range(-REACH, REACH + 1)])
    spread = places.select(F.struct(*places.columns).alias(name))
    for cell in CELL:
        spread = spread.withColumn("_step", F.explode(steps)).withColumn(
            cell, F.col(f"{name}.{cell}") + F.col("_step"))
    return spread.drop("_step")


def lookup_places(places: DataFrame, radius: float) -> DataFrame:
    """Assign each place (distinct lat, lon) a lookup place: lookup_lat, lookup_lon and
    distance_km.

    Lookup places are some of the given ones, more than ``radius`` km apart, and every place
    has one within the radius; it gets the nearest.  They are found in rounds.  Each cell
    puts forward one place that is not served yet; those that come first by a hash among
    all put forward within the radius are taken, and what they serve drops out.  A place is
    only compared with one place a cell, so crowded cells cost no more than their rows.
    """
    if not radius > 0:
        raise ValueError("radius must be greater than 0")
    # A millimetre more, so that rounding does not part places at exactly the radius.
    chord = 2 * EARTH_KM * math.sin(min(radius / (2 * EARTH_KM), math.pi / 2)) + 1e-6
    work_dir(places.sparkSession)
    points = on_sphere(places, chord / math.sqrt(3)).withColumn("turn", F.xxhash64("lat", "lon")).checkpoint()
    order = ["turn", "lat", "lon", "x", "y", "z", *CELL]
    waiting, taken = points, points.limit(0)
    while not waiting.isEmpty():
        first = waiting.groupBy(*CELL).agg(F.min(F.struct(*order)).alias("own"))
        beaten = first.join(_around(first.select("own.*"), "other"), CELL).where(
            (F.col("other") < F.col("own")) & (_straight("own", "other") <= chord)).select(*CELL).distinct()
        chosen = first.join(beaten, CELL, "left_anti").select("own.*").checkpoint()
        served = waiting.select(*CELL, F.struct(*order).alias("own")).join(_around(chosen, "other"), CELL).where(
            _straight("own", "other") <= chord).select("own.lat", "own.lon").distinct()
        waiting = waiting.join(served, ["lat", "lon"], "left_anti").checkpoint()
        taken = taken.unionByName(chosen)
    km = 2 * EARTH_KM * F.asin(F.least(_straight("own", "other") / (2 * EARTH_KM), F.lit(1.0)))
    pairs = points.select(*CELL, F.struct(*order).alias("own")).join(_around(taken, "other"), CELL).where(
        _straight("own", "other") <= chord)
    nearest = pairs.groupBy("own.lat", "own.lon").agg(F.min(F.struct(
        km.alias("distance_km"), F.col("other.lat").alias("lookup_lat"),
        F.col("other.lon").alias("lookup_lon"))).alias("best"))
    return nearest.select("lat", "lon", "best.lookup_lat", "best.lookup_lon", "best.distance_km")
