"""Keyed storage on plain Parquet: append now, resolve on read.

Parquet has no MERGE, so an upsert appends rows carrying a ``seq`` and
readers resolve each (device_id, ts) key to its highest ``seq``.  Compaction
writes the resolved view to a new folder, never over the one being read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainmill.operators.latest import greatest_per_group, resolve_last_write


def append_rows(rows: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Upsert by appending; a later row with the same key wins on read."""
    writer = rows.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_resolved(spark: SparkSession, path: str, keys: tuple[str, ...] = ("device_id", "ts"),
                  seq: str = "seq") -> DataFrame:
    """The stored items of an appended table: one row per key, highest seq."""
    return resolve_last_write(spark.read.parquet(path), keys, seq)


def write_by_day(rows: DataFrame, path: str, ts_col: str = "ts") -> str:
    """Write rows in a folder per UTC day, in order of time, for ``read_days``.

    Time ranges fill the files evenly, so a busy day spreads over several, and the
    order inside a file lets a scan skip what lies outside its range.
    """
    (rows.withColumn("day", F.to_date(ts_col)).repartitionByRange("day", ts_col)
     .sortWithinPartitions("day", ts_col).write.partitionBy("day").parquet(path))
    return path


def read_days(spark: SparkSession, path: str, start: str | None = None, end: str | None = None,
              ts_col: str = "ts") -> DataFrame:
    """Rows written by ``write_by_day`` with start <= ts <= end, or ts = start with no end;
    all rows without ``start``.  Only the folders of the days in question are read."""
    rows = spark.read.parquet(path)
    if start is not None:
        days = [F.to_date(F.lit(t).cast("timestamp")) for t in (start, end or start)]
        rows = scan_time_range(rows.where(F.col("day").between(*days)), start, end, ts_col)
    return rows.drop("day")


def scan_time_range(df: DataFrame, start: str, end: str | None = None, ts_col: str = "ts",
                    latest: bool = False, key: str = "device_id", seq: str = "seq") -> DataFrame:
    """Rows with start <= ts <= end (both inclusive), or ts == start with no end.

    With ``latest`` only each key's newest row in the range is kept.  The
    bounds are literals, so the filter reaches the Parquet scan.
    """
    lo = F.lit(start).cast("timestamp")
    cond: Column = (F.col(ts_col) == lo) if end is None else \
        F.col(ts_col).between(lo, F.lit(end).cast("timestamp"))
    rows = df.where(cond)
    return greatest_per_group(rows, [key], [ts_col, seq]) if latest else rows
