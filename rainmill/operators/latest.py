"""Newest-row-per-key, last-write-wins resolution and validity periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainmill.operators.sequence import next_row


def greatest_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row that is greatest by ``order`` (left to right).

    An aggregate, not a window: Spark combines map-side, so a key with many
    rows never has to be gathered in one place before it is reduced.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      F.struct(*others).alias("_row"))
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col("_best._row").getField(c).alias(c) for c in others]) \
        .select(*df.columns)


def resolve_last_write(df: DataFrame, keys: Sequence[str] = ("device_id", "ts"),
                       seq: str = "seq") -> DataFrame:
    """Rows sharing ``keys`` are one stored item; the highest ``seq`` wins."""
    return greatest_per_group(df, list(keys), [seq])


def up_to(df: DataFrame, ts_col: str, as_of: Column | str) -> DataFrame:
    at = F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else as_of
    return df.where(F.col(ts_col) <= at)


def latest_as_of(df: DataFrame, as_of: str | None, key: str = "device_id",
                 ts_col: str = "ts", seq: str = "seq") -> DataFrame:
    """Each key's row in force at ``as_of``: greatest ts <= as_of, then seq."""
    rows = df if as_of is None else up_to(df, ts_col, as_of)
    return greatest_per_group(rows, [key], [ts_col, seq])


def validity_periods(resolved: DataFrame, keys: Sequence[str], start: str,
                     end_name: str = "valid_to", bucket: Column | None = None) -> DataFrame:
    """Turn resolved rows into [start, next start) periods per key.

    ``resolved`` must hold one row per (keys, start).  The newest period of a
    key has a null end.
    """
    nxt = next_row(resolved, list(keys), [start], [], bucket=bucket)
    return nxt.withColumnRenamed(f"next_{start}", end_name)


def in_period(at: Column, start: Column, end: Column) -> Column:
    """start <= at < end, with a null end meaning 'still in force'."""
    return (start <= at) & (end.isNull() | (at < end))
