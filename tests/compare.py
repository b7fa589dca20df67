"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ["soil_readings", "sensor_provisions", "sprinkler_states", "device_messages",
          "stream_batches", "weather_responses", "command_log", "things", "zone_maps", "command_deliveries",
          "sprinkler_flow_rates"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(base_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            import datetime as dt
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        return tuple(_norm_value(x) for x in list(v))
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm_value(v) for v in r) for r in rel.fetchall()]


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm_value(r[c]) for c in cols) for r in df.collect()]


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal as multisets (floats to 6 places), else a description."""
    s_cols, s_rows = rows_of_spark(spark_df)
    d_cols, d_rows = rows_of_duck(con, sql)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: {s_cols} vs {d_cols}"
    s_sorted = sorted(s_rows, key=_key)
    d_sorted = sorted(d_rows, key=_key)
    if s_sorted == d_sorted:
        return None
    s_set, d_set = {}, {}
    for r in s_sorted:
        s_set[r] = s_set.get(r, 0) + 1
    for r in d_sorted:
        d_set[r] = d_set.get(r, 0) + 1
    only_s = [r for r in s_set if s_set[r] != d_set.get(r, 0)][:limit]
    only_d = [r for r in d_set if d_set[r] != s_set.get(r, 0)][:limit]
    return (f"spark {len(s_rows)} rows, sql {len(d_rows)} rows\n"
            f"  spark-only: {only_s}\n  sql-only: {only_d}")
