"""Device payload times: text 'yyyy-MM-dd HH:mm:ss', always UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEVICE_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def parse_device_time(text: Column) -> Column:
    """UTC timestamp of text in exactly 'yyyy-MM-dd HH:mm:ss', else null.

    ISO forms with 'T' or a zone, and impossible dates, give null.  The jobs
    run the session in UTC (``session.use_utc``), so the text reads as UTC.
    """
    return F.when(text.rlike(DEVICE_TIME),
                  F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))


def format_device_time(ts: Column) -> Column:
    """The device text form of a timestamp (the session runs in UTC)."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def seconds_between(start: Column, end: Column) -> Column:
    """end - start in seconds, as a double (microsecond exact)."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)
