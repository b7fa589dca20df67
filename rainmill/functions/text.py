"""Device ids, topics and number labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Topic layout of the broker.
READING_TOPIC_ROOT = "iot_data/agri/soil_sensor"
SENSOR_PROVISION_TOPIC = "iot_data/agri/ss/provision"
SPRINKLER_PROVISION_TOPIC = "iot_data/agri/sp/provision"
COMMAND_TOPIC_PREFIX = "iot_command/agri/sprinkler/zone_"
READING_TOPIC_PREFIX = "iot_data/agri/soil_sensor/zone_"


def id_suffix(col: Column | str) -> Column:
    """Text after the last '_' (the zone number of SS_<n>, SP_<n>, zone_<n>)."""
    col = F.col(col) if isinstance(col, str) else col
    return F.substring_index(col, "_", -1)


def numeric_suffix(col: Column | str) -> Column:
    """The id suffix as a number when it is all ASCII digits, else null."""
    suffix = id_suffix(col)
    return F.when(suffix.rlike(r"^[0-9]+\z"), suffix.try_cast("decimal(38,0)"))


def is_reading_topic(topic: Column | str) -> Column:
    """The reading topic tree: the root itself or any level below it."""
    topic = F.col(topic) if isinstance(topic, str) else topic
    return (topic == READING_TOPIC_ROOT) | topic.startswith(READING_TOPIC_ROOT + "/")


def command_topic(device_id: Column | str) -> Column:
    return F.concat(F.lit(COMMAND_TOPIC_PREFIX), id_suffix(device_id))


def short_decimal(value: Column | str, places: int = 4) -> Column:
    """Shortest plain decimal text of a value rounded half-to-even.

    51.4829871234 -> '51.483', -5 -> '-5.0'; never an exponent.
    """
    value = F.col(value) if isinstance(value, str) else value
    fixed = F.format_string(f"%.{places}f", F.bround(value, places))
    trimmed = F.regexp_replace(fixed, r"0+$", "")
    return F.when(value.isNull(), None).otherwise(
        F.regexp_replace(trimmed, r"\.$", ".0"))
