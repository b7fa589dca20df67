"""Declared schemas of the stored tables and of the typed tables we write."""

from pyspark.sql.types import (
    ArrayType, BooleanType, DoubleType, LongType, StringType, StructField,
    StructType, TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


KINESIS_RECORD = _schema(
    ("eventID", StringType()),
    ("eventSource", StringType()),
    ("kinesis", _schema(
        ("partitionKey", StringType()),
        ("sequenceNumber", StringType()),
        ("data", StringType()),
        ("approximateArrivalTimestamp", DoubleType()),
    )),
)

TABLES: dict[str, StructType] = {
    # stored soil readings, appended (not keyed): redeliveries and rewrites
    "soil_readings": _schema(
        ("seq", LongType()), ("device_id", StringType()), ("type", StringType()),
        ("ts", TimestampType()), ("soil_moisture", DoubleType()),
        ("soil_temperature", DoubleType())),
    # sensor registrations; the newest row per device is in force
    "sensor_provisions": _schema(
        ("seq", LongType()), ("device_id", StringType()), ("type", StringType()),
        ("ts", TimestampType()), ("lat", DoubleType()), ("lon", DoubleType()),
        ("mapped_sprinkler_id", StringType())),
    # sprinkler state log: provisioning rows and controller rows
    "sprinkler_states": _schema(
        ("seq", LongType()), ("device_id", StringType()), ("type", StringType()),
        ("ts", TimestampType()), ("lat", DoubleType()), ("lon", DoubleType()),
        ("sprinkler_state", StringType())),
    # raw broker traffic
    "device_messages": _schema(
        ("seq", LongType()), ("received_at", TimestampType()), ("topic", StringType()),
        ("client_id", StringType()), ("payload", StringType())),
    # stream deliveries handed to the controller
    "stream_batches": _schema(
        ("batch_id", LongType()), ("invoked_at", TimestampType()),
        ("records", ArrayType(KINESIS_RECORD))),
    # weather provider responses per location
    "weather_responses": _schema(
        ("lat", DoubleType()), ("lon", DoubleType()), ("fetched_at", TimestampType()),
        ("body", StringType())),
    # messages seen on sprinkler command topics
    "command_log": _schema(
        ("seq", LongType()), ("received_at", TimestampType()), ("topic", StringType()),
        ("payload", StringType())),
    # commands as the broker delivered them, stamped with the state row they belong to
    "command_deliveries": _schema(
        ("seq", LongType()), ("received_at", TimestampType()), ("topic", StringType()),
        ("payload", StringType())),
    # measured valve flow rates; a rate holds until the sprinkler's next one
    "sprinkler_flow_rates": _schema(
        ("seq", LongType()), ("device_id", StringType()), ("valid_from", TimestampType()),
        ("litres_per_second", DoubleType())),
    # device registry listing
    "things": _schema(
        ("thing_name", StringType()), ("thing_type_name", StringType()),
        ("created_at", TimestampType())),
    # saved sprinkler-to-sensors map versions
    "zone_maps": _schema(
        ("version_id", LongType()), ("saved_at", TimestampType()),
        ("ss_sp_map", StringType())),
}

INTERVALS = _schema(
    ("device_id", StringType()), ("start_time", TimestampType()),
    ("prev_state", StringType()), ("lat", DoubleType()), ("lon", DoubleType()),
    ("end_time", TimestampType()), ("current_state", StringType()),
    ("sp_on_duration", DoubleType()), ("is_open", BooleanType()))
