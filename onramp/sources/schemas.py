"""Schemas of the raw events, the stored tables and the delivery tables."""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The tracker's seven-field event schema, as declared for JSON reads.
RAW_EVENT = StructType(
    [
        StructField("browser_version", StringType()),
        StructField("campaign", StringType()),
        StructField("channel", StringType()),
        StructField("device_type", StringType()),
        StructField("event", StringType()),
        StructField("initiator_id", LongType()),
        StructField("timestamp", TimestampType()),
    ]
)

USER_REGISTRATION = StructType(
    [
        StructField("event", StringType()),
        StructField("time", TimestampType()),
        StructField("initiator_id", LongType()),
        StructField("channel", StringType()),
        StructField("derived_tstamp_day", StringType()),
    ]
)

APP_LOADED = StructType(
    [
        StructField("event", StringType()),
        StructField("time", TimestampType()),
        StructField("initiator_id", LongType()),
        StructField("device_type", StringType()),
        StructField("derived_tstamp_day", StringType()),
    ]
)

# Split events of both kinds in one frame; `table_name` says which table.
SPLIT_EVENT = StructType(
    [
        StructField("table_name", StringType()),
        StructField("event", StringType()),
        StructField("time", TimestampType()),
        StructField("initiator_id", LongType()),
        StructField("channel", StringType()),
        StructField("device_type", StringType()),
        StructField("derived_tstamp_day", StringType()),
    ]
)

EVENT_LINES = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_number", IntegerType()),
        StructField("line", StringType()),
    ]
)

EVENT_FILES = StructType(
    [
        StructField("source_file", StringType()),
        StructField("delivered_at", TimestampType()),
        StructField("declared_lines", IntegerType()),
    ]
)

WEEKLY_SUMMARY = StructType(
    [
        StructField("registration_week", StringType()),
        StructField("total_registered", LongType()),
        StructField("total_converted", LongType()),
        StructField("conversion_rate", IntegerType()),
    ]
)

REGISTRATIONS = "user_registration"
APP_LOADS = "app_loaded"
# The attribute each stored table keeps besides event, time and id.
TABLE_ATTRIBUTE = {REGISTRATIONS: "channel", APP_LOADS: "device_type"}
