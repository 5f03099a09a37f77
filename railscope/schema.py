"""The telemetry record layout: 55 text fields in fixed positions.

A raw record is one line of 55 pipe-separated fields.  Every stored column is
a string and a missing value is the empty string, never NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Record positions 0-54, in order.
TELEMETRY_FIELDS: tuple[str, ...] = (
    # 0-6 packet head
    "atp_type", "train_id", "train_num", "bureau", "via_bureau", "cross_day", "head_driver_id",
    # 7-17 ATP state
    "data_time", "speed", "level", "mileage", "braking", "emergency_brake_speed",
    "service_brake_speed", "run_distance", "direction", "line_id", "atp_error",
    # 18-26 balise
    "balise_id", "balise_mile", "balise_type", "balise_direction", "balise_line_id",
    "balise_bureau", "balise_num", "balise_station", "balise_error",
    # 27-35 signal
    "signal_id", "signal_name", "signal_station", "signal_mile", "signal_direction",
    "signal_line_id", "signal_longitude", "signal_latitude", "signal_error",
    # 36-43 next signal
    "next_signal_id", "next_signal_name", "next_signal_station", "next_signal_mile",
    "next_signal_direction", "next_signal_line_id", "next_signal_longitude", "next_signal_latitude",
    # 44-48 driver
    "driver_id", "driver_name", "driver_phone", "driver_option", "driver_validity",
    # 49-54 run and environment
    "run_direction", "uuid", "temperature", "road", "weather", "humidity",
)

FIELD_COUNT = len(TELEMETRY_FIELDS)
assert FIELD_COUNT == 55

TELEMETRY_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in TELEMETRY_FIELDS])

# Raw text tables: one row per landed line.
LINES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])

WIRE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), True),
    T.StructField("topic_partition", T.IntegerType(), True),
    T.StructField("msg_offset", T.LongType(), True),
    T.StructField("received_at", T.TimestampNTZType(), True),
    T.StructField("value", T.BinaryType(), True),
])
