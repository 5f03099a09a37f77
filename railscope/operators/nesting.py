"""Flat string records to typed nested groups.

Empty text becomes NULL (unset) and numbers are parsed into their wire
types; a value that does not parse is also unset.  ``level`` stays text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Group name -> [(field name in the group, telemetry column, type)].
GROUPS: dict[str, list[tuple[str, str, str]]] = {
    "head": [("atp_type", "atp_type", "string"), ("train_id", "train_id", "int"),
             ("train_num", "train_num", "string"), ("bureau", "bureau", "string"),
             ("via_bureau", "via_bureau", "string"), ("cross_day", "cross_day", "boolean"),
             ("driver_id", "head_driver_id", "string")],
    "atp": [("data_time", "data_time", "string"), ("speed", "speed", "int"), ("level", "level", "string"),
            ("mileage", "mileage", "int"), ("braking", "braking", "int"),
            ("emergency_brake_speed", "emergency_brake_speed", "int"),
            ("service_brake_speed", "service_brake_speed", "int"), ("run_distance", "run_distance", "int"),
            ("direction", "direction", "int"), ("line_id", "line_id", "int"), ("error", "atp_error", "string")],
    "balise": [("balise_id", "balise_id", "int"), ("mile", "balise_mile", "int"), ("type", "balise_type", "string"),
               ("direction", "balise_direction", "int"), ("line_id", "balise_line_id", "int"),
               ("bureau", "balise_bureau", "string"), ("num", "balise_num", "string"),
               ("station", "balise_station", "string"), ("error", "balise_error", "string")],
    "signal": [("signal_id", "signal_id", "int"), ("name", "signal_name", "string"),
               ("station", "signal_station", "string"), ("mile", "signal_mile", "int"),
               ("direction", "signal_direction", "int"), ("line_id", "signal_line_id", "int"),
               ("longitude", "signal_longitude", "float"), ("latitude", "signal_latitude", "float"),
               ("error", "signal_error", "string")],
    "next_signal": [("signal_id", "next_signal_id", "int"), ("name", "next_signal_name", "string"),
                    ("station", "next_signal_station", "string"), ("mile", "next_signal_mile", "int"),
                    ("direction", "next_signal_direction", "int"), ("line_id", "next_signal_line_id", "int"),
                    ("longitude", "next_signal_longitude", "float"), ("latitude", "next_signal_latitude", "float")],
    "driver": [("driver_id", "driver_id", "string"), ("name", "driver_name", "string"),
               ("phone", "driver_phone", "string"), ("option", "driver_option", "string"),
               ("validity", "driver_validity", "string")],
    "run": [("run_direction", "run_direction", "int"), ("uuid", "uuid", "string"),
            ("temperature", "temperature", "int"), ("road", "road", "string"), ("weather", "weather", "string"),
            ("humidity", "humidity", "int")],
}


def _typed(column: str, kind: str) -> Column:
    text = F.nullif(F.col(column), F.lit(""))
    return text if kind == "string" else text.try_cast(kind)


def nest_records(df: DataFrame) -> DataFrame:
    """One struct column per group, typed, with empty fields unset."""
    return df.select(*[
        F.struct(*[_typed(col, kind).alias(field) for field, col, kind in fields]).alias(group)
        for group, fields in GROUPS.items()
    ])
