"""Column expressions: parsing, bands, labels, fault classification.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it runs inside whole-stage code generation on the JVM and works
the same on batch and streaming DataFrames.
"""

from railscope.functions.bands import (
    humidity_band,
    speed_band,
    temperature_band,
    weather_label,
)
from railscope.functions.faults import ATP, BALISE, FAMILIES, SIGNAL, FaultFamily
from railscope.functions.parsing import (
    event_millis,
    indicator,
    is_real_time,
    time_key,
    to_double,
    to_int,
    train_series,
)

__all__ = [
    "ATP", "BALISE", "SIGNAL", "FAMILIES", "FaultFamily",
    "humidity_band", "temperature_band", "speed_band", "weather_label",
    "to_int", "to_double", "event_millis", "is_real_time", "time_key", "train_series", "indicator",
]
