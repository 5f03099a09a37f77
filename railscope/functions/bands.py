"""Operating-condition labels: humidity, temperature and speed bands, weather.

Bands close on their upper end.  A value outside every band gets the
"invalid data" label.  ``numeric`` picks how the text is read: ``"int"``
(sign and digits only, used by batch reports and profiles) or ``"double"``
(used by live reports and always for speed).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from railscope.functions.parsing import _col, to_double, to_double_or_null, to_int, to_int_or_null

# Label of a value that falls in no band ("data invalid").
INVALID = "数据不合法"

# (lower, upper, label): the first band is closed on both ends, the others
# are open below and closed above.
HUMIDITY_BANDS = ((0, 20, "hum:0~20"), (20, 40, "hum:20~40"), (40, 60, "hum:40~60"),
                  (60, 80, "hum:60~80"), (80, 100, "hum:80~100"))
TEMPERATURE_BANDS = ((-30, -10, "tem:-30~-10"), (-10, 10, "tem:-10~10"), (10, 30, "tem:10~30"),
                     (30, 50, "tem:30~50"))
SPEED_BANDS = ((0, 100, "spe:0~100"), (100, 200, "spe:100~200"), (200, 300, "spe:200~300"),
               (300, 350, "spe:300~350"))


def _parse(c: Column | str, numeric: str, strict: bool = False) -> Column:
    """The value as a number; unparsable text is -1, or NULL (no band) with ``strict``."""
    if numeric == "int":
        return to_int_or_null(c) if strict else to_int(c)
    if numeric == "double":
        return to_double_or_null(c) if strict else to_double(c)
    raise ValueError(f"numeric must be 'int' or 'double', not {numeric!r}")


def _band(value: Column, bands, prefix: str) -> Column:
    (lo, hi, label), rest = bands[0], bands[1:]
    expr = F.when((value >= lo) & (value <= hi), F.lit(label))
    for lo, hi, label in rest:
        expr = expr.when((value > lo) & (value <= hi), F.lit(label))
    return expr.otherwise(F.lit(f"{prefix}:{INVALID}"))


def humidity_band(c: Column | str, numeric: str = "int") -> Column:
    """Humidity band: [0,20], (20,40], (40,60], (60,80], (80,100], else invalid."""
    return _band(_parse(c, numeric), HUMIDITY_BANDS, "hum")


def temperature_band(c: Column | str, numeric: str = "int", strict: bool = False) -> Column:
    """Temperature band.  An unparsable value is -1 and so falls in ``tem:-10~10``.

    With ``strict`` an unparsable value gets the invalid label instead.
    """
    return _band(_parse(c, numeric, strict), TEMPERATURE_BANDS, "tem")


def speed_band(c: Column | str) -> Column:
    """Speed band; speed is always read as a decimal number."""
    return _band(to_double(c), SPEED_BANDS, "spe")


def weather_label(c: Column | str) -> Column:
    """``wea:`` followed by the weather text unchanged."""
    return F.concat(F.lit("wea:"), _col(c))
