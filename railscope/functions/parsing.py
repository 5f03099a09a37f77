"""Text-to-number and text-to-time parsing with the telemetry's fallbacks.

Numbers arrive as text and are parsed on use; a value that does not parse
becomes -1 rather than NULL, so it still lands in some band.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer is an optional sign followed by ASCII digits, nothing else: no
# padding, no decimals.  ``\z`` (not ``$``) so a trailing line break fails too.
_INT_TEXT = r"^[+-]?[0-9]+\z"
# A record time is exactly fourteen digits, yyyyMMddHHmmss.
_TIME_TEXT = r"^[0-9]{14}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int_or_null(c: Column | str) -> Column:
    """Parse a 32-bit integer (sign and digits only); anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(_INT_TEXT), c.try_cast("int"))


def to_int(c: Column | str) -> Column:
    """Parse a 32-bit integer; anything else (blank, spaces, decimals, overflow) is -1."""
    return F.coalesce(to_int_or_null(c), F.lit(-1))


def to_double_or_null(c: Column | str) -> Column:
    """Parse a decimal number, ignoring surrounding white space and control characters; else NULL.

    Blanks, text, NaN and infinities are all NULL.
    """
    d = _col(c).try_cast("double")
    bad = d.isNull() | F.isnan(d) | (F.abs(d) == F.lit(float("inf")))
    return F.when(~bad, d)


def to_double(c: Column | str) -> Column:
    """Parse a decimal number, ignoring surrounding white space and control characters.

    Blanks, text, NaN and infinities all become -1.0.
    """
    return F.coalesce(to_double_or_null(c), F.lit(-1.0))


def is_real_time(c: Column | str) -> Column:
    """True when the text is a real ``yyyyMMddHHmmss`` time on a 24-hour clock."""
    return event_millis(c).isNotNull()


def event_millis(c: Column | str) -> Column:
    """Epoch milliseconds of a ``yyyyMMddHHmmss`` time read as UTC; NULL when not a real time.

    The zone is fixed by appending ``Z`` so the result does not depend on the
    session time zone.
    """
    c = _col(c)
    ts = F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyyMMddHHmmssX"))
    return F.when(c.rlike(_TIME_TEXT), F.unix_millis(ts))


def time_key(c: Column | str, length: int) -> Column:
    """The first ``length`` characters of a time (8 day, 10 hour, 12 minute); NULL when shorter."""
    c = _col(c)
    return F.when(F.length(c) >= length, F.substring(c, 1, length))


def train_series(c: Column | str) -> Column:
    """The series of a train: the first character of its ID; NULL for an empty ID."""
    c = _col(c)
    return F.when(F.length(c) > 0, F.substring(c, 1, 1))


def indicator(condition: Column) -> Column:
    """1 when the condition holds, else 0 (NULL counts as 0)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))
