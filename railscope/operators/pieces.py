"""Ordered work per train in pieces of fixed length.

A busy train may hold a tenth of all records, too many for one task to order. Its records are cut by the clock instead
(one hour to a piece by default), every piece is ordered by itself, and what must pass from piece to piece travels
through one row for each. The cuts depend on nothing but the records' times, so the same record falls into the same
piece in every job, branch and retry.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def time_piece(millis: Column | str, length_ms: int = HOUR_MS) -> Column:
    """Number of the piece that a time in milliseconds falls into; later times never have smaller numbers."""
    millis = F.col(millis) if isinstance(millis, str) else millis
    return F.floor(millis / length_ms)
