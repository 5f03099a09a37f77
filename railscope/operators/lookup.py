"""Dictionary lookups that enrich telemetry keys.

Lookups are left joins against a dictionary with one row per key, so they
never change the number of input rows.  Reports join *after* a first
aggregation by the raw ID (see ``operators.fault_report``): both join sides
are then sized by the number of distinct IDs, not by the telemetry, and the
planner (with adaptive execution) picks broadcast or sort-merge from the
real sizes.  ``sized_broadcast`` is for the cases where the big side cannot be
pre-aggregated (row-level enrichment, stream-static joins): it broadcasts a
dimension only after measuring its rows and bytes, and otherwise leaves a
shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railscope.functions.parsing import train_series

# Largest dimension ever broadcast to every task: at most this many rows and bytes of column data.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def _row_bytes(df: DataFrame) -> Column:
    """Bytes of one row's column data: text and binary by length, nested values as JSON, the rest as eight."""
    total = F.lit(0).cast("bigint")
    for f in df.schema.fields:
        c = df[f.name]
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            size = F.octet_length(c)
        elif isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)):
            size = F.octet_length(F.to_json(c))
        else:
            size = F.lit(8)
        total = total + F.coalesce(size, F.lit(0))
    return total


def dimension_size(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[int, int]:
    """``(rows, bytes)`` of ``dim``, reading at most ``max_rows + 1`` rows of it in one small job."""
    head = dim.limit(max_rows + 1)
    n, b = head.agg(F.count(F.lit(1)), F.sum(_row_bytes(head))).first()
    return int(n), int(b or 0)


def sized_broadcast(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                    max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``dim`` for broadcast when it holds at most ``max_rows`` rows and ``max_bytes`` bytes.

    Otherwise ``dim`` is returned unchanged and the join stays a shuffle
    join, which scales with the data (adaptive execution may still pick a
    broadcast from the real sizes at run time).
    """
    n, b = dimension_size(dim, max_rows)
    return F.broadcast(dim) if n <= max_rows and b <= max_bytes else dim


def lookup(df: DataFrame, dim: DataFrame, id_col: str, out: str, *, by_series: bool = False,
           fallback: str | None = "id", empty_is_miss: bool = False) -> DataFrame:
    """Add column ``out`` holding the dictionary value for ``id_col``.

    ``dim`` has columns ``key`` and ``value`` with one row per key.
    ``by_series`` joins on the first character of the ID (an empty ID always
    misses).  On a miss the value is the ID itself (``fallback="id"``) or NULL
    (``fallback=None``).  With ``empty_is_miss`` an empty dictionary value
    also falls back to the ID; otherwise an empty value stays empty.
    """
    d = dim.select(F.col("key").alias("_lk_key"), F.col("value").alias("_lk_value"))
    key = train_series(F.col(id_col)) if by_series else F.col(id_col)
    joined = df.join(d, key == F.col("_lk_key"), "left")
    value: Column = F.col("_lk_value")
    if empty_is_miss:
        value = F.nullif(value, F.lit(""))
    if fallback == "id":
        value = F.coalesce(value, F.col(id_col))
    elif fallback is not None:
        raise ValueError("fallback must be 'id' or None")
    return joined.withColumn(out, value).drop("_lk_key", "_lk_value")
