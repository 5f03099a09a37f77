"""Key-value dictionaries and the maintenance ledger, read from text lines.

Lines arrive as ``(path, line_no, line)``.  A line is split on its separator
keeping empty fields; short lines are skipped; for a repeated key the last
line by ``(path, line_no)`` wins.  The result has one row per key, so a
lookup join never multiplies telemetry rows.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_ORDER = ("path", "line_no")

# Separator of each dictionary: the balise table is tab-separated, the others use a pipe.
SEPARATORS = {
    "train_build": "|",
    "balise_build": "\t",
    "signal_build": "|",
    "train_factory": "|",
    "train_model": "|",
    "maintenance": "|",
}


def _fields(sep: str) -> Column:
    return F.split(F.col("line"), re.escape(sep), -1)


def _order(order: tuple[str, ...]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def read_dictionary_entries(lines: DataFrame, sep: str = "|", order: tuple[str, ...] = DEFAULT_ORDER) -> DataFrame:
    """``(key, value, place)`` of each line with at least two fields; ``place`` orders the lines."""
    return (lines.select(_fields(sep).alias("_f"), _order(order).alias("place"))
            .where(F.size("_f") >= 2)
            .select(F.get("_f", 0).alias("key"), F.get("_f", 1).alias("value"), "place"))


def read_dictionary(lines: DataFrame, sep: str = "|", order: tuple[str, ...] = DEFAULT_ORDER) -> DataFrame:
    """``(key, value)`` from the first two fields of lines with at least two; the last line per key wins."""
    return read_dictionary_entries(lines, sep, order).groupBy("key").agg(F.max_by("value", "place").alias("value"))


def read_dictionary_pairs(lines: DataFrame, sep: str = "|") -> DataFrame:
    """Every ``(key, value)`` pair, one per line with at least two fields, without deduplication."""
    return (lines.select(_fields(sep).alias("_f")).where(F.size("_f") >= 2)
            .select(F.get("_f", 0).alias("key"), F.get("_f", 1).alias("value")))


def read_maintenance(lines: DataFrame, order: tuple[str, ...] = DEFAULT_ORDER) -> DataFrame:
    """One ledger entry per train: the last line with at least four fields."""
    staged = (lines.select(_fields("|").alias("_f"), _order(order).alias("_o"))
              .where(F.size("_f") >= 4)
              .select(F.get("_f", 0).alias("train_id"),
                      F.struct(F.get("_f", 1).alias("action"), F.get("_f", 2).alias("detail_1"),
                               F.get("_f", 3).alias("detail_2")).alias("_v"), "_o"))
    return (staged.groupBy("train_id").agg(F.max_by("_v", "_o").alias("_v"))
            .select("train_id", "_v.action", "_v.detail_1", "_v.detail_2"))


def read_dictionaries(named_lines: dict[str, DataFrame]) -> DataFrame:
    """Union of several dictionaries as ``(dictionary, key, value)``."""
    out = None
    for name, lines in named_lines.items():
        d = read_dictionary(lines, SEPARATORS.get(name, "|")).select(
            F.lit(name).alias("dictionary"), "key", "value")
        out = d if out is None else out.unionByName(d)
    return out
