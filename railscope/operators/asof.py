"""As-of join: give each row of one table what another table last said about the same key before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railscope.operators.pieces import HOUR_MS, time_piece


def asof_join(left: DataFrame, right: DataFrame, key: str, left_millis: Column, right_millis: Column, ties: Sequence[str],
              take: Sequence[str], name: str = "asof", piece_ms: int = HOUR_MS) -> DataFrame:
    """All rows and columns of ``left`` and a struct ``name`` of the ``take`` columns of one row of ``right``.

    That row is the latest with the same ``key`` at or before the left row's time, however old; among several of that
    time, the one with the greatest ``ties`` in their order. ``name`` is null where no row qualifies, and where the left
    row's key or time is null. Times are milliseconds; right rows with a null key or time never qualify.

    Both tables are merged into one order within each (key, piece of time), so no pairs are formed and a busy key
    spreads over many tasks. What a piece ends with is carried into the later ones through one row for each piece.
    """
    known = F.struct(right_millis.alias("_t"), *[F.col(c).alias(f"_tie{i}") for i, c in enumerate(ties)], F.struct(*take).alias("_taken"))
    rows = F.struct(*[left[c] for c in left.columns])
    searching = left.select(F.col(key).alias("_key"), left_millis.alias("_t"), rows.alias("_left"))
    events = (right.select(F.col(key).alias("_key"), right_millis.alias("_t"), known.alias("_right"))
              .unionByName(searching.where(F.col("_key").isNotNull() & F.col("_t").isNotNull()), allowMissingColumns=True)
              .where(F.col("_key").isNotNull() & F.col("_t").isNotNull())
              .withColumn("_piece", time_piece("_t", piece_ms)))

    # Right rows come before left rows of the same time, and the best of equal times comes last among them.
    piece = Window.partitionBy("_key", "_piece")
    merged = piece.orderBy("_t", F.col("_right").asc_nulls_last())
    merged_rows = events.select("_key", "_piece", "_left", F.last("_right", ignorenulls=True).over(merged).alias("_last"),
                                F.lead("_t").over(merged).isNull().alias("_ends"))
    # One generator emits both the left rows and each piece's end, so that both branches below read one shuffle.
    kinds = F.array(F.struct("_key", "_piece", "_last", "_left", F.col("_left").isNotNull().alias("_kept"), F.lit(False).alias("_end")),
                    F.struct("_key", "_piece", "_last", "_left", F.col("_ends").alias("_kept"), F.lit(True).alias("_end")))
    seen = merged_rows.select(F.inline(F.filter(kinds, lambda kind: kind["_kept"])))
    before = Window.partitionBy("_key").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    carried = seen.where("_end").select(F.col("_key").alias("_of"), F.col("_piece").alias("_at"),
                                        F.last("_last", ignorenulls=True).over(before).alias("_carried"))
    found = (seen.where("not _end")
             .join(carried, (F.col("_key") == F.col("_of")) & (F.col("_piece") == F.col("_at")), "left")
             .select("_left.*", F.coalesce("_last", "_carried")["_taken"].alias(name)))
    without = searching.where(F.col("_key").isNull() | F.col("_t").isNull()).select("_left.*")
    return found.unionByName(without, allowMissingColumns=True)
