"""Fault episodes: repeated reports of one fault joined into one row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railscope.functions.parsing import event_millis
from railscope.operators.pieces import HOUR_MS, time_piece


def fault_episodes(df: DataFrame, piece_ms: int = HOUR_MS) -> DataFrame:
    """Longest runs of records of one train with the same non-empty ``atp_error``, numbered from 1 per train.

    A train's records are ordered by time, ``uuid`` and fault text; those without train or real time are left out. A run
    is first found within each (train, piece of time). One row for each piece then tells which piece begins with the fault
    that the one before ended with, so that its first run carries on with that one's number.
    """
    rows = (df.select("train_id", "data_time", "uuid", "atp_error", event_millis("data_time").alias("_t"))
            .where((F.col("train_id") != F.lit("")) & F.col("_t").isNotNull())
            .select("train_id", "data_time", "uuid", "atp_error", time_piece("_t", piece_ms).alias("_piece")))
    ordered = Window.partitionBy("train_id", "_piece").orderBy("data_time", "uuid", "atp_error")
    starts = F.coalesce(F.col("atp_error") != F.lag("atp_error").over(ordered), F.lit(True))
    runs = (rows.withColumn("_starts", starts).withColumn("_run", F.count_if("_starts").over(ordered))
            .groupBy("train_id", "_piece", "_run")
            .agg(F.first("atp_error").alias("atp_error"), F.min("data_time").alias("started_at"),
                 F.max("data_time").alias("ended_at"), F.count(F.lit(1)).alias("reports")))
    in_piece = Window.partitionBy("train_id", "_piece").orderBy("_run")
    faulty = F.col("atp_error") != F.lit("")
    runs = (runs.withColumn("_next", F.lead("started_at").over(in_piece))
            .withColumn("_number", F.count_if(faulty).over(in_piece)))

    ends = runs.where("_run = 1 or _next is null").groupBy("train_id", "_piece").agg(
        F.min_by("atp_error", "_run").alias("_first"), F.max_by("atp_error", "_run").alias("_last"),
        F.min("started_at").alias("_begins"), F.max("_number").alias("_held"))
    pieces = Window.partitionBy("train_id").orderBy("_piece")
    carries_on = (F.col("_first") != F.lit("")) & F.coalesce(F.col("_first") == F.lag("_last").over(pieces), F.lit(False))
    earlier = pieces.rowsBetween(Window.unboundedPreceding, -1)
    placed = (ends.withColumn("_joined", carries_on.cast("long"))
              .select(F.col("train_id").alias("_of"), F.col("_piece").alias("_at"), F.lead("_begins").over(pieces).alias("_following"),
                      (F.coalesce(F.sum(F.col("_held") - F.col("_joined")).over(earlier), F.lit(0)) - F.col("_joined")).alias("_before")))

    # Every piece is there. An inner join would only add filters to one of the two branches, which then can't share a shuffle.
    parts = (runs.where(faulty).join(placed, (F.col("train_id") == F.col("_of")) & (F.col("_piece") == F.col("_at")), "left")
             .select("train_id", (F.col("_before") + F.col("_number")).alias("episode_no"), "_piece", "atp_error", "started_at",
                     "ended_at", F.struct(F.coalesce("_next", "_following").alias("time")).alias("_cleared"), "reports"))
    return parts.groupBy("train_id", "episode_no").agg(
        F.first("atp_error").alias("atp_error"), F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.max_by("_cleared", "_piece")["time"].alias("cleared_at"), F.sum("reports").cast("bigint").alias("reports"))
