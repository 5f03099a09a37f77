"""Defect factors: faults charged to track equipment or to trains, allowing for whom each of them met."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railscope.session import checkpoint_root


def defect_factors(df: DataFrame, rounds: int = 10) -> DataFrame:
    """``(kind, id, reports, faults, factor)`` for each balise and train that met: how many times as many faults as expected.

    A balise is expected to see the usual share of faults, times the factors of the trains that passed it, and a train
    those of the balises that it passed. Each round estimates all balises and then all trains anew, with one fault and one
    expected fault added to each, so that rare ones stay near 1. Records without balise or train are left out; repeats count.

    Records are counted by pair of balise and train first. All rounds work on those counts, which are stored once.
    """
    checkpoint_root(df.sparkSession)
    pairs = (df.where((F.col("balise_id") != F.lit("")) & (F.col("train_id") != F.lit("")))
             .groupBy("balise_id", "train_id").agg(F.count(F.lit(1)).alias("reports"), F.count_if(F.col("balise_error") != F.lit("")).alias("faults"))
             .checkpoint())
    share = pairs.agg(F.try_divide(F.sum("faults"), F.sum("reports"))).first()[0] or 0.0

    def estimate(of: str, met: str, factors: DataFrame | None) -> DataFrame:
        known = pairs.withColumn("factor", F.lit(1.0)) if factors is None else pairs.join(factors.select(met, "factor"), met)
        return known.groupBy(of).agg(
            F.sum("reports").alias("reports"), F.sum("faults").alias("faults"),
            ((F.sum("faults") + 1) / (share * F.sum(F.col("reports") * F.col("factor")) + 1)).alias("factor"))

    trains = None
    for _ in range(rounds):
        balises = estimate("balise_id", "train_id", trains)
        trains = estimate("train_id", "balise_id", balises)
    parts = [factors.select(F.lit(kind).alias("kind"), F.col(key).alias("id"), "reports", "faults", "factor")
             for kind, key, factors in (("balise", "balise_id", balises), ("train", "train_id", trains))]
    return parts[0].unionByName(parts[1])
