"""Fault precursors: which faults tend to come before others on the same train."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railscope.functions.faults import ATP, BALISE, SIGNAL, FaultFamily
from railscope.functions.parsing import event_millis
from railscope.operators.pieces import time_piece


def _kinds(family: FaultFamily) -> list[str]:
    return [f"{family.name}:{category}" for category, _ in family.categories]


def fault_precursors(df: DataFrame, within_s: int = 3600) -> DataFrame:
    """How often each ATP fault kind follows each kind of fault within ``within_s`` seconds, against how often any record does.

    A record has up to one kind of each family. ``preceded`` counts the records of kind ``fault`` whose train had a record of
    kind ``precursor`` 1 to ``within_s`` seconds earlier, ``usual_share`` is the share of all records of which that is true,
    and ``lift`` is how many times more often it holds before the fault. Repeats count. Records without train or real time are
    left out. Every pair of kinds has a row, with zeros where nothing was found, and NULL where a share has no meaning.

    Records are first counted by train and second. A train's seconds are cut into pieces as long as the reach, so that only the
    piece before can matter, and each piece hands on one row.
    """
    families = (ATP, BALISE, SIGNAL)
    kinds = [kind for family in families for kind in _kinds(family)]
    faults = _kinds(ATP)
    records = (df.select("train_id", F.floor(event_millis("data_time") / 1000).alias("_second"),
                         *[family.category_code().alias(f"_{family.name}") for family in families])
               .where((F.col("train_id") != F.lit("")) & F.col("_second").isNotNull()))
    of_kind = [F.col(f"_{family.name}") == i for family in families for i in range(1, len(family.categories) + 1)]
    seconds = records.groupBy("train_id", "_second").agg(
        F.count(F.lit(1)).alias("_records"), *[F.count_if(of_kind[i]).alias(f"_count{i}") for i in range(len(faults))],
        *[F.max(F.when(had, F.col("_second"))).alias(f"_at{i}") for i, had in enumerate(of_kind)])
    seconds = seconds.withColumn("_piece", time_piece("_second", within_s))

    last = [F.max(f"_at{i}") for i in range(len(kinds))]
    handed_on = seconds.groupBy("train_id", "_piece").agg(F.array(*last).alias("_handed")).select(
        F.col("train_id").alias("_of"), (F.col("_piece") + 1).alias("_to"), "_handed")
    earlier = Window.partitionBy("train_id", "_piece").orderBy("_second").rowsBetween(Window.unboundedPreceding, -1)
    found = (seconds.select("train_id", "_piece", "_second", "_records", F.array(*[f"_count{i}" for i in range(len(faults))]).alias("_faults"),
                            F.array(*[at.over(earlier) for at in last]).alias("_seen"))
             .join(handed_on, (F.col("train_id") == F.col("_of")) & (F.col("_piece") == F.col("_to")), "left"))

    # The row without a precursor (-1) counts all records.
    preceding = [F.coalesce(F.col("_seen")[i], F.col("_handed")[i]) >= F.col("_second") - within_s for i in range(len(kinds))]
    which = F.array(F.lit(-1), *[F.when(holds, F.lit(i)) for i, holds in enumerate(preceding)])
    counts = (found.select("_records", "_faults", F.explode(F.array_compact(which)).alias("_which"))
              .groupBy("_which").agg(F.sum("_records").alias("_records"),
                                     F.array(*[F.sum(F.col("_faults")[i]) for i in range(len(faults))]).alias("_faults")))
    # One row whatever was found, so that pairs without records are there too.
    table = counts.agg(F.map_from_entries(F.collect_list(F.struct("_which", F.struct("_records", "_faults")))).alias("_counts"))

    def named(names: list[str]) -> Column:
        return F.posexplode(F.array(*[F.lit(name) for name in names]))

    pairs = (table.select("_counts", named(kinds).alias("_p", "precursor"))
             .select("_counts", "_p", "precursor", named(faults).alias("_f", "fault")))
    every, some = F.try_element_at("_counts", F.lit(-1)), F.try_element_at("_counts", F.col("_p"))

    def number(count: Column) -> Column:
        return F.coalesce(count, F.lit(0)).cast("bigint")

    return (pairs.select("precursor", "fault", number(F.get(every["_faults"], F.col("_f"))).alias("faults"),
                         number(F.get(some["_faults"], F.col("_f"))).alias("preceded"),
                         F.try_divide(number(some["_records"]), every["_records"]).alias("usual_share"))
            .withColumn("lift", F.try_divide(F.try_divide("preceded", "faults"), F.col("usual_share"))))
