"""Fault-count reports: classify the fault text, derive a key, count by key.

Every report row holds ``data_all`` (rows), ``all_error`` (rows with a
non-empty fault text) and one count per fault category.  The counts are
additive, so a report can be aggregated in two steps (first by a raw ID,
then by a value looked up for it) and partial aggregation on the map side
keeps a hot key from becoming a hot task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railscope.functions.faults import ATP, FaultFamily
from railscope.functions.parsing import time_key

KeySpec = Mapping[str, Column | str]


def _key_columns(keys: KeySpec) -> list[Column]:
    return [(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in keys.items()]


def count_columns(family: FaultFamily) -> list[str]:
    """The count columns of a family's report, in order."""
    return ["data_all", *family.metrics]


def fault_report(df: DataFrame, family: FaultFamily, keys: KeySpec, match: str = "contains") -> DataFrame:
    """Count rows, faults and fault categories of ``family`` per key.

    ``keys`` maps output names to columns or expressions.  ``match`` is
    ``"contains"`` (first keyword contained in the text) or ``"exact"``
    (text equal to the keyword).  Keys are not filtered: ``''`` is a key.
    """
    staged = df.select(*_key_columns(keys), family.has_fault().alias("_fault"),
                       family.category_code(match=match).alias("_cat"))
    aggs = [F.count(F.lit(1)).alias("data_all"), F.count_if(F.col("_fault")).alias("all_error")]
    aggs += [F.count_if(F.col("_cat") == i).alias(name)
             for i, (name, _) in enumerate(family.categories, start=1)]
    return staged.groupBy(*keys.keys()).agg(*aggs)


def reaggregate(counts: DataFrame, family: FaultFamily, keys: KeySpec,
                extra: tuple[str, ...] = ()) -> DataFrame:
    """Sum already-computed counts (``data_all``, the metrics and ``extra``) under new keys."""
    names = count_columns(family)[:1] + list(extra) + list(family.metrics)
    return (counts.select(*_key_columns(keys), *names)
            .groupBy(*keys.keys()).agg(*[F.sum(n).cast("bigint").alias(n) for n in names]))


def driver_violation_report(df: DataFrame, family: FaultFamily = ATP,
                            key: str = "driver_id", ignore_case: bool = False) -> DataFrame:
    """Per driver: rows, operations, and faults during operations judged invalid.

    A violation is a row with a non-empty ``driver_option``, a non-empty fault
    and ``driver_validity`` exactly ``false`` (or any case of it with
    ``ignore_case``).  ``all_error`` and the categories count violations only.
    """
    option = F.col("driver_option") != F.lit("")
    validity = F.lower(F.col("driver_validity")) if ignore_case else F.col("driver_validity")
    violation = option & family.has_fault() & (validity == F.lit("false"))
    staged = df.select(F.col(key).alias(key), option.alias("_opt"), violation.alias("_vio"),
                       family.category_code().alias("_cat"))
    aggs = [F.count(F.lit(1)).alias("data_all"), F.count_if("_opt").alias("option_all"),
            F.count_if("_vio").alias("all_error")]
    aggs += [F.count_if(F.col("_vio") & (F.col("_cat") == i)).alias(name)
             for i, (name, _) in enumerate(family.categories, start=1)]
    return staged.groupBy(key).agg(*aggs)


def split_clean_dirty(report: DataFrame, key: str, is_clean: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Route report rows into (clean, dirty) sets; by default a clean key has exactly 7 characters."""
    cond = (F.length(F.col(key)) == 7) if is_clean is None else is_clean
    cond = F.coalesce(cond, F.lit(False))
    return report.where(cond), report.where(~cond)


# Time grains: name and prefix length of a yyyyMMddHHmmss time.
GRAINS = (("day", 8), ("hour", 10), ("minute", 12))


def period_report(df: DataFrame, family: FaultFamily, grain: str, by: str | None = None) -> DataFrame:
    """Report per time period (a text prefix of ``data_time``), optionally per ``by`` column.

    Rows whose time is shorter than the grain are left out; a late row counts
    in its own period, and nothing ever expires.
    """
    length = dict(GRAINS)[grain]
    keys: dict[str, Column | str] = {grain: time_key("data_time", length)}
    if by:
        keys[by] = by
    return fault_report(df.where(F.length("data_time") >= length), family, keys)


def rollups(df: DataFrame, family: FaultFamily, by: str) -> DataFrame:
    """All six time rollups (day, hour, minute; network-wide and per ``by``) in one pass.

    The data is first counted per (minute prefix, ``by``), which partial
    aggregation shrinks on the map side; each such row then expands into its
    six (grain, period, ``by``) rows, network-wide rows carrying NULL in ``by``.
    """
    fine = fault_report(df.where(F.length("data_time") >= GRAINS[0][1]), family,
                        {"_p": F.substring("data_time", 1, GRAINS[-1][1]), by: by})
    return expand_rollups(fine, family, by)


def expand_rollups(fine: DataFrame, family: FaultFamily, by: str) -> DataFrame:
    """Expand counts keyed by (``_p``, ``by``) into the six rollups and re-sum them."""
    variants = []
    for grain, length in GRAINS:
        period = F.when(F.length("_p") >= length, F.substring("_p", 1, length))
        for scope in (F.lit(None).cast("string"), F.col(by)):
            variants.append(F.struct(F.lit(grain).alias("grain"), period.alias("period"), scope.alias(by)))
    names = count_columns(family)
    expanded = (fine.select(F.explode(F.array(*variants)).alias("_g"), *names)
                .where(F.col("_g.period").isNotNull())
                .select("_g.grain", "_g.period", f"_g.{by}", *names))
    return expanded.groupBy("grain", "period", by).agg(*[F.sum(n).cast("bigint").alias(n) for n in names])


def rollup_rows(df: DataFrame, by: str) -> DataFrame:
    """Each row once per (grain, period, ``by``) it counts in: six rows at most.

    For streams, where one aggregation must do all the work.  ``by`` is NULL
    on the network-wide copies.
    """
    variants = []
    for grain, length in GRAINS:
        period = time_key("data_time", length)
        for scope in (F.lit(None).cast("string"), F.col(by)):
            variants.append(F.struct(F.lit(grain).alias("grain"), period.alias("period"), scope.alias("_by")))
    return (df.withColumn("_g", F.explode(F.array(*variants))).where(F.col("_g.period").isNotNull())
            .withColumn("grain", F.col("_g.grain")).withColumn("period", F.col("_g.period"))
            .withColumn("_rollup_by", F.col("_g._by")).drop("_g"))
