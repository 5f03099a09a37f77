"""Every dimension report over freshly cleansed records, counted in one pass."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railscope.functions.faults import ATP, BALISE, SIGNAL, FaultFamily
from railscope.plans.catalogue import DIMENSIONS, Dimension, look_up_keys
from railscope.plans.ingest import ingest_log_files
from railscope.plans.reports import dictionary
from railscope.session import work_dir
from railscope.sinks.files import write_telemetry

DRIVER_VIOLATIONS = "driver_violations"

#: Fault family, label of the report and the dimension that gives its key.
REPORTS: tuple[tuple[FaultFamily, str, Dimension], ...] = (
    *((ATP, name, DIMENSIONS[name]) for name in (
        "by_build_date", "by_bureau", "by_type", "by_factory", "by_model", "by_speed", "by_temperature", "by_weather",
        "by_humidity", "by_train")),
    *((BALISE, name, DIMENSIONS[name]) for name in ("by_speed", "by_temperature", "by_weather", "by_humidity")),
    *((BALISE, name, DIMENSIONS[f"balise_{name}"]) for name in ("by_build_date", "by_bureau", "by_id")),
    *((SIGNAL, name, DIMENSIONS[name]) for name in ("by_temperature", "by_weather", "by_humidity")),
    *((SIGNAL, name, DIMENSIONS[f"signal_{name}"]) for name in ("by_build_date", "by_id")),
)


def _element(family: FaultFamily, label: str, key: Column, fault: Column, category: Column, option: Column) -> Column:
    return F.struct(F.lit(family.name).alias("family"), F.lit(label).alias("dimension"), key.cast("string").alias("key"),
                    fault.alias("fault"), category.alias("category"), option.alias("option"))


def _metrics(family: FaultFamily, option: bool = False) -> Column:
    names = [("data_all", "data_all"), *([("option_all", "option_all")] if option else []), ("all_error", "all_error"),
             *((name, f"c{i}") for i, (name, _) in enumerate(family.categories, start=1))]
    return F.array(*[F.struct(F.lit(name).alias("metric"), F.col(column).alias("value")) for name, column in names])


CODES = range(1, max(len(family.categories) for family, _, _ in REPORTS) + 1)
COUNTS = ("data_all", "option_all", "all_error", *(f"c{i}" for i in CODES))


def count_records(telemetry: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Counts of every report as ``(*by, family, dimension, key, *COUNTS)``, with reports by a looked-up value still by ID.

    Each record fans out to one element per report, and one aggregation counts them all. The counts add up: those of two
    sets of records are the sums of each set's.
    """
    families = {family.name: family for family, _, _ in REPORTS}
    flags = [column for f in families.values() for column in (f.has_fault().alias(f"_fault_{f.name}"),
                                                              f.category_code().alias(f"_category_{f.name}"))]
    option = F.col("driver_option") != F.lit("")
    violation = option & ATP.has_fault() & (F.col("driver_validity") == F.lit("false"))
    staged = telemetry.select("*", *flags, option.alias("_option"), violation.alias("_violation"))
    elements = [_element(family, label, F.col(dim.id_col) if dim.dictionary else dim.expr("int"),
                         F.col(f"_fault_{family.name}"), F.col(f"_category_{family.name}"), F.lit(False))
                for family, label, dim in REPORTS]
    elements.append(_element(ATP, DRIVER_VIOLATIONS, F.col("driver_id"), F.col("_violation"),
                             F.when(F.col("_violation"), F.col("_category_atp")), F.col("_option")))
    return (staged.select(*by, F.inline(F.array(*elements))).groupBy(*by, "family", "dimension", "key")
            .agg(F.count(F.lit(1)).alias("data_all"), F.count_if("option").alias("option_all"),
                 F.count_if("fault").alias("all_error"), *[F.count_if(F.col("category") == i).alias(f"c{i}") for i in CODES]))


def name_counts(counts: DataFrame, dictionaries: Mapping[str, DataFrame], by: tuple[str, ...] = ()) -> DataFrame:
    """Counts from ``count_records`` as reports ``(*by, family, dimension, key, metric, value)``, with the IDs looked up."""
    named = look_up_keys(counts, [(family.name, label, dim) for family, label, dim in REPORTS], dictionaries)
    totals = named.groupBy(*by, "family", "dimension", "key").agg(*[F.sum(name).alias(name) for name in COUNTS])
    metrics = (F.when(F.col("dimension") == DRIVER_VIOLATIONS, _metrics(ATP, option=True))
               .when(F.col("family") == ATP.name, _metrics(ATP)).when(F.col("family") == BALISE.name, _metrics(BALISE))
               .otherwise(_metrics(SIGNAL)))
    return totals.select(*by, "family", "dimension", "key", F.inline(metrics))


def all_reports(telemetry: DataFrame, dictionaries: Mapping[str, DataFrame]) -> DataFrame:
    """All dimension reports as ``(family, dimension, key, metric, value)``.

    Reports by a looked-up value are counted by ID first; the dictionaries are joined to those counts, never to records.
    """
    return name_counts(count_records(telemetry), dictionaries)


def report_dictionaries(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The dictionaries that the reports look values up in."""
    return {name: dictionary(spark, root, name) for name in sorted({dim.dictionary for _, _, dim in REPORTS if dim.dictionary})}


def cleansed_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ingest the landed lines, then compute and store every dimension report over the stored records.

    The reports become the newest version under ``out``, which replaces the one before for readers.
    """
    reports = all_reports(ingest_log_files(spark, root), report_dictionaries(spark, root))
    return spark.read.schema(reports.schema).parquet(write_telemetry(reports, out or work_dir(spark, "cleansed_reports")))
