"""Jobs that look for causes: which faults lead to others, what is defective, what will fail, and which months are wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railscope.operators import precursors
from railscope.operators.audit import audit_months
from railscope.operators.defects import defect_factors
from railscope.operators.dictionary import SEPARATORS
from railscope.operators.forecast import forecast_failures
from railscope.sources.tables import read_table, read_telemetry


def forecast_system_failures(spark: SparkSession, root: str, first_day: str = "20240315", last_day: str = "20240328") -> DataFrame:
    """Per train and day, how likely its protection system was to fail, judged by earlier days, and whether it did."""
    return forecast_failures(read_telemetry(spark, root), first_day, last_day)


def trackside_or_train_faults(spark: SparkSession, root: str) -> DataFrame:
    """How fault-prone each balise and each train is, allowing for whom it met."""
    return defect_factors(read_telemetry(spark, root))


def fault_precursors(spark: SparkSession, root: str) -> DataFrame:
    """Which faults tend to come in the hour before each kind of ATP fault on the same train."""
    return precursors.fault_precursors(read_telemetry(spark, root))


def audit_build_months(spark: SparkSession, root: str) -> DataFrame:
    """Trains, balises and signals whose build month is missing, malformed or contradictory, with the records affected."""
    return audit_months(read_telemetry(spark, root), {
        kind: (f"{kind}_id", read_table(spark, root, f"{kind}_build"), SEPARATORS[f"{kind}_build"])
        for kind in ("train", "balise", "signal")})
