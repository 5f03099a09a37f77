"""Per-train profile jobs over the stored telemetry and its dictionaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railscope.operators import profiles as P
from railscope.operators.dictionary import read_maintenance
from railscope.plans.reports import dictionary
from railscope.sources.tables import read_table, read_telemetry


def _attribute_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (dictionary(spark, root, "train_build"), dictionary(spark, root, "train_factory"),
            read_maintenance(read_table(spark, root, "maintenance")))


def train_fault_context_tags(spark: SparkSession, root: str) -> DataFrame:
    """Per train, faults counted together with the conditions they occurred under."""
    return P.fault_context_tags(read_telemetry(spark, root))


def train_attribute_tags(spark: SparkSession, root: str) -> DataFrame:
    """Per train, records tagged with build month, type, driver, manufacturer and maintenance."""
    return P.attribute_tags(read_telemetry(spark, root), *_attribute_inputs(spark, root))


def train_count_tags(spark: SparkSession, root: str) -> DataFrame:
    """Per train, record counts of every fault-context and attribute tag."""
    return P.count_tags(read_telemetry(spark, root), *_attribute_inputs(spark, root))


def train_duration_tags(spark: SparkSession, root: str) -> DataFrame:
    """Per train, milliseconds spent under each humidity, temperature, weather and speed label."""
    return P.duration_tags(read_telemetry(spark, root))


def train_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One long profile per train: record-count tags and durations."""
    return P.train_profiles(train_count_tags(spark, root), train_duration_tags(spark, root))


def train_profile_map(spark: SparkSession, root: str) -> DataFrame:
    """Each train's profile as one row with a map from tag to count or duration."""
    return P.profile_map(train_profiles(spark, root))


def fault_rates_by_condition(spark: SparkSession, root: str) -> DataFrame:
    """ATP faults per hour of running under each humidity, temperature, weather and speed label."""
    return P.fault_rates(read_telemetry(spark, root))
