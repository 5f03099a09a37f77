"""Batch fault-count reports over the stored telemetry table.

Each function takes a session and the folder holding the tables
(``<root>/<name>.parquet``) and returns the report as a DataFrame: one key
column, ``data_all``, ``all_error`` and one count per fault category.  The
reports read all telemetry rows as stored (no cleansing), compare text
exactly, and count repeats each time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railscope.functions.faults import ATP, BALISE, SIGNAL, FaultFamily
from railscope.operators.dictionary import SEPARATORS, read_dictionary
from railscope.operators.fault_report import driver_violation_report, period_report, rollups, split_clean_dirty
from railscope.plans.catalogue import DIMENSIONS, dimension_report
from railscope.sources.tables import read_table, read_telemetry


def dictionary(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One dictionary as ``(key, value)``, one row per key (the last line wins)."""
    return read_dictionary(read_table(spark, root, name), SEPARATORS[name])


def _report(spark: SparkSession, root: str, family: FaultFamily, dimension: str) -> DataFrame:
    dim = DIMENSIONS[dimension]
    dicts = {dim.dictionary: dictionary(spark, root, dim.dictionary)} if dim.dictionary else None
    return dimension_report(read_telemetry(spark, root), family, dim, dicts, numeric="int")


# ATP (on-board) reports.

def atp_by_bureau(spark: SparkSession, root: str) -> DataFrame:
    """ATP faults by category for each railway bureau."""
    return _report(spark, root, ATP, "by_bureau")


def atp_by_type(spark: SparkSession, root: str) -> DataFrame:
    """ATP faults by category for each ATP equipment type."""
    return _report(spark, root, ATP, "by_type")


def atp_by_train(spark: SparkSession, root: str) -> DataFrame:
    """ATP faults by category for each train (``train_id``)."""
    return _report(spark, root, ATP, "by_train")


def atp_by_speed(spark: SparkSession, root: str) -> DataFrame:
    """ATP faults by category for each speed band."""
    return _report(spark, root, ATP, "by_speed")


def atp_by_temperature(spark: SparkSession, root: str) -> DataFrame:
    """ATP faults by category for each outside-temperature band."""
    return _report(spark, root, ATP, "by_temperature")


def atp_by_weather(spark: SparkSession, root: str) -> DataFrame:
    """ATP faults by category for each weather label."""
    return _report(spark, root, ATP, "by_weather")


def atp_by_humidity(spark: SparkSession, root: str) -> DataFrame:
    """ATP faults by category for each humidity band."""
    return _report(spark, root, ATP, "by_humidity")


def atp_by_factory(spark: SparkSession, root: str) -> DataFrame:
    """ATP faults by category for each manufacturer, found by the train's series."""
    return _report(spark, root, ATP, "by_factory")


def atp_by_model(spark: SparkSession, root: str) -> DataFrame:
    """ATP faults by category for each train model, found by the train's series."""
    return _report(spark, root, ATP, "by_model")


def atp_by_build_date(spark: SparkSession, root: str) -> DataFrame:
    """ATP faults by category for each train build month, flagging clean keys.

    ``is_clean`` marks keys of exactly seven characters (``yyyy-MM``); an
    unmatched seven-digit train ID also passes.  ``split_clean_dirty`` turns
    the flag into two outputs.
    """
    report = _report(spark, root, ATP, "by_build_date")
    cols = report.columns
    return report.select("build_date", (F.length("build_date") == 7).alias("is_clean"), *cols[1:])


def atp_by_build_date_clean(spark: SparkSession, root: str) -> DataFrame:
    """The build-month report rows whose key looks like a month (seven characters)."""
    clean, _ = split_clean_dirty(_report(spark, root, ATP, "by_build_date"), "build_date")
    return clean


def atp_by_build_date_dirty(spark: SparkSession, root: str) -> DataFrame:
    """The build-month report rows whose key does not look like a month: IDs and malformed months."""
    _, dirty = split_clean_dirty(_report(spark, root, ATP, "by_build_date"), "build_date")
    return dirty


def store_atp_by_build_date_split(spark: SparkSession, root: str, out: str,
                                  is_clean: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Compute the build-month report once and store its clean and dirty rows as two outputs.

    One write routes each row by its clean flag into ``out/is_clean=true`` or
    ``out/is_clean=false``, so the telemetry is scanned and aggregated once
    for both.  ``is_clean`` replaces the default test (a seven-character
    key); it may use any report column.  ``out`` must be a new folder.
    Returns (clean, dirty) as stored.
    """
    report = atp_by_build_date(spark, root)
    flag = F.col("is_clean") if is_clean is None else is_clean
    flagged = report.withColumn("is_clean", F.coalesce(flag, F.lit(False)))
    flagged.write.mode("errorifexists").partitionBy("is_clean").parquet(out)
    stored = spark.read.parquet(out).withColumn("is_clean", F.col("is_clean").cast("boolean"))
    cols = [c for c in report.columns if c != "is_clean"]
    return stored.where(F.col("is_clean")).select(*cols), stored.where(~F.col("is_clean")).select(*cols)


def atp_driver_violations(spark: SparkSession, root: str) -> DataFrame:
    """Per driver (position 44): rows, operations, and faults during invalid operations."""
    return driver_violation_report(read_telemetry(spark, root))


# Balise-side reports.

def balise_by_build_date(spark: SparkSession, root: str) -> DataFrame:
    """Balise-side faults by category for each balise build month."""
    return _report(spark, root, BALISE, "balise_by_build_date")


def balise_by_bureau(spark: SparkSession, root: str) -> DataFrame:
    """Balise-side faults by category for each bureau owning the balise."""
    return _report(spark, root, BALISE, "balise_by_bureau")


def balise_by_speed(spark: SparkSession, root: str) -> DataFrame:
    """Balise-side faults by category for each train speed band."""
    return _report(spark, root, BALISE, "by_speed")


def balise_by_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Balise-side faults by category for each temperature band."""
    return _report(spark, root, BALISE, "by_temperature")


def balise_by_weather(spark: SparkSession, root: str) -> DataFrame:
    """Balise-side faults by category for each weather label."""
    return _report(spark, root, BALISE, "by_weather")


def balise_by_humidity(spark: SparkSession, root: str) -> DataFrame:
    """Balise-side faults by category for each humidity band."""
    return _report(spark, root, BALISE, "by_humidity")


def balise_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Balise-side faults by category for each balise."""
    return _report(spark, root, BALISE, "balise_by_id")


# Signal reports.

def signal_by_build_date(spark: SparkSession, root: str) -> DataFrame:
    """Signal faults by category for each signal build month."""
    return _report(spark, root, SIGNAL, "signal_by_build_date")


def signal_by_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Signal faults by category for each temperature band."""
    return _report(spark, root, SIGNAL, "by_temperature")


def signal_by_weather(spark: SparkSession, root: str) -> DataFrame:
    """Signal faults by category for each weather label."""
    return _report(spark, root, SIGNAL, "by_weather")


def signal_by_humidity(spark: SparkSession, root: str) -> DataFrame:
    """Signal faults by category for each humidity band."""
    return _report(spark, root, SIGNAL, "by_humidity")


def signal_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Signal faults by category for each signal."""
    return _report(spark, root, SIGNAL, "signal_by_id")


# Time rollups: tumbling periods taken as text prefixes of data_time.

def _period(spark: SparkSession, root: str, family: FaultFamily, grain: str, by: str | None = None) -> DataFrame:
    return period_report(read_telemetry(spark, root), family, grain, by)


def atp_by_day(spark: SparkSession, root: str) -> DataFrame:
    """ATP faults by category per day across the network (a text prefix of the record time)."""
    return _period(spark, root, ATP, "day")


def atp_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """ATP faults by category per hour across the network (a text prefix of the record time)."""
    return _period(spark, root, ATP, "hour")


def atp_by_minute(spark: SparkSession, root: str) -> DataFrame:
    """ATP faults by category per minute across the network (a text prefix of the record time)."""
    return _period(spark, root, ATP, "minute")


def atp_by_day_bureau(spark: SparkSession, root: str) -> DataFrame:
    """ATP faults by category per day and bureau."""
    return _period(spark, root, ATP, "day", "bureau")


def atp_by_hour_bureau(spark: SparkSession, root: str) -> DataFrame:
    """ATP faults by category per hour and bureau."""
    return _period(spark, root, ATP, "hour", "bureau")


def atp_by_minute_bureau(spark: SparkSession, root: str) -> DataFrame:
    """ATP faults by category per minute and bureau."""
    return _period(spark, root, ATP, "minute", "bureau")


def balise_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Balise-side faults by category per day across the network."""
    return _period(spark, root, BALISE, "day")


def balise_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Balise-side faults by category per hour across the network."""
    return _period(spark, root, BALISE, "hour")


def balise_by_minute(spark: SparkSession, root: str) -> DataFrame:
    """Balise-side faults by category per minute across the network."""
    return _period(spark, root, BALISE, "minute")


def balise_by_day_bureau(spark: SparkSession, root: str) -> DataFrame:
    """Balise-side faults by category per day and balise bureau."""
    return _period(spark, root, BALISE, "day", "balise_bureau")


def balise_by_hour_bureau(spark: SparkSession, root: str) -> DataFrame:
    """Balise-side faults by category per hour and balise bureau."""
    return _period(spark, root, BALISE, "hour", "balise_bureau")


def balise_by_minute_bureau(spark: SparkSession, root: str) -> DataFrame:
    """Balise-side faults by category per minute and balise bureau."""
    return _period(spark, root, BALISE, "minute", "balise_bureau")


def atp_rollups(spark: SparkSession, root: str) -> DataFrame:
    """All six ATP rollups (day, hour, minute; network-wide and per bureau) in one pass."""
    return rollups(read_telemetry(spark, root), ATP, "bureau")


def balise_rollups(spark: SparkSession, root: str) -> DataFrame:
    """All six balise rollups (day, hour, minute; network-wide and per balise bureau) in one pass."""
    return rollups(read_telemetry(spark, root), BALISE, "balise_bureau")
