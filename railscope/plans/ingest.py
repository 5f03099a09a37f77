"""Ingest and cleansing jobs: landed lines to the cleansed telemetry table.

The path from landed text to the stored table is one stage with no shuffle:
split the lines, drop short ones, apply one cleansing predicate, floor
failure times, write Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railscope.functions.faults import ATP
from railscope.operators.cleanse import cleanse, keep_predicate, reject_reason
from railscope.operators.dictionary import SEPARATORS, read_dictionaries as _read_dictionaries, read_maintenance
from railscope.functions.bands import weather_label
from railscope.operators.fault_report import fault_report
from railscope.operators.records import csv_terminated_line, filter_keyword, parse_records
from railscope.operators.weather import classify_weather as _classify, enrich_weather as _enrich
from railscope.schema import FIELD_COUNT, TELEMETRY_FIELDS
from railscope.session import work_dir
from railscope.sinks.files import publish_view, write_telemetry
from railscope.sources.tables import read_table, read_telemetry
from railscope.sources.text import read_raw_lines


def parse_log_records(spark: SparkSession, root: str) -> DataFrame:
    """Landed log lines as 55-column records keyed by ``(path, line_no)``; short lines dropped."""
    return parse_records(read_table(spark, root, "log_lines"), keep=("path", "line_no"))


def cleanse_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """The stored telemetry with noise records removed and failure times floored."""
    return cleanse(read_telemetry(spark, root))


def ingest_lines(lines: DataFrame, out_path: str, as_of_ms: int | None = None,
                 max_age_ms: int | None = None, partition_by: list[str] | None = None, view: str | None = None) -> str:
    """Parse, cleanse and store landed lines as the new version of the table at ``out_path``.

    Returns the folder written; ``sinks.files.read_latest`` reads the newest version, and so does the catalogue's
    ``view`` if one is named.
    """
    folder = write_telemetry(cleanse(parse_records(lines), as_of_ms, max_age_ms), out_path, partition_by)
    if view:
        publish_view(lines.sparkSession, view, folder)
    return folder


def ingest_log_folder(spark: SparkSession, log_dir: str, out_path: str, glob: str | None = None,
                      as_of_ms: int | None = None, max_age_ms: int | None = None) -> DataFrame:
    """Ingest every log file under ``log_dir`` (nested folders included) and return the stored table."""
    return spark.read.parquet(ingest_lines(read_raw_lines(spark, log_dir, glob), out_path, as_of_ms, max_age_ms))


def ingest_log_files(spark: SparkSession, root: str) -> DataFrame:
    """Turn the landed log lines into the cleansed table, written as Parquet, and return it."""
    return spark.read.parquet(ingest_lines(read_table(spark, root, "log_lines"), work_dir(spark, "cleansed_telemetry")))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """The lines that ingestion drops as ``(path, line_no, reason, line)``.

    ``reason`` is ``short`` for lines with too few fields, else ``time``, ``type`` or ``noise``.
    """
    fields = F.split("line", r"\|", -1)
    tested = ("atp_type", "data_time", "level", "atp_error")
    # Out of a generator, as in parse_records, so that each line is split once.
    record = F.transform(F.array(fields), lambda f: F.struct(
        F.coalesce(F.size(f) < FIELD_COUNT, F.lit(True)).alias("short"),
        *[F.get(f, TELEMETRY_FIELDS.index(name)).alias(name) for name in tested]))
    rows = lines.select("path", "line_no", "line", F.inline(record))
    return (rows.where(F.col("short") | ~keep_predicate())
            .select("path", "line_no", F.when(F.col("short"), "short").otherwise(reject_reason()).alias("reason"), "line"))


def quarantine_log_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the landed lines that ingestion drops, with the reason, apart from the cleansed table."""
    rejected = rejected_lines(read_table(spark, root, "log_lines"))
    return spark.read.schema(rejected.schema).parquet(
        write_telemetry(rejected, out or work_dir(spark, "quarantined_lines")))


def cleansed_atp_by_bureau(spark: SparkSession, root: str) -> DataFrame:
    """ATP faults by bureau over freshly landed logs: ingest (written first), then report."""
    return fault_report(ingest_log_files(spark, root), ATP, {"bureau": "bureau"})


def filter_keyword_lines(spark: SparkSession, root: str, keyword: str = "header") -> DataFrame:
    """Landed lines containing ``keyword`` (case-sensitive), as the collection interceptor keeps them."""
    return filter_keyword(read_table(spark, root, "log_lines"), keyword).select("path", "line_no", "line")


ALARM_COLUMNS = ("em_id", "train_id", "alarm_time", "device", "severity", "alarm_text")


def format_alarm_lines(alarms: DataFrame, mark: int = 0) -> DataFrame:
    """Alarm rows past ``mark`` as comma-terminated text lines, keyed by ``em_id``."""
    staged = alarms.where(F.col("em_id") > F.lit(mark)).withColumn(
        "alarm_time", F.date_format("alarm_time", "yyyy-MM-dd HH:mm:ss"))
    return staged.select("em_id", csv_terminated_line(*ALARM_COLUMNS).alias("line"))


def format_alarm_csv(spark: SparkSession, root: str, mark: int = 0) -> DataFrame:
    """Newly polled alarm rows (``em_id`` above ``mark``) as comma-terminated lines."""
    return format_alarm_lines(read_table(spark, root, "alarm_feed"), mark)


DICTIONARIES = ("train_build", "balise_build", "signal_build", "train_factory", "train_model")


def read_dictionaries(spark: SparkSession, root: str) -> DataFrame:
    """All five lookup dictionaries as ``(dictionary, key, value)``, one row per key."""
    return _read_dictionaries({name: read_table(spark, root, name) for name in DICTIONARIES if name in SEPARATORS})


def read_maintenance_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The surviving maintenance entry per train: ``(train_id, action, detail_1, detail_2)``."""
    return read_maintenance(read_table(spark, root, "maintenance"))


def classify_weather(spark: SparkSession, root: str) -> DataFrame:
    """Each stored weather answer as ``(obs_id, weather, humidity)``."""
    return _classify(read_table(spark, root, "weather_responses"))


def enrich_weather(spark: SparkSession, root: str) -> DataFrame:
    """Telemetry with weather and humidity taken from the answer at the next signal's location."""
    return _enrich(read_telemetry(spark, root), read_table(spark, root, "weather_responses"))


def enriched_atp_by_weather(spark: SparkSession, root: str) -> DataFrame:
    """ATP faults by category per weather label, after filling weather from the next signal's location."""
    enriched = enrich_weather(spark, root)
    return fault_report(enriched, ATP, {"weather_label": weather_label("weather")})
