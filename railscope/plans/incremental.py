"""Fault reports that count each landed log file once.

What a file contributes to every report is stored when the file is first seen, with IDs not looked up yet. Later runs
read the lines of new files only. The reports are sums over the stored counts, and a changed dictionary shows in the next
ones without any recount.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railscope.operators.cleanse import cleanse
from railscope.operators.records import parse_records
from railscope.plans.cleansed import COUNTS, count_records, name_counts, report_dictionaries
from railscope.session import work_dir
from railscope.sinks.files import committed_folders, write_telemetry
from railscope.sources.tables import read_table

SCHEMA = ", ".join(["path string, family string, dimension string, key string", *(f"{name} bigint" for name in COUNTS)])

#: Up to so many new files, their names are part of the scan's filter, and stored lines of other files aren't read.
NAMED_FILES = 1000


def stored_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """What every counted file contributed; a file's row without ``family`` says that it has been counted."""
    folders = committed_folders(spark, counts_path)
    return spark.read.schema(SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], SCHEMA)


def lines_of_new_files(lines: DataFrame, counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Paths that have no counts yet, and their lines."""
    counted = counts.where(F.col("family").isNull()).select("path")
    new = lines.select("path").distinct().join(counted, "path", "left_anti")
    few = new.limit(NAMED_FILES + 1).collect()
    if len(few) <= NAMED_FILES:
        return new, lines.where(F.col("path").isin([row.path for row in few]))
    return new, lines.join(new, "path", "left_semi")


def count_new_files(lines: DataFrame, counts_path: str) -> bool:
    """Count the records of files not counted before and add the counts to the store; returns whether there were any.

    All new files of a run are committed together, so a failed run is repeated in full and no file counts twice. Only one
    run at a time may add counts.
    """
    spark = lines.sparkSession
    new, fresh = lines_of_new_files(lines, stored_counts(spark, counts_path))
    if new.isEmpty():
        return False
    counts = count_records(cleanse(parse_records(fresh, keep=("path",))), by=("path",))
    seen = new.select("path", *[F.lit(None).cast("string").alias(name) for name in ("family", "dimension", "key")],
                      *[F.lit(0).cast("bigint").alias(name) for name in COUNTS])
    write_telemetry(counts.unionByName(seen), counts_path)
    return True


def file_reports(counts: DataFrame, dictionaries: Mapping[str, DataFrame]) -> DataFrame:
    """Each file's part of every report, as ``(path, family, dimension, key, metric, value)`` without zeros."""
    return name_counts(counts.where(F.col("family").isNotNull()), dictionaries, by=("path",)).where("value > 0")


def total_reports(counts: DataFrame, dictionaries: Mapping[str, DataFrame]) -> DataFrame:
    """Every report over all counted files, as ``(family, dimension, key, metric, value)``."""
    by_id = (counts.where(F.col("family").isNotNull()).groupBy("family", "dimension", "key")
             .agg(*[F.sum(name).alias(name) for name in COUNTS]))
    return name_counts(by_id, dictionaries)


def report_counts_by_file(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Count newly landed log files into the store under ``out``, publish all reports there and return each file's part.

    The reports become the newest version under ``<out>/reports``.
    """
    out = out or work_dir(spark, "report_counts_by_file")
    dictionaries = report_dictionaries(spark, root)
    count_new_files(read_table(spark, root, "log_lines"), f"{out}/counts")
    counts = stored_counts(spark, f"{out}/counts")
    write_telemetry(total_reports(counts, dictionaries), f"{out}/reports")
    return file_reports(counts, dictionaries)
