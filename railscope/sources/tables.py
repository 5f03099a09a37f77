"""Stored tables laid out as ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railscope.sinks.files import latest_version


def table_path(root: str, name: str) -> str:
    """Where table ``name`` is stored under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table; column pruning and filters reach the Parquet scan.

    A table that ingestion has written more than once is read in its newest committed version.
    """
    path = table_path(root, name)
    return spark.read.parquet(latest_version(spark, path) or path)


def read_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """The cleansed or landed telemetry fact table: 55 string columns."""
    return read_table(spark, root, "telemetry")
