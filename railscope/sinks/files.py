"""File outputs: the cleansed table, JSON-lines reports and plain text lines.

Outputs that "replace earlier output" are versioned: each run writes a new
folder ``<path>/_version-<id>`` and then appends a commit row to
``<path>/_versions``.  ``read_latest``, and every job that reads a stored table,
return the newest committed version,
so readers see the new output replace the old one while nothing is deleted
(a failed run leaves an uncommitted folder that readers never see).  The
folders are hidden from a plain read of ``<path>``, which therefore fails
instead of counting every version.  SQL readers use a view that
``publish_view`` moves to each new version.  Old versions are for the owner of
the storage to remove.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from railscope.sources.paths import path_exists

VERSIONS = "_versions"


def write_version(df: DataFrame, path: str, save: Callable[[DataFrameWriter, str], None]) -> str:
    """Write ``df`` as a new version under ``path`` with ``save(writer, folder)``; returns the folder."""
    base = path.rstrip("/")
    version = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    folder = f"{base}/_version-{version}"
    save(df.write.mode("errorifexists"), folder)
    spark = df.sparkSession
    (spark.createDataFrame([(version, folder)], "version string, folder string")
     .coalesce(1).write.mode("append").json(f"{base}/{VERSIONS}"))
    return folder


def publish_view(spark: SparkSession, name: str, folder: str, format: str = "parquet") -> None:
    """Let the catalogue's view ``name`` show the rows of ``folder``, in place of those it showed before.

    The change is one step in the catalogue, so a query sees either the old version or the new one.
    """
    quoted = ".".join(f"`{part}`" for part in name.split("."))
    spark.sql(f"CREATE OR REPLACE VIEW {quoted} AS SELECT * FROM {format}.`{folder}`")


def committed_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders of all committed versions under ``path``, oldest first, for outputs that add up instead of replacing."""
    commits = f"{path.rstrip('/')}/{VERSIONS}"
    if not path_exists(spark, commits):
        return []
    rows = spark.read.schema("version string, folder string").option("mode", "FAILFAST").json(commits)
    return [row["folder"] for row in rows.orderBy("version").collect()]


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest committed version under ``path``, or None."""
    commits = f"{path.rstrip('/')}/{VERSIONS}"
    if not path_exists(spark, commits):
        return None
    row = (spark.read.schema("version string, folder string").option("mode", "FAILFAST").json(commits)
           .orderBy(F.col("version").desc()).first())
    return row["folder"] if row else None


def read_latest(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """The newest committed version under ``path``."""
    folder = latest_version(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no committed version under {path}")
    return spark.read.format(format).load(folder)


def write_telemetry(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Store telemetry as Snappy Parquet as the new version under ``path``; returns its folder."""
    def save(w: DataFrameWriter, folder: str) -> None:
        w = w.option("compression", "snappy")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(folder)

    return write_version(df, path, save)


def to_json_lines(report: DataFrame, key: str | None = None) -> DataFrame:
    """One JSON object per report row (``json``), next to the key column when given."""
    obj = F.to_json(F.struct(*[F.col(c) for c in report.columns]))
    return report.select(F.col(key), obj.alias("json")) if key else report.select(obj.alias("json"))


def write_report_json(report: DataFrame, path: str, partition_by: str) -> str:
    """Store a report as JSON lines, one folder per key value, as the new version under ``path``.

    Each line is the whole row, key included, so an empty key survives the
    folder name.  Returns the version folder.
    """
    return write_version(to_json_lines(report, partition_by), path,
                         lambda w, folder: w.partitionBy(partition_by).text(folder))


def write_lines(lines: DataFrame, path: str, line_col: str = "line") -> None:
    """Write text records, one per line, into a new folder ``path``."""
    lines.select(F.col(line_col).alias("value")).write.mode("errorifexists").text(path)


def preview(df: DataFrame, n: int = 20) -> None:
    """Print up to ``n`` rows for a person to read."""
    df.show(n, truncate=False)
