"""Streaming inputs: a message topic, a folder of landed log files, or a landed-lines table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railscope.schema import LINES_SCHEMA

# Most new files one micro-batch takes, so a backlog (after an outage, or at
# the first start over a full folder) is worked off in bounded batches.
DEFAULT_MAX_FILES_PER_TRIGGER = 1000

# Files count as new however much older they are than the newest one seen:
# Spark's default skips those delivered more than a week late.
MAX_FILE_AGE = "36500d"


def read_stream(spark: SparkSession, format: str = "kafka", options: dict[str, str] | None = None) -> DataFrame:
    """Record lines from a message topic; only message values are used.

    For Kafka pass ``kafka.bootstrap.servers`` and ``subscribe``; the start
    defaults to the earliest offset, and after a restart the query's
    checkpoint decides where reading resumes.  Pass ``maxOffsetsPerTrigger``
    to bound how much of a backlog one micro-batch takes.
    """
    opts = {"startingOffsets": "earliest", **(options or {})} if format == "kafka" else dict(options or {})
    df = spark.readStream.format(format).options(**opts).load()
    return df.select(F.col("value").cast("string").alias("line"))


def stream_log_files(spark: SparkSession, folder: str, glob: str | None = None,
                     max_files_per_trigger: int | None = DEFAULT_MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Lines of new text files arriving in ``folder``, with the file they came from.

    Each micro-batch takes at most ``max_files_per_trigger`` new files (None: all of them).
    """
    r = spark.readStream.option("lineSep", "\n").option("maxFileAge", MAX_FILE_AGE)
    if glob:
        r = r.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.text(folder).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))


def stream_lines_table(spark: SparkSession, root: str, table: str = "log_lines",
                       max_files_per_trigger: int | None = DEFAULT_MAX_FILES_PER_TRIGGER) -> DataFrame:
    """A stored ``(path, line_no, line)`` table, one file or a folder of part files, read as a stream of new files.

    Each micro-batch takes at most ``max_files_per_trigger`` new files (None: all of them).
    """
    r = spark.readStream.schema(LINES_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # As a pattern, the path may name a single file too; a stream takes a plain path for a folder.
    return r.parquet(f"{root.rstrip('/')}/{table}.parque[t]")
