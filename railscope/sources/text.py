"""Raw landed text: nested folders of log files and dictionary files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_raw_lines(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Every line under ``path``, walking nested folders, as ``(path, line)``.

    ``path`` is the file the line came from.  Lines keep their text exactly,
    including a trailing carriage return.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.text(path)
    return df.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))


# Order columns of ``read_ordered_lines``, for ``read_dictionary(..., order=LINE_ORDER)``.
LINE_ORDER = ("path", "split_start", "row_id")


def read_ordered_lines(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Lines with columns that order them within their file, for "last line wins" rules.

    Files carry no line numbers; ``(path, split_start, row_id)`` increases with
    the position in the file: the byte offset of the split read, then a row id
    that grows within the split.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.text(path)
    return df.select(F.col("_metadata.file_path").alias("path"),
                     F.col("_metadata.file_block_start").alias("split_start"),
                     F.monotonically_increasing_id().alias("row_id"), F.col("value").alias("line"))
