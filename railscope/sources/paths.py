"""What is stored at a path, on any file system that Spark reads."""

from __future__ import annotations

from pyspark.sql import SparkSession


def matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the files and folders that match; an unreachable or unreadable store raises its own error."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(path)
    return [] if found is None else [status.getPath().getName() for status in found]


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """True if a file or folder matches; an unreachable or unreadable store raises its own error."""
    return len(matching_names(spark, pattern)) > 0
