"""Publishing records to a message topic, or to a folder when no broker is at hand.

``format="kafka"`` needs Spark's Kafka connector on the class path and takes
the usual options (``kafka.bootstrap.servers``, ``topic``).  Any file format
writes the records to ``path`` instead; text lines go to text files, binary
values to Parquet.  Records are keyless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def publish(records: DataFrame, column: str, format: str = "text", path: str | None = None,
            options: dict[str, str] | None = None) -> None:
    """Send one keyless record per row (``column`` holds text or bytes)."""
    values = records.select(F.col(column).alias("value"))
    if format == "kafka":
        values.write.format("kafka").options(**(options or {})).save()
        return
    if path is None:
        raise ValueError("a folder path is needed for file output")
    values.write.mode("append").format(format).options(**(options or {})).save(path)


def publish_stream(records: DataFrame, column: str, checkpoint: str, format: str = "text",
                   path: str | None = None, options: dict[str, str] | None = None,
                   trigger: dict | None = None) -> StreamingQuery:
    """Continuously send one keyless record per row of a streaming DataFrame."""
    w = (records.select(F.col(column).alias("value")).writeStream.format(format)
         .option("checkpointLocation", checkpoint).options(**(options or {})))
    if path is not None:
        w = w.option("path", path)
    w = w.trigger(**(trigger or {"processingTime": "2 seconds"}))
    return w.start()
