"""Relay of binary wire messages to record lines, as a stream.

Captured or subscribed protobuf messages arrive as a streaming DataFrame
with a binary ``value`` column (a Kafka subscription, or Parquet files of
captured messages).  Data messages are decoded and each becomes one keyless
pipe-delimited record line on the target topic or folder; other messages are
dropped.  The checkpoint makes the relay resume where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railscope.operators.wire import message_records
from railscope.schema import WIRE_SCHEMA
from railscope.sinks.topics import publish_stream
from railscope.streaming.sources import MAX_FILE_AGE


def wire_stream(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Captured wire messages (``topic, topic_partition, msg_offset, received_at, value``) arriving as Parquet files."""
    r = spark.readStream.schema(WIRE_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if glob:
        r = r.option("pathGlobFilter", glob)
    return r.parquet(folder)


def record_lines(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Data messages as record lines; works on batch and streaming input alike."""
    return message_records(messages, value_col, keep=()).select(F.array_join("_t", "|").alias("line"))


def start_wire_relay(messages: DataFrame, checkpoint: str, format: str = "text", path: str | None = None,
                     options: dict[str, str] | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Continuously decode messages and publish their record lines (Kafka or a folder)."""
    return publish_stream(record_lines(messages), "line", checkpoint, format, path, options, trigger)
