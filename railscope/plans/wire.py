"""Wire-message jobs: decode captured envelopes, publish record lines, export for replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railscope.operators.nesting import nest_records
from railscope.operators.wire import decode_envelopes, encode_envelopes, message_records
from railscope.schema import TELEMETRY_FIELDS
from railscope.session import work_dir
from railscope.sinks.topics import publish
from railscope.sources.tables import read_table, read_telemetry


def decode_wire_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Captured messages decoded as envelopes; only data messages with a payload remain."""
    return decode_envelopes(read_table(spark, root, "wire_messages"))


def wire_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """Captured data messages decoded to the 55 telemetry columns, keyed by message."""
    records = message_records(read_table(spark, root, "wire_messages"))
    return records.select("topic", "topic_partition", "msg_offset",
                          *[F.col("_t")[i].alias(name) for i, name in enumerate(TELEMETRY_FIELDS)])


def wire_lines(messages: DataFrame) -> DataFrame:
    """Data messages as pipe-joined record lines, keyed by (topic, topic_partition, msg_offset)."""
    return message_records(messages).select("topic", "topic_partition", "msg_offset",
                                            F.array_join("_t", "|").alias("line"))


def ingest_wire_messages(spark: SparkSession, root: str, target: str | None = None,
                         format: str = "text", options: dict[str, str] | None = None) -> DataFrame:
    """Decode captured messages to record lines and publish each line as a keyless record.

    Returns the lines with the keys of their messages, which the published text lacks; they are decoded again only if
    the caller reads them.
    """
    lines = wire_lines(read_table(spark, root, "wire_messages"))
    publish(lines, "line", format, target or work_dir(spark, "wire_lines"), options)
    return lines


def export_wire_messages(spark: SparkSession, root: str, target: str | None = None,
                         format: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Encode every stored telemetry row as a binary data envelope and send it for replay.

    Returns what the target folder holds. Messages for a broker are stored under the working folder first, so that the
    returned table doesn't encode them again.
    """
    values = encode_envelopes(read_telemetry(spark, root))
    folder = work_dir(spark, "wire_export")
    if format == "kafka":
        values.write.parquet(folder)
        stored = spark.read.parquet(folder)
        publish(stored, "value", format, options=options)
        return stored
    publish(values, "value", format, target or folder, options)
    return spark.read.schema(values.schema).format(format).load(target or folder)


def nest_telemetry_records(spark: SparkSession, root: str) -> DataFrame:
    """Telemetry as typed nested groups (head, ATP state, balise, signal, next signal, driver, run)."""
    return nest_records(read_telemetry(spark, root))
