"""The cleansed telemetry table kept up to date from the stream of landed lines.

A line is known by its file and number. Spark's state remembers the lines whose records were kept, so that a file that
is delivered again adds nothing, however much later. Lines that cleansing drops are dropped before the state sees them.
The state holds one key for each record of the table; keep it in RocksDB (``build_session(rocksdb_state=True)``) for
large tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from railscope.operators.cleanse import cleanse
from railscope.operators.records import parse_records
from railscope.schema import TELEMETRY_FIELDS
from railscope.session import work_dir
from railscope.streaming.live import CATCH_UP_TRIGGER, PRODUCTION_TRIGGER
from railscope.streaming.sources import stream_lines_table

LINE_KEY = ("path", "line_no")


def new_records(lines: DataFrame) -> DataFrame:
    """Cleansed records of a stream of ``(path, line_no, line)``, each line once."""
    return cleanse(parse_records(lines, keep=LINE_KEY)).dropDuplicates(list(LINE_KEY))


def start_cleansing(lines: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Add each delivery's records to the Parquet table at ``table``; sink and checkpoint together write each once."""
    return (new_records(lines).writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or PRODUCTION_TRIGGER)).start())


def continuous_cleansing(spark: SparkSession, root: str) -> DataFrame:
    """Cleanse the landed lines as a stream until caught up and return the stored table, with each record's line."""
    base = work_dir(spark, "continuous_cleansing")
    start_cleansing(stream_lines_table(spark, root), f"{base}/table", f"{base}/checkpoint", CATCH_UP_TRIGGER).awaitTermination()
    schema = ", ".join(["path string, line_no bigint", *(f"{name} string" for name in TELEMETRY_FIELDS)])
    return spark.read.schema(schema).parquet(f"{base}/table")
