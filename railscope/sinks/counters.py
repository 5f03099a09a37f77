"""Counter stores that hold absolute running totals written by streaming queries.

A streaming aggregation in update mode emits, per micro-batch, the new
absolute totals of every key it touched.  ``VersionedTable`` appends those
rows under ``epoch=<batch id>``; readers take, per key, the row of the
greatest epoch.  Writing absolute values (never increments) makes a replayed
batch harmless: it appends the same totals again for the same epoch.

Every so many batches the store begins a new block ``from=<batch id>`` with a
snapshot of all totals so far.  Reads open the newest block only, so they stay
short on a stream that runs for months.  Nothing is ever deleted; older blocks
are for the owner of the storage to remove.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railscope.sources.paths import matching_names, path_exists

EPOCH = "epoch"

#: Micro-batches to a block by default, and rows to a file.
BLOCK_BATCHES = 200
FILE_ROWS = 1_000_000


def few_files(rows: DataFrame, count: int) -> DataFrame:
    """The ``count`` rows in as few partitions, hence files, as their number needs."""
    return rows.coalesce(max(1, -(-count // FILE_ROWS)))


class VersionedTable:
    """An upsert-by-key table kept as one appended Parquet folder per micro-batch, in blocks that begin with a snapshot.

    The first block is the table's own folder.  A block counts once ``_whole`` says that its snapshot is complete; a
    snapshot cut short by a failure is ignored and written again.
    """

    def __init__(self, path: str, keys: Sequence[str], block_batches: int = BLOCK_BATCHES):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.block_batches = block_batches

    def _block(self, spark: SparkSession, upto: int | None = None) -> tuple[str, int]:
        """Folder and first batch of the newest whole block, of those that begin at batch ``upto`` or before."""
        starts = sorted((int(name.partition("=")[2]) for name in matching_names(spark, f"{self.path}/from=*")), reverse=True)
        for start in starts:
            if (upto is None or start <= upto) and path_exists(spark, f"{self.path}/from={start}/_whole"):
                return f"{self.path}/from={start}", start
        return self.path, 0

    def upsert(self, batch: DataFrame, epoch_id: int) -> None:
        """Record the batch's rows as the current values of their keys."""
        spark, epoch_id = batch.sparkSession, int(epoch_id)
        block, start = self._block(spark, epoch_id)
        if epoch_id - start >= self.block_batches and path_exists(spark, f"{block}/{EPOCH}=*"):
            block = self._begin_block(spark, epoch_id)
        batch.write.mode("append").parquet(f"{block}/{EPOCH}={epoch_id}")

    def _begin_block(self, spark: SparkSession, start: int) -> str:
        """Write the current values as the snapshot that a new block for batches from ``start`` begins with."""
        block = f"{self.path}/from={start}"
        current = self.read(spark).persist()
        try:
            # An unfinished earlier attempt holds some of the same rows, which do no harm.
            few_files(current, current.count()).write.mode("append").parquet(f"{block}/{EPOCH}={start - 1}")
        finally:
            current.unpersist()
        spark.createDataFrame([(start,)], "start bigint").coalesce(1).write.mode("append").json(f"{block}/_whole")
        return block

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """Current value of every key (the row of its greatest epoch)."""
        block, _ = self._block(spark)
        if not path_exists(spark, f"{block}/{EPOCH}=*"):
            if schema is None:
                raise FileNotFoundError(f"no data under {self.path}")
            return spark.createDataFrame([], schema)
        df = spark.read.option("basePath", block).parquet(f"{block}/{EPOCH}=*")
        values = [c for c in df.columns if c not in self.keys and c != EPOCH]
        latest = (df.groupBy(*self.keys)
                  .agg(F.max_by(F.struct(*values), F.col(EPOCH)).alias("_v")))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    def compact(self, spark: SparkSession) -> int | None:
        """Begin a new block after the newest batch now; returns that batch's number."""
        block, _ = self._block(spark)
        epochs = [int(name.partition("=")[2]) for name in matching_names(spark, f"{block}/{EPOCH}=*")]
        if not epochs:
            return None
        self._begin_block(spark, max(epochs) + 1)
        return max(epochs)


def counter_rows(report: DataFrame, family: str, dimension: str, key: str, metrics: Sequence[str]) -> DataFrame:
    """Unpivot report rows to ``(family, dimension, key, metric, value)`` for the given metrics."""
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias("value")) for m in metrics])
    return report.select(F.lit(family).alias("family"), F.lit(dimension).alias("dimension"),
                         F.col(key).cast("string").alias("key"), F.explode(pairs).alias("_m")
                         ).select("family", "dimension", "key", "_m.metric", "_m.value")


COUNTER_KEYS = ("family", "dimension", "key", "metric")
COUNTER_SCHEMA = "family string, dimension string, key string, metric string, value bigint"
