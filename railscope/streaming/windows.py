"""Live fault totals per bureau for days, hours and minutes, with state that closes.

Each record counts in its day, hour and minute, for ATP faults by ``bureau`` and for balise faults by
``balise_bureau``. The totals of a period stay in Spark's state until it is over for longer than a caller-given delay;
then its state is dropped, and later records of that period with it. Its totals stay in the stored result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railscope.functions.faults import ATP, BALISE, FaultFamily
from railscope.functions.parsing import event_millis
from railscope.operators.fault_report import GRAINS
from railscope.operators.records import parse_records
from railscope.session import work_dir
from railscope.sinks.counters import VersionedTable
from railscope.streaming.live import CATCH_UP_TRIGGER, start_totals
from railscope.streaming.sources import stream_lines_table

PERIOD_MS = {"day": 86_400_000, "hour": 3_600_000, "minute": 60_000}
KEYS = ("family", "grain", "period", "bureau")
COUNTS = ("data_all", "all_error", *(f"c{i}" for i in range(1, max(len(f.categories) for f in (ATP, BALISE)) + 1)))

HOUR_S = 3600


def bureau_windows(telemetry: DataFrame, delay_s: int = HOUR_S) -> DataFrame:
    """Streaming counts per family, grain, period and bureau; ``closes_at`` is the period's end.

    A period closes once it ended more than ``delay_s`` before the latest record of earlier micro-batches. The watermark
    follows the ends of the latest records' periods, the latest of which is the end of their day. It is therefore held
    back by one more day, so that nothing closes too early.
    """
    records = telemetry.select("data_time", event_millis("data_time").alias("_t"), *[
        F.struct(F.lit(family.name).alias("family"), F.col(by).alias("bureau"), family.has_fault().alias("fault"),
                 family.category_code().alias("category")).alias(family.name)
        for family, by in ((ATP, "bureau"), (BALISE, "balise_bureau"))]).where(F.col("_t").isNotNull())

    def end(grain: str) -> Column:
        return F.timestamp_millis((F.floor(F.col("_t") / PERIOD_MS[grain]) + 1) * PERIOD_MS[grain])

    periods = F.array(*[F.struct(F.lit(grain).alias("grain"), F.substring("data_time", 1, length).alias("period"),
                                 end(grain).alias("closes_at")) for grain, length in GRAINS])
    counted = (records.select(F.array(ATP.name, BALISE.name).alias("_families"), periods.alias("_periods"))
               .select("_periods", F.inline("_families")).select("family", "bureau", "fault", "category", F.inline("_periods"))
               .withWatermark("closes_at", f"{delay_s * 1000 + PERIOD_MS['day'] + 1} milliseconds"))
    return counted.groupBy("closes_at", *KEYS).agg(
        F.count(F.lit(1)).alias("data_all"), F.count_if("fault").alias("all_error"),
        *[F.count_if(F.col("category") == i).alias(name) for i, name in enumerate(COUNTS[2:], start=1)])


def start_bureau_windows(lines: DataFrame, base: str, delay_s: int = HOUR_S,
                         trigger: dict | None = None) -> tuple[StreamingQuery, VersionedTable]:
    """Keep the totals of a stream of raw lines under folder ``base`` (checkpoint and totals), every two seconds by default."""
    store = VersionedTable(f"{base}/totals", KEYS)
    query = start_totals(bureau_windows(parse_records(lines), delay_s).drop("closes_at"), store, f"{base}/checkpoint",
                         trigger=trigger, name="live_bureau_windows")
    return query, store


def window_metrics(totals: DataFrame) -> DataFrame:
    """Stored totals as ``(family, grain, period, bureau, metric, value)``, zeros included."""
    def named(family: FaultFamily) -> Column:
        return F.array(*[F.struct(F.lit(metric).alias("metric"), F.col(count).alias("value"))
                         for metric, count in zip(("data_all", *family.metrics), COUNTS)])

    return totals.select(*KEYS, F.inline(F.when(F.col("family") == ATP.name, named(ATP)).otherwise(named(BALISE))))


def live_bureau_windows(spark: SparkSession, root: str, delay_s: int = HOUR_S) -> DataFrame:
    """Fault totals per bureau, day, hour and minute over the landed lines, read as a stream until caught up.

    All files that are there at the start form one micro-batch, so none of their records is late.
    """
    lines = stream_lines_table(spark, root, max_files_per_trigger=None)
    query, store = start_bureau_windows(lines, work_dir(spark, "live_bureau_windows"), delay_s, CATCH_UP_TRIGGER)
    query.awaitTermination()
    schema = ", ".join([*(f"{key} string" for key in KEYS), *(f"{count} bigint" for count in COUNTS)])
    return window_metrics(store.read(spark, schema))
