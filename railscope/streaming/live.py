"""Live fault reports: all-time running totals per key from the raw record stream.

A live report parses raw lines (no cleansing), derives its key like the batch
report does (temperature and humidity read as decimals) and keeps the totals in
Spark's state store.  Reports by a looked-up value keep totals by ID; the
dictionary is joined to those totals when they are published, never to streamed
rows, and a changed dictionary takes effect at the next publication.  Each micro-batch upserts the changed keys'
absolute totals into a ``VersionedTable`` and their fault counters (every
metric except ``data_all``) into a counter table, so a restart from the
checkpoint or a replayed batch leaves every total unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railscope.functions.faults import ATP, BALISE, SIGNAL, FaultFamily
from railscope.functions.parsing import event_millis
from railscope.operators.dictionary import SEPARATORS
from railscope.operators.fault_report import fault_report, reaggregate, rollup_rows
from railscope.operators.lookup import lookup
from railscope.operators.records import drop_blank_lines, parse_records
from railscope.plans.catalogue import DIMENSIONS, Dimension, look_up_keys
from railscope.plans.reports import dictionary
from railscope.session import work_dir
from railscope.sinks.counters import COUNTER_KEYS, COUNTER_SCHEMA, VersionedTable, counter_rows, few_files
from railscope.schema import LINES_SCHEMA
from railscope.streaming.sources import stream_lines_table

PRODUCTION_TRIGGER = {"processingTime": "2 seconds"}
CATCH_UP_TRIGGER = {"availableNow": True}


@dataclass(frozen=True)
class LiveReport:
    """A live report: a fault family counted by one dimension."""

    name: str
    family: FaultFamily
    dimension: str  # counter dimension label, e.g. "by_bureau"
    dim: Dimension

    @property
    def key(self) -> str:
        return self.dim.key

    @property
    def state_key(self) -> str:
        """What the running totals are kept by: the key itself, or the ID that it is looked up for."""
        return self.dim.id_col if self.dim.dictionary else self.dim.key


def _live(family: FaultFamily, dimension: str, dim_name: str) -> LiveReport:
    return LiveReport(f"live_{family.name}_{dimension}", family, dimension, DIMENSIONS[dim_name])


LIVE_REPORTS: dict[str, LiveReport] = {r.name: r for r in (
    _live(ATP, "by_build_date", "by_build_date"),
    _live(ATP, "by_bureau", "by_bureau"),
    _live(ATP, "by_type", "by_type"),
    _live(ATP, "by_factory", "by_factory"),
    _live(ATP, "by_speed", "by_speed"),
    _live(ATP, "by_temperature", "by_temperature"),
    _live(ATP, "by_weather", "by_weather"),
    _live(ATP, "by_humidity", "by_humidity"),
    _live(ATP, "by_driver", "by_driver"),
    _live(ATP, "by_train", "by_train"),
    _live(BALISE, "by_build_date", "balise_by_build_date"),
    _live(BALISE, "by_bureau", "balise_by_bureau"),
    _live(BALISE, "by_speed", "by_speed"),
    _live(BALISE, "by_temperature", "by_temperature"),
    _live(BALISE, "by_weather", "by_weather"),
    _live(BALISE, "by_humidity", "by_humidity"),
    _live(BALISE, "by_id", "balise_by_id"),
    _live(SIGNAL, "by_build_date", "signal_by_build_date"),
    _live(SIGNAL, "by_temperature", "by_temperature"),
    _live(SIGNAL, "by_weather", "by_weather"),
    _live(SIGNAL, "by_humidity", "by_humidity"),
    _live(SIGNAL, "by_id", "signal_by_id"),
)}


class StoredDictionaries(Mapping):
    """The dictionaries among the tables at ``root``, read anew each time one is asked for."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def __getitem__(self, name: str) -> DataFrame:
        return dictionary(self.spark, self.root, name)

    def __iter__(self) -> Iterator[str]:
        return iter(SEPARATORS)

    def __len__(self) -> int:
        return len(SEPARATORS)


def live_report(telemetry: DataFrame, report: LiveReport) -> DataFrame:
    """Streaming aggregation of one live report (wide: state key, data_all, all_error, categories)."""
    key = report.state_key if report.dim.dictionary else report.dim.expr("double")
    return fault_report(telemetry, report.family, {report.state_key: key})


def named_totals(totals: DataFrame, report: LiveReport, dictionaries: Mapping[str, DataFrame] | None) -> DataFrame:
    """A live report's stored totals by its own key, with IDs looked up in the dictionary as it is now."""
    if report.dim.dictionary is None:
        return totals
    keyed = lookup(totals, dictionaries[report.dim.dictionary], report.dim.id_col, report.key, by_series=report.dim.by_series)
    return reaggregate(keyed, report.family, {report.key: report.key})


def live_rollups(telemetry: DataFrame, family: FaultFamily = ATP, by: str = "bureau") -> DataFrame:
    """All six time rollups as one never-expiring streaming aggregation."""
    return fault_report(rollup_rows(telemetry, by), family, {"grain": "grain", "period": "period", by: "_rollup_by"})


BatchSink = Callable[[DataFrame, int], None]


def _each_batch(store: VersionedTable, counters: VersionedTable | None,
                to_counters: Callable[[DataFrame], DataFrame] | None, counter_sink: BatchSink | None = None):
    def run(batch: DataFrame, epoch_id: int) -> None:
        held = batch.persist()
        try:
            count = batch.count()
            if not count:
                return
            batch = few_files(batch, count)
            store.upsert(batch, epoch_id)
            if to_counters is not None and (counters is not None or counter_sink is not None):
                rows = to_counters(batch)
                if counters is not None:
                    counters.upsert(rows, epoch_id)
                if counter_sink is not None:
                    counter_sink(rows, epoch_id)
        finally:
            held.unpersist()
    return run


def start_totals(aggregated: DataFrame, store: VersionedTable, checkpoint: str,
                 counters: VersionedTable | None = None,
                 to_counters: Callable[[DataFrame], DataFrame] | None = None,
                 trigger: dict | None = None, name: str | None = None,
                 counter_sink: BatchSink | None = None) -> StreamingQuery:
    """Run a streaming aggregation in update mode, upserting absolute totals per micro-batch.

    Spark runs no micro-batch when no new data arrived; a batch that still
    comes out empty (one run only to move a watermark) writes nothing.  The checkpoint holds
    source offsets and aggregation state; keep one per query.  ``counter_sink``
    (for example ``sinks.kv.counter_writer``) also receives each batch's
    counter rows, as absolute values.
    """
    w = (aggregated.writeStream.outputMode("update")
         .foreachBatch(_each_batch(store, counters, to_counters, counter_sink))
         .option("checkpointLocation", checkpoint)
         .trigger(**(trigger or PRODUCTION_TRIGGER)))
    if name:
        w = w.queryName(name)
    return w.start()


def report_schema(report: LiveReport) -> str:
    """DDL schema of a live report's stored totals, used when nothing has arrived yet."""
    cols = [report.state_key, "data_all", *report.family.metrics]
    return ", ".join(f"{c} {'string' if c == report.state_key else 'bigint'}" for c in cols)


def run_live_report(spark: SparkSession, lines: DataFrame, report: LiveReport, base: str,
                    dictionaries: Mapping[str, DataFrame] | None = None,
                    trigger: dict | None = None,
                    counter_sink: BatchSink | None = None) -> tuple[StreamingQuery, VersionedTable, VersionedTable]:
    """Start one live report under folder ``base`` (checkpoint, totals, counters).

    ``counter_sink`` optionally publishes the counters elsewhere too, such as
    a key-value hash through ``sinks.kv.counter_writer``.  ``dictionaries`` is asked for a dictionary at every
    publication, so one that reads it anew (``StoredDictionaries``) lets changes take effect.
    """
    aggregated = live_report(parse_records(lines), report)
    store = VersionedTable(f"{base}/totals", [report.state_key])
    counters = VersionedTable(f"{base}/counters", COUNTER_KEYS)

    def to_counters(batch: DataFrame) -> DataFrame:
        def rows(totals: DataFrame) -> DataFrame:
            return counter_rows(totals, report.family.name, report.dimension, report.key, report.family.metrics)

        if report.dim.dictionary is None:
            return rows(batch)
        spark = batch.sparkSession
        now = rows(named_totals(store.read(spark), report, dictionaries))
        # Keys that the dictionary no longer gives are counted under others now.
        gone = counters.read(spark, COUNTER_SCHEMA).join(now, list(COUNTER_KEYS), "left_anti")
        return now.unionByName(gone.withColumn("value", F.lit(0).cast("bigint")))

    q = start_totals(aggregated, store, f"{base}/checkpoint", counters, to_counters, trigger, report.name,
                     counter_sink)
    return q, store, counters


def live_report_totals(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Run live report ``name`` over the landed-lines table until caught up; return its final totals."""
    report = LIVE_REPORTS[name]
    dicts = StoredDictionaries(spark, root)
    base = work_dir(spark, name)
    q, store, _ = run_live_report(spark, stream_lines_table(spark, root), report, base, dicts, CATCH_UP_TRIGGER)
    q.awaitTermination()
    cols = [report.key, "data_all", *report.family.metrics]
    return named_totals(store.read(spark, report_schema(report)), report, dicts).select(*cols)


# One query for every live report's counters.

def counter_stream(telemetry: DataFrame, reports: Mapping[str, LiveReport] = LIVE_REPORTS) -> DataFrame:
    """Every live report's fault counters from one stream and one aggregation.

    Each row is fanned out to one (family, dimension, key) element per
    report; one streaming aggregation counts them and the result is unpivoted
    to ``(family, dimension, key, metric, value)`` with each family's own
    metrics.  Reports by a looked-up value have IDs as keys; see ``named_counters``.
    """
    # Each key, fault flag and category is computed once per row, before the fan-out.
    key_cols = {f"_k_{r.dim.name}": F.col(r.dim.id_col) if r.dim.dictionary else r.dim.expr("double") for r in reports.values()}
    families = {r.family.name: r.family for r in reports.values()}
    fam_cols = []
    for fam in families.values():
        fam_cols += [fam.has_fault().alias(f"_fault_{fam.name}"), fam.category_code().alias(f"_cat_{fam.name}")]
    staged = telemetry.select(*[c.cast("string").alias(n) for n, c in key_cols.items()], *fam_cols)
    elements = [F.struct(F.lit(r.family.name).alias("family"), F.lit(r.dimension).alias("dimension"),
                         F.col(f"_k_{r.dim.name}").alias("key"), F.col(f"_fault_{r.family.name}").alias("fault"),
                         F.col(f"_cat_{r.family.name}").alias("cat"))
                for r in reports.values()]
    width = max(len(f.categories) for f in (ATP, BALISE, SIGNAL))
    aggregated = (staged.select(F.explode(F.array(*elements)).alias("_e"))
                  .groupBy(F.col("_e.family").alias("family"), F.col("_e.dimension").alias("dimension"),
                           F.col("_e.key").alias("key"))
                  .agg(F.count_if(F.col("_e.fault")).alias("all_error"),
                       *[F.count_if(F.col("_e.cat") == i).alias(f"c{i}") for i in range(1, width + 1)]))

    def metric_array(fam: FaultFamily) -> Column:
        pairs = [("all_error", "all_error")] + [(name, f"c{i}") for i, (name, _) in enumerate(fam.categories, 1)]
        return F.array(*[F.struct(F.lit(m).alias("metric"), F.col(c).alias("value")) for m, c in pairs])

    metrics = (F.when(F.col("family") == ATP.name, metric_array(ATP))
               .when(F.col("family") == BALISE.name, metric_array(BALISE))
               .otherwise(metric_array(SIGNAL)))
    return (aggregated.select("family", "dimension", "key", F.explode(metrics).alias("_m"))
            .select("family", "dimension", "key", "_m.metric", "_m.value"))


def named_counters(counters: DataFrame, dictionaries: Mapping[str, DataFrame],
                   reports: Mapping[str, LiveReport] = LIVE_REPORTS) -> DataFrame:
    """Counters of all live reports by the reports' own keys, with IDs looked up in the dictionaries as they are now."""
    named = look_up_keys(counters, [(r.family.name, r.dimension, r.dim) for r in reports.values()], dictionaries)
    return named.groupBy(*COUNTER_KEYS).agg(F.sum("value").alias("value"))


def live_fault_counter_totals(spark: SparkSession, root: str) -> DataFrame:
    """Run the all-reports counter query over the landed-lines table; return the counter table."""
    base = work_dir(spark, "live_fault_counters")
    counters = VersionedTable(f"{base}/counters", COUNTER_KEYS)
    stream = counter_stream(parse_records(stream_lines_table(spark, root)))
    q = start_totals(stream, counters, f"{base}/checkpoint", trigger=CATCH_UP_TRIGGER, name="live_fault_counters")
    q.awaitTermination()
    return named_counters(counters.read(spark, COUNTER_SCHEMA), StoredDictionaries(spark, root))


# Time rollups on the stream.

def rollup_totals(spark: SparkSession, root: str, family: FaultFamily, by: str, name: str) -> DataFrame:
    """Never-expiring live rollups of ``family`` (day, hour, minute; network and per ``by``) until caught up."""
    base = work_dir(spark, name)
    keys = ["grain", "period", by]
    store = VersionedTable(f"{base}/totals", keys)
    counters = VersionedTable(f"{base}/counters", COUNTER_KEYS)

    def to_counters(batch: DataFrame) -> DataFrame:
        dimension = F.concat(F.lit("by_"), F.col("grain"), F.when(F.col(by).isNotNull(), F.lit("_bureau"))
                             .otherwise(F.lit("")))
        pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in family.metrics])
        return batch.select(F.lit(family.name).alias("family"), dimension.alias("dimension"),
                            F.concat_ws("|", "period", by).alias("key"), F.explode(pairs).alias("_m")
                            ).select("family", "dimension", "key", "_m.metric", "_m.value")

    stream = live_rollups(parse_records(stream_lines_table(spark, root)), family, by)
    q = start_totals(stream, store, f"{base}/checkpoint", counters, to_counters, CATCH_UP_TRIGGER, name)
    q.awaitTermination()
    columns = [*keys, "data_all", *family.metrics]
    schema = ", ".join(f"{c} {'string' if c in keys else 'bigint'}" for c in columns)
    return store.read(spark, schema).select(*columns)


def live_atp_rollup_totals(spark: SparkSession, root: str) -> DataFrame:
    """Never-expiring live ATP rollups (day, hour, minute; network and per bureau) until caught up."""
    return rollup_totals(spark, root, ATP, "bureau", "live_atp_rollups")


def live_balise_rollup_totals(spark: SparkSession, root: str) -> DataFrame:
    """Never-expiring live balise rollups (day, hour, minute; network and per balise bureau) until caught up."""
    return rollup_totals(spark, root, BALISE, "balise_bureau", "live_balise_rollups")


def watermarked_windows(telemetry: DataFrame, window: str = "1 minute", delay: str = "10 minutes") -> DataFrame:
    """ATP and balise fault totals per event-time window, with a watermark.

    Event time is the record time read as UTC.  The watermark trails the
    latest event time by ``delay``: windows behind it are finalised and their
    state dropped, and records arriving behind it are dropped.  Output is long:
    ``(family, window_start, window_end, metric, value)``.
    """
    events = (telemetry.select(F.timestamp_millis(event_millis("data_time")).alias("event_time"),
                               ATP.has_fault().alias("atp_fault"), ATP.category_code().alias("atp_cat"),
                               BALISE.has_fault().alias("balise_fault"), BALISE.category_code().alias("balise_cat"))
              .where(F.col("event_time").isNotNull()).withWatermark("event_time", delay))
    fams = F.array(
        F.struct(F.lit(ATP.name).alias("family"), F.col("atp_fault").alias("fault"), F.col("atp_cat").alias("cat")),
        F.struct(F.lit(BALISE.name).alias("family"), F.col("balise_fault").alias("fault"),
                 F.col("balise_cat").alias("cat")))
    width = len(ATP.categories)
    agg = (events.select("event_time", F.explode(fams).alias("_f"))
           .groupBy(F.window("event_time", window).alias("w"), F.col("_f.family").alias("family"))
           .agg(F.count(F.lit(1)).alias("data_all"), F.count_if(F.col("_f.fault")).alias("all_error"),
                *[F.count_if(F.col("_f.cat") == i).alias(f"c{i}") for i in range(1, width + 1)]))

    def metric_array(fam: FaultFamily) -> Column:
        pairs = [("data_all", "data_all"), ("all_error", "all_error")]
        pairs += [(name, f"c{i}") for i, (name, _) in enumerate(fam.categories, 1)]
        return F.array(*[F.struct(F.lit(m).alias("metric"), F.col(c).alias("value")) for m, c in pairs])

    metrics = F.when(F.col("family") == ATP.name, metric_array(ATP)).otherwise(metric_array(BALISE))
    return agg.select("family", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      F.explode(metrics).alias("_m")).select("family", "window_start", "window_end",
                                                             "_m.metric", "_m.value")


def live_watermarked_totals(spark: SparkSession, root: str, window: str = "1 minute",
                            delay: str = "10 minutes") -> DataFrame:
    """Run the watermarked window totals over the landed-lines table until caught up."""
    base = work_dir(spark, "live_rollups_watermarked")
    keys = ["family", "window_start", "window_end", "metric"]
    store = VersionedTable(f"{base}/totals", keys)
    stream = watermarked_windows(parse_records(stream_lines_table(spark, root)), window, delay)
    q = start_totals(stream, store, f"{base}/checkpoint", trigger=CATCH_UP_TRIGGER, name="live_rollups_watermarked")
    q.awaitTermination()
    schema = "family string, window_start timestamp, window_end timestamp, metric string, value bigint"
    return store.read(spark, schema).select(*keys, "value")


# Landing: copy non-blank lines to a file sink, exactly once.

def start_landing(lines: DataFrame, sink_path: str, checkpoint: str, trigger: dict | None = None,
                  columns: tuple[str, ...] = ("path", "line_no", "line")) -> StreamingQuery:
    """Continuously write non-blank lines to Parquet at ``sink_path``.

    The file sink and the checkpoint together write each line exactly once,
    also across stops and restarts.
    """
    return (drop_blank_lines(lines).select(*columns).writeStream.format("parquet")
            .option("path", sink_path).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or PRODUCTION_TRIGGER)).start())


def stream_log_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land the non-blank lines of the landed-lines table and return what the sink holds."""
    base = work_dir(spark, "stream_log_landing")
    q = start_landing(stream_lines_table(spark, root), f"{base}/landed", f"{base}/checkpoint", CATCH_UP_TRIGGER)
    q.awaitTermination()
    return spark.read.schema(LINES_SCHEMA).parquet(f"{base}/landed")
