"""Live reports on real file streams: stream equals batch, restarts and replays change nothing."""

from pathlib import Path

from pyspark.sql import functions as F

from railscope.functions.faults import ATP
from railscope.operators.fault_report import fault_report, period_report
from railscope.operators.records import parse_records
from railscope.schema import LINES_SCHEMA
from railscope.sinks.counters import VersionedTable
from railscope.streaming.live import (LIVE_REPORTS, CATCH_UP_TRIGGER, live_rollups, run_live_report, start_landing,
                                      start_totals, watermarked_windows)
from tests.rows import line


def _split_lines(spark, root, out: Path, parts: int = 4):
    """Write the landed-lines table as several Parquet files, one per arrival."""
    df = spark.read.parquet(f"{root}/log_lines.parquet")
    rows = df.orderBy("path", "line_no").collect()
    size = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, LINES_SCHEMA).coalesce(1).write.parquet(str(out / f"batch={i}"))
    return df


def _stream(spark, folder: Path, files_per_trigger: int = 1):
    return (spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", str(files_per_trigger))
            .option("recursiveFileLookup", "true").parquet(str(folder)))


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_live_report_over_several_files_equals_batch(spark, sf01, tmp_path):
    src = tmp_path / "in"
    lines = _split_lines(spark, sf01, src)
    report = LIVE_REPORTS["live_atp_by_bureau"]
    q, store, counters = run_live_report(spark, _stream(spark, src), report, str(tmp_path / "run"),
                                         trigger=CATCH_UP_TRIGGER)
    q.awaitTermination()
    assert len(q.recentProgress) >= 4
    batch = fault_report(parse_records(lines), ATP, {"bureau": "bureau"})
    _same(store.read(spark).select(*batch.columns), batch)
    counted = counters.read(spark)
    assert counted.where(F.col("metric") == "data_all").count() == 0
    assert counted.select("metric").distinct().count() == len(ATP.metrics)


def test_restart_and_replay_leave_totals_unchanged(spark, sf01, tmp_path):
    src = tmp_path / "in"
    lines = _split_lines(spark, sf01, src, parts=3)
    report = LIVE_REPORTS["live_atp_by_train"]
    base = str(tmp_path / "run")
    # First run: one file only, then stop.
    q, store, _ = run_live_report(spark, _stream(spark, src), report, base, trigger={"once": True})
    q.awaitTermination()
    partial = store.read(spark).agg(F.sum("data_all")).first()[0]
    assert 0 < partial < lines.count()
    # Restart from the same checkpoint and catch up.
    q, store, _ = run_live_report(spark, _stream(spark, src), report, base, trigger=CATCH_UP_TRIGGER)
    q.awaitTermination()
    final = store.read(spark)
    batch = fault_report(parse_records(lines), ATP, {"train_id": "train_id"})
    _same(final.select(*batch.columns), batch)
    # Replaying the last batch (its output written a second time) changes nothing.
    last_epoch = max(int(p.name.split("=")[1]) for p in Path(base, "totals").glob("epoch=*"))
    again = spark.read.parquet(f"{base}/totals/epoch={last_epoch}")
    store.upsert(again, last_epoch)
    _same(store.read(spark).select(*batch.columns), batch)


def test_late_record_counts_in_its_own_minute_without_watermark(spark, tmp_path):
    src = tmp_path / "in"
    on_time = line({"data_time": "20240302101010", "bureau": "京", "atp_error": "车载主机"})
    late = line({"data_time": "20240301101010", "bureau": "京"})
    spark.createDataFrame([("/a", 1, on_time)], LINES_SCHEMA).write.parquet(str(src / "b=0"))
    spark.createDataFrame([("/a", 2, late)], LINES_SCHEMA).write.parquet(str(src / "b=1"))
    store = VersionedTable(str(tmp_path / "totals"), ["grain", "period", "bureau"])
    q = start_totals(live_rollups(parse_records(_stream(spark, src)), ATP, "bureau"), store,
                     str(tmp_path / "ckpt"), trigger=CATCH_UP_TRIGGER)
    q.awaitTermination()
    minutes = {r.period: r.data_all for r in store.read(spark).where("grain = 'minute' AND bureau IS NULL").collect()}
    assert minutes == {"202403021010": 1, "202403011010": 1}
    batch = period_report(parse_records(spark.createDataFrame([("/a", 1, on_time), ("/a", 2, late)], LINES_SCHEMA)),
                          ATP, "minute")
    assert {r.minute: r.data_all for r in batch.collect()} == minutes


def test_watermark_drops_records_behind_it(spark, tmp_path):
    src = tmp_path / "in"
    first = [line({"data_time": "20240302120000"}), line({"data_time": "20240302120500"})]
    late = [line({"data_time": "20240301100000"})]
    spark.createDataFrame([("/a", i, t) for i, t in enumerate(first)], LINES_SCHEMA).write.parquet(str(src / "b=0"))
    spark.createDataFrame([("/a", 9, t) for t in late], LINES_SCHEMA).write.parquet(str(src / "b=1"))
    store = VersionedTable(str(tmp_path / "totals"), ["family", "window_start", "window_end", "metric"])
    q = start_totals(watermarked_windows(parse_records(_stream(spark, src)), "1 minute", "10 minutes"), store,
                     str(tmp_path / "ckpt"), trigger=CATCH_UP_TRIGGER)
    q.awaitTermination()
    got = store.read(spark).where("family = 'atp' AND metric = 'data_all'").collect()
    assert sorted(r.window_start.strftime("%d%H%M") for r in got) == ["021200", "021205"]


def test_landing_is_exactly_once_across_restarts(spark, sf01, tmp_path):
    src = tmp_path / "in"
    lines = _split_lines(spark, sf01, src, parts=3)
    sink, ckpt = str(tmp_path / "landed"), str(tmp_path / "ckpt")
    q = start_landing(_stream(spark, src), sink, ckpt, {"once": True})
    q.awaitTermination()
    q = start_landing(_stream(spark, src), sink, ckpt, CATCH_UP_TRIGGER)
    q.awaitTermination()
    landed = spark.read.schema(LINES_SCHEMA).parquet(sink)
    want = lines.where(F.col("line").rlike("[^ \t\r\n]"))
    assert landed.count() == want.count()
    _same(landed, want)
    assert landed.groupBy("path", "line_no").count().where("count > 1").count() == 0


def test_live_report_on_rocksdb_state(spark, sf01, tmp_path):
    from railscope.session import ROCKSDB_STATE_STORE
    from railscope.streaming.sources import stream_lines_table

    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, ROCKSDB_STATE_STORE)
    try:
        report = LIVE_REPORTS["live_signal_by_id"]
        q, store, _ = run_live_report(spark, stream_lines_table(spark, sf01), report, str(tmp_path / "run"),
                                      trigger=CATCH_UP_TRIGGER)
        q.awaitTermination()
    finally:
        spark.conf.set(key, before)
    from railscope.functions.faults import SIGNAL

    lines = spark.read.parquet(f"{sf01}/log_lines.parquet")
    batch = fault_report(parse_records(lines), SIGNAL, {"signal_id": "signal_id"})
    _same(store.read(spark).select(*batch.columns), batch)


def test_wire_relay_stream_equals_batch_lines(spark, sf01, tmp_path):
    from railscope.plans.wire import wire_lines
    from railscope.streaming.relay import start_wire_relay, wire_stream

    q = start_wire_relay(wire_stream(spark, sf01, "wire_messages.parquet"), str(tmp_path / "ckpt"), "text",
                         str(tmp_path / "out"), trigger=CATCH_UP_TRIGGER)
    q.awaitTermination()
    relayed = spark.read.text(str(tmp_path / "out")).withColumnRenamed("value", "line")
    batch = wire_lines(spark.read.parquet(f"{sf01}/wire_messages.parquet")).select("line")
    _same(relayed, batch)


def test_empty_batch_writes_nothing(spark, tmp_path):
    from railscope.streaming.live import _each_batch

    store = VersionedTable(str(tmp_path / "totals"), ["bureau"])
    run = _each_batch(store, None, None)
    run(spark.createDataFrame([], "bureau string, data_all bigint"), 3)
    assert not (tmp_path / "totals").exists()
    run(spark.createDataFrame([("京", 1)], "bureau string, data_all bigint"), 4)
    assert [(r.bureau, r.data_all) for r in store.read(spark).collect()] == [("京", 1)]


def test_file_stream_works_off_a_backlog_in_bounded_batches(spark, tmp_path):
    from railscope.streaming.sources import stream_log_files

    src = tmp_path / "logs"
    src.mkdir()
    for i in range(3):
        (src / f"part-{i}.log").write_text(f"a{i}|x\nb{i}|y\n", encoding="utf-8")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    q = (stream_log_files(spark, str(src), max_files_per_trigger=1).writeStream.format("parquet")
         .option("path", out).option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    q.awaitTermination()
    batches = [p for p in q.recentProgress if p["numInputRows"] > 0]
    assert len(batches) == 3
    got = sorted(r.line for r in spark.read.parquet(out).collect())
    assert got == sorted(f"{k}{i}|{v}" for i in range(3) for k, v in (("a", "x"), ("b", "y")))
