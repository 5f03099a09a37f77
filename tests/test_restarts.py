"""Tables stored as folders, late files, repeated ingests and storage errors."""

import os
import time

import pytest

from railscope.plans import ingest, live
from railscope.sources.tables import read_table, read_telemetry
from railscope.streaming.sources import stream_log_files


def test_live_report_reads_a_table_stored_as_part_files(spark, sf001, tmp_path):
    root = tmp_path / "tables"
    root.mkdir()
    for name in os.listdir(sf001):
        if not name.startswith("log_lines"):
            os.symlink(f"{sf001}/{name}", root / name)
    read_table(spark, sf001, "log_lines").repartition(4).write.parquet(str(root / "log_lines.parquet"))
    parts = sorted(map(tuple, live.live_atp_by_bureau(spark, str(root)).collect()))
    assert parts and parts == sorted(map(tuple, live.live_atp_by_bureau(spark, sf001).collect()))


def test_late_files_are_read(spark, tmp_path):
    def lines():
        query = (stream_log_files(spark, str(tmp_path / "in")).writeStream.format("parquet")
                 .option("checkpointLocation", str(tmp_path / "mark")).trigger(availableNow=True).start(str(tmp_path / "out")))
        query.awaitTermination()
        return {row.line for row in spark.read.parquet(str(tmp_path / "out")).collect()}

    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "new.log").write_text("new\n")
    assert lines() == {"new"}
    (tmp_path / "in" / "late.log").write_text("late\n")
    old = time.time() - 10 * 86400
    os.utime(tmp_path / "in" / "late.log", (old, old))
    assert lines() == {"new", "late"}


def test_second_ingest_replaces_the_table(spark, sf001, tmp_path):
    lines = read_table(spark, sf001, "log_lines")
    path = str(tmp_path / "telemetry.parquet")
    ingest.ingest_lines(lines, path)
    once = read_telemetry(spark, str(tmp_path)).count()
    ingest.ingest_lines(lines, path)
    assert once > 0 and read_telemetry(spark, str(tmp_path)).count() == once


def test_other_readers_never_see_two_versions(spark, sf001, tmp_path):
    lines = read_table(spark, sf001, "log_lines")
    path = str(tmp_path / "telemetry.parquet")
    seen = []
    for kept in (lines, lines.where("line_no % 2 = 0")):
        folder = ingest.ingest_lines(kept, path, view="cleansed_view")
        seen.append(spark.table("cleansed_view").count())
        assert seen[-1] == spark.read.parquet(folder).count()
    assert seen[0] > seen[1] > 0
    with pytest.raises(Exception, match="(?i)infer schema"):
        spark.read.parquet(path)
    spark.sql("DROP VIEW cleansed_view")
