"""Reports and a cleansed table that take each landed file once."""

import shutil

from pyspark.sql import functions as F

from railscope.operators.cleanse import cleanse
from railscope.operators.records import parse_records
from railscope.plans import cleansed, incremental
from railscope.schema import LINES_SCHEMA
from railscope.sources.tables import read_table
from railscope.streaming.cleansing import LINE_KEY, continuous_cleansing, start_cleansing
from railscope.streaming.live import CATCH_UP_TRIGGER


def rows_of(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_files_are_counted_once_and_add_up(spark, sf01, tmp_path):
    counts = str(tmp_path / "counts")
    lines = read_table(spark, sf01, "log_lines")
    first, second = (row.path for row in lines.select("path").distinct().orderBy("path").limit(2).collect())
    dictionaries = cleansed.report_dictionaries(spark, sf01)
    assert incremental.count_new_files(lines.where(F.col("path") == first), counts)
    before = rows_of(incremental.file_reports(incremental.stored_counts(spark, counts), dictionaries))
    alone = cleansed.all_reports(cleanse(parse_records(lines.where(F.col("path") == first))), dictionaries)
    assert before == sorted([(first, *row) for row in map(tuple, alone.collect()) if row[-1] > 0], key=str)

    # The lines of a counted file are not read again: here they are gone, and would count twice if they weren't.
    noise = lines.where(F.col("path") == first).withColumn("line", F.lit("x|" * 60))
    landed = noise.union(lines.where(F.col("path") == second)).union(spark.createDataFrame([("/none", 1, "short")], LINES_SCHEMA))
    assert incremental.count_new_files(landed, counts) and not incremental.count_new_files(landed, counts)
    stored = incremental.stored_counts(spark, counts)
    after = rows_of(incremental.file_reports(stored, dictionaries))
    assert [row for row in after if row[0] == first] == before and {row[0] for row in after} == {first, second}
    both = cleansed.all_reports(cleanse(parse_records(lines.where(F.col("path").isin(first, second)))), dictionaries)
    assert rows_of(incremental.total_reports(stored, dictionaries)) == rows_of(both)


def test_many_new_files_are_found_by_a_join(spark, sf001, monkeypatch):
    expected = rows_of(incremental.report_counts_by_file(spark, sf001))
    monkeypatch.setattr(incremental, "NAMED_FILES", 0)
    assert expected and rows_of(incremental.report_counts_by_file(spark, sf001)) == expected


def test_new_files_reach_the_scan(spark, sf01):
    lines = read_table(spark, sf01, "log_lines")
    _, fresh = incremental.lines_of_new_files(lines, spark.createDataFrame([], incremental.SCHEMA))
    assert "PushedFilters: [In(path" in fresh._jdf.queryExecution().executedPlan().toString()


def test_lines_delivered_again_add_nothing(spark, sf001, tmp_path):
    lines = read_table(spark, sf001, "log_lines").cache()
    expected = rows_of(cleanse(parse_records(lines, keep=LINE_KEY)))
    assert rows_of(continuous_cleansing(spark, sf001)) == expected

    source, table = tmp_path / "in", str(tmp_path / "table")
    source.mkdir()
    stream = spark.readStream.schema(LINES_SCHEMA).option("recursiveFileLookup", "true").parquet(str(source))

    def deliver(name, *parts):
        for i, part in enumerate(parts):
            part.coalesce(1).write.parquet(str(tmp_path / f"{name}{i}"))
            shutil.move(tmp_path / f"{name}{i}", source / f"{name}{i}")
        start_cleansing(stream, table, str(tmp_path / "checkpoint"), CATCH_UP_TRIGGER).awaitTermination()

    even = lines.where("line_no % 2 = 0")
    deliver("a", even, even)
    deliver("b", lines, even)
    assert rows_of(spark.read.parquet(table)) == expected
    deliver("c", lines)
    assert rows_of(spark.read.parquet(table)) == expected
    lines.unpersist()
