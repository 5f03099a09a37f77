"""Physical plans: pruned scans, one scan for cleansing, no Python in the reports, skew-safe shapes."""

import re

import pytest

from railscope.operators.cleanse import cleanse
from railscope.operators.records import parse_records
from railscope.plans import ingest, profiles, reports, sequences, wire


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(text: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\]]*?>)(?:,|$|\n)", text)


@pytest.mark.parametrize("name,columns", [
    ("atp_by_bureau", {"bureau", "atp_error"}),
    ("atp_by_speed", {"speed", "atp_error"}),
    ("balise_by_build_date", {"balise_id", "balise_error"}),
    ("signal_by_humidity", {"humidity", "signal_error"}),
    ("atp_rollups", {"data_time", "bureau", "atp_error"}),
    ("atp_driver_violations", {"driver_id", "driver_option", "driver_validity", "atp_error"}),
])
def test_reports_read_only_their_columns(spark, sf01, name, columns):
    text = plan(getattr(reports, name)(spark, sf01))
    telemetry = [s for s in read_schemas(text) if "line:" not in s]
    assert telemetry, text
    got = set(re.findall(r"(\w+):string", telemetry[0]))
    assert got == columns


@pytest.mark.parametrize("name", ["atp_by_bureau", "atp_by_factory", "atp_by_build_date", "atp_rollups"])
def test_reports_run_without_python(spark, sf01, name):
    text = plan(getattr(reports, name)(spark, sf01))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_dictionary_reports_join_per_train_counts(spark, sf01):
    text = plan(reports.atp_by_factory(spark, sf01))
    join_at = text.find("Join")
    assert join_at > 0
    below_join = text[join_at:]
    assert "HashAggregate" in below_join, "telemetry must be counted per train before the lookup join"


def test_cleanse_scans_once_without_shuffle(spark, sf01):
    text = plan(ingest.cleanse_telemetry(spark, sf01))
    assert text.count("FileScan") == 1
    assert "Exchange" not in text and "Union" not in text


def test_parse_splits_each_line_once(spark, sf01):
    lines = spark.read.parquet(f"{sf01}/log_lines.parquet")
    assert plan(cleanse(parse_records(lines))).count("split(") == 1


def test_alarm_mark_reaches_the_scan(spark, sf01):
    text = plan(ingest.format_alarm_csv(spark, sf01, mark=5))
    assert "GreaterThan(em_id,5)" in text


@pytest.mark.parametrize("job,key", [(profiles.train_duration_tags, "train_id"), (sequences.train_fault_episodes, "train_id"),
                                     (sequences.alarm_train_state, "_key")])
def test_ordered_jobs_shuffle_their_records_once(spark, sf01, job, key):
    df = job(spark, sf01)
    df.collect()
    exchanges = [line for line in plan(df).split("Initial Plan")[0].splitlines()
                 if re.search(rf"Exchange hashpartitioning\({key}#\d+, _piece#", line)]
    assert len([line for line in exchanges if "ReusedExchange" not in line]) == 1 and len(exchanges) == 2


def test_attribute_tags_scan_telemetry_once(spark, sf01):
    df = profiles.train_attribute_tags(spark, sf01)
    df.collect()
    final = plan(df).split("Initial Plan")[0]
    assert len(re.findall(r"FileScan parquet \S*\[[^\]]*driver_id", final)) == 1


@pytest.mark.parametrize("name", ["decode_wire_envelopes", "wire_telemetry", "ingest_wire_messages"])
def test_wire_messages_are_decoded_once(spark, sf001, name):
    text = plan(getattr(wire, name)(spark, sf001))
    assert text.count("ArrowEvalPython") == 1, text
