"""Reports over cleansed records, rejected lines and fault rates, against the separate jobs."""

from pyspark.sql import functions as F

from railscope.operators.fault_report import driver_violation_report
from railscope.operators.nesting import GROUPS, nest_records
from railscope.operators.profiles import fault_rates
from railscope.plans import cleansed, ingest, profiles
from railscope.plans.catalogue import dimension_report
from railscope.plans.reports import dictionary
from railscope.schema import TELEMETRY_FIELDS
from tests import rows


def long_rows(report, family, dimension):
    key, *metrics = report.columns
    return {(family, dimension, row[key], metric, row[metric]) for row in report.collect() for metric in metrics}


def test_one_pass_equals_the_separate_reports(spark, odd):
    records = ingest.ingest_log_files(spark, odd).cache()
    expected = long_rows(driver_violation_report(records), "atp", "driver_violations")
    for family, label, dim in cleansed.REPORTS:
        names = {dim.dictionary: dictionary(spark, odd, dim.dictionary)} if dim.dictionary else None
        expected |= long_rows(dimension_report(records, family, dim, names), family.name, label)
    got = [tuple(row) for row in cleansed.cleansed_reports(spark, odd).collect()]
    assert len(got) == len(set(got)) and set(got) == expected
    assert len({row[:2] for row in got}) == 23


def test_every_line_is_kept_or_rejected(spark, sf01):
    rejected = ingest.quarantine_log_lines(spark, sf01)
    lines = spark.read.parquet(f"{sf01}/log_lines.parquet")
    assert rejected.count() + ingest.ingest_log_files(spark, sf01).count() == lines.count()
    # Only rejected lines come back when they are tested again.
    assert ingest.rejected_lines(rejected).exceptAll(rejected).count() == 0


def test_reasons_of_rejected_lines(spark):
    records = [{"atp_type": "300T", "data_time": "20240230000000"}, {"atp_type": "380H"}, {"atp_type": "300H", "atp_error": "休眠"},
               {"atp_type": "300T", "data_time": "20240229000000"}, {"atp_type": "300S"}]
    texts = ["", None, *map(rows.line, records)]
    got = {row.line_no: row.reason for row in ingest.rejected_lines(rows.lines(spark, texts)).collect()}
    assert got == {1: "short", 2: "short", 3: "time", 4: "type", 5: "noise"}


def test_fault_rates(spark, sf01):
    base = {"train_id": "1", "humidity": "50", "temperature": "20", "weather": "", "speed": "100"}
    held = rows.telemetry(spark, [base | {"data_time": "20240101000000", "atp_error": "x"}, base | {"data_time": "20240101003000"},
                                  base | {"data_time": "no time", "atp_error": "x"}, base | {"train_id": "", "data_time": "20240101000000"}])
    got = fault_rates(held).collect()
    assert len(got) == 4 and {tuple(row[1:]) for row in got} == {(2, 1, 1_800_000, 2.0)}
    sums = (profiles.fault_rates_by_condition(spark, sf01).groupBy(F.substring("tag", 1, 3))
            .agg(F.sum("records"), F.sum("faults"), F.sum("duration_ms")).collect())
    assert len(sums) == 4 and len({tuple(row[1:]) for row in sums}) == 1


def test_nested_records_hold_each_value_in_its_place(spark):
    values = {name: str(i + 1) for i, name in enumerate(TELEMETRY_FIELDS)} | {"cross_day": "true"}
    nested = nest_records(rows.telemetry(spark, [values])).first()
    seen = []
    for group, fields in GROUPS.items():
        for field, column, kind in fields:
            value = nested[group][field]
            assert value == (True if kind == "boolean" else values[column] if kind == "string" else float(values[column]))
            seen.append(column)
    assert sorted(seen) == sorted(TELEMETRY_FIELDS)
    assert nested["next_signal"]["mile"] == 1 + TELEMETRY_FIELDS.index("next_signal_mile")
