"""Jobs that look for causes, against statements, plain versions and held-out days."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from railscope.operators.audit import audit_months
from railscope.operators.defects import defect_factors
from railscope.operators.forecast import SYSTEM_FAILURE, forecast_failures
from railscope.operators.precursors import fault_precursors
from railscope.plans import findings
from railscope.plans.checks import check_sql
from railscope.sources.tables import read_telemetry
from tests.oracle import assert_matches
from tests.rows import telemetry


@pytest.mark.parametrize("name", ["fault_precursors", "audit_build_months"])
@pytest.mark.parametrize("root", ["sf01", "odd"])
def test_job_matches_duckdb(spark, request, root, name):
    path = request.getfixturevalue(root)
    assert_matches(getattr(findings, name)(spark, path), path, check_sql(name))


def test_precursors_at_the_edges_of_the_hour(spark):
    records = [{"train_id": "1", "data_time": time, "atp_error": atp, "signal_error": signal} for time, atp, signal in (
        ("20240301095959", "", "电源"), ("20240301105959", "车载主机", ""), ("20240301110000", "车载主机", ""),
        ("20240301110000", "", "灯泡"), ("20240230110000", "车载主机", "灯泡"))]
    got = {(row.precursor, row.fault): row for row in fault_precursors(telemetry(spark, records)).collect()}
    assert len(got) == 16 * 8
    assert tuple(got["signal:power", "atp:main"])[2:] == (2, 1, 0.25, 2.0)
    assert tuple(got["atp:main", "atp:main"])[2:] == (2, 1, 0.5, 1.0)
    assert tuple(got["signal:bulb", "atp:main"])[2:] == (2, 0, 0.0, None)
    assert tuple(got["signal:power", "atp:jru"])[2:] == (0, 0, 0.25, None)
    nothing = fault_precursors(telemetry(spark, [])).collect()
    assert len(nothing) == 16 * 8 and {tuple(row)[2:] for row in nothing} == {(0, 0, None, None)}


def plain_factors(records, rounds):
    share = sum(error != "" for _, _, error in records) / len(records)
    factors = defaultdict(lambda: 1.0)
    for _ in range(rounds):
        for mine, other in ((0, 1), (1, 0)):
            faults, expected = defaultdict(int), defaultdict(float)
            for record in records:
                faults[mine, record[mine]] += record[2] != ""
                expected[mine, record[mine]] += factors[other, record[other]]
            factors.update({one: (faults[one] + 1) / (share * expected[one] + 1) for one in faults})
    return factors


def test_defect_factors_equal_a_plain_version(spark, odd):
    df = read_telemetry(spark, odd).where("train_id <> '' and balise_id <> ''").select("balise_id", "train_id", "balise_error")
    want = plain_factors([tuple(row) for row in df.collect()], 10)
    got = findings.trackside_or_train_faults(spark, odd).collect()
    assert {(("balise", "train").index(row.kind), row.id): row.factor for row in got} == pytest.approx(dict(want))
    for column in ("reports", "faults"):
        assert len({sum(row[column] for row in got if row.kind == kind) for kind in ("balise", "train")}) == 1


def test_a_bad_balise_is_told_from_the_trains_that_pass_it(spark):
    records = [{"balise_id": str(b), "train_id": str(t), "balise_error": " " if b == 3 else ""} for b in range(9) for t in range(9)]
    got = {(row.kind, row.id): row.factor for row in defect_factors(telemetry(spark, records)).collect()}
    assert got["balise", "3"] > 3 and max(factor for key, factor in got.items() if key != ("balise", "3")) < 1.2


def test_defect_factors_without_faults_or_records(spark):
    quiet = defect_factors(telemetry(spark, [{"balise_id": "1", "train_id": "2"}, {"balise_id": "1"}])).collect()
    assert sorted(map(tuple, quiet)) == [("balise", "1", 1, 0, 1.0), ("train", "2", 1, 0, 1.0)]
    assert defect_factors(telemetry(spark, [])).collect() == []


def test_forecasts_beat_the_overall_share(spark, sf1):
    rows = findings.forecast_system_failures(spark, sf1).collect()
    share = sum(row.failed for row in rows) / len(rows)
    assert len(rows) >= 2000 and all(0 <= row.probability <= 1 for row in rows)
    assert sum((row.probability - row.failed) ** 2 for row in rows) <= 0.98 * sum((share - row.failed) ** 2 for row in rows)


def test_forecasts_know_nothing_of_their_day_or_later(spark, sf01):
    df = read_telemetry(spark, sf01).select("train_id", "data_time", "atp_error")
    changed = df.where("data_time < '20240320'").unionByName(
        spark.createDataFrame([("new", "20240320120000", SYSTEM_FAILURE), ("2000000", "20240321120000", SYSTEM_FAILURE)], df.schema))

    def forecasts(source):
        return {(row.day, row.train_id): row.probability
                for row in forecast_failures(source, "20240315", "20240322").where(F.col("day") <= "20240320").collect()}

    assert forecasts(df) == forecasts(changed) != {}


def test_forecast_rows(spark):
    pick = random.Random(3)
    records = [{"train_id": train, "data_time": f"{day}{pick.randrange(10, 24)}0000", "atp_error": error} for train, day, error in (
        ("a", "20240101", ""), ("a", "20240314", "x" + SYSTEM_FAILURE), ("a", "20240316", SYSTEM_FAILURE), ("a", "20240316", ""),
        ("b", "20240315", SYSTEM_FAILURE), ("c", "20240316", ""), ("", "20240101", ""), ("d", "20240230", ""), ("old", "19000101", ""))]
    got = {(row.day, row.train_id): row.failed for row in forecast_failures(telemetry(spark, records), "20240315", "20240316").collect()}
    assert got == {("20240315", "a"): False, ("20240316", "a"): True, ("20240316", "b"): False, ("20240315", "old"): False, ("20240316", "old"): False}


def test_audit_names_the_first_problem(spark):
    def lines(texts):
        return spark.createDataFrame([("/d", i, text) for i, text in enumerate(texts)], "path string, line_no long, line string")

    builds = lines(["1|2019-05", "1|2019-05", "2|2019-05", "2|2019-06", "3|2019-13", "4|", "5|2019-05\n", "6|x", "6|2019-05", "short", "|2019"])
    df = telemetry(spark, [{"train_id": i} for i in ("1", "2", "2", "7", "")])
    got = audit_months(df, {"train": ("train_id", builds, "|")}).collect()
    assert sorted(map(tuple, got)) == [
        ("train", "2", "2019-06", "conflict", 2), ("train", "3", "2019-13", "malformed", 0), ("train", "4", "", "empty", 0),
        ("train", "5", "2019-05\n", "malformed", 0), ("train", "6", "2019-05", "conflict", 0), ("train", "7", None, "missing", 1)]
