"""Jobs that follow a train's records in order, against statements and unsplit versions."""

import random

import pytest
from pyspark.sql import functions as F

from railscope.operators.asof import asof_join
from railscope.operators.episodes import fault_episodes
from railscope.plans import sequences
from railscope.plans.checks import check_sql
from tests.oracle import assert_matches
from tests.rows import telemetry


@pytest.mark.parametrize("name", ["alarm_train_state", "train_fault_episodes"])
@pytest.mark.parametrize("root", ["sf01", "odd"])
def test_job_matches_duckdb(spark, request, root, name):
    path = request.getfixturevalue(root)
    assert_matches(getattr(sequences, name)(spark, path), path, check_sql(name))


@pytest.mark.parametrize("piece_ms", [1, 7, 1000])
def test_asof_join_equals_a_plain_lookup(spark, piece_ms):
    pick = random.Random(piece_ms)
    keys = ["busy"] * 8 + ["a", "b", None]
    known = [(pick.choice(keys), pick.choice([None, *range(60)]), pick.choice("xyz"), pick.choice(["", None, "p"])) for _ in range(150)]
    asked = [(i, pick.choice([*keys, "new"]), pick.choice([None, *range(-5, 90)])) for i in range(200)]
    right = spark.createDataFrame(known, "key string, at long, tie string, value string")
    left = spark.createDataFrame(asked, "id long, key string, at long").repartition(3)
    got = asof_join(left, right, "key", F.col("at"), F.col("at"), ["tie", "value"], ["at", "tie", "value"], "last", piece_ms).collect()

    def last(key, at):
        fit = [row[1:] for row in known if None not in (key, at, row[1]) and row[0] == key and row[1] <= at]
        return max(fit, key=lambda row: (row[0], row[1], row[2] is not None, row[2]), default=None)

    assert len(got) == len(asked)
    assert {row.id: row.last and tuple(row.last) for row in got} == {i: last(key, at) for i, key, at in asked}


def test_alarm_state_ignores_repeats_and_later_records(spark):
    alarms = spark.sql("""SELECT * FROM VALUES (1L, 't', TIMESTAMP_NTZ'2024-03-01 10:00:00.5', 'x'), (2L, 't', TIMESTAMP_NTZ'2024-03-01 09:59:59', 'x'),
        (3L, '', TIMESTAMP_NTZ'2024-03-01 10:00:00', 'x'), (4L, 't', NULL, NULL) AS alarms(em_id, train_id, alarm_time, alarm_text)""")
    first = {"train_id": "t", "data_time": "20240301100000", "uuid": "a", "speed": "9"}
    records = [first, first, dict(first, speed="10"), dict(first, data_time="20240301100001"), dict(first, data_time="20240230000000"),
               dict(first, train_id="")]
    got = {row.em_id: (row.data_time, row.speed) for row in sequences.train_state_at_alarms(alarms, telemetry(spark, records)).collect()}
    assert got == {1: ("20240301100000", "9"), 2: (None, None), 3: (None, None), 4: (None, None)}


def plain_episodes(records):
    out = []
    for train in sorted({r["train_id"] for r in records}):
        rows = sorted((r["data_time"], r["uuid"], r["atp_error"]) for r in records if r["train_id"] == train)
        number, before = 0, ""
        for at, _, error in rows:
            if out and out[-1][0] == train and out[-1][5] is None and error != before:
                out[-1][5] = at
            if error and error == before:
                out[-1][4], out[-1][6] = at, out[-1][6] + 1
            elif error:
                number += 1
                out.append([train, number, error, at, at, None, 1])
            before = error
    return sorted(map(tuple, out))


@pytest.mark.parametrize("piece_ms", [1000, 60_000, 10**12])
def test_episodes_are_the_same_however_a_train_is_cut(spark, piece_ms):
    # A busy train with runs that cross many pieces, beside quiet ones.
    pick = random.Random(1)
    records, error = [], ""
    for i in range(600):
        error = pick.choice(["", " ", "main", "main"]) if pick.random() < 0.3 else error
        second = i // 2 + (900 if i > 400 else 0)
        records.append({"train_id": "busy" if i % 9 else "quiet", "data_time": f"20240301{10 + second // 3600}{second // 60 % 60:02}{second % 60:02}",
                        "uuid": str(i % 5), "atp_error": error})
    got = fault_episodes(telemetry(spark, records), piece_ms).collect()
    assert sorted(map(tuple, got)) == plain_episodes(records)
    assert sum(row.reports for row in got) == sum(r["atp_error"] != "" for r in records)
