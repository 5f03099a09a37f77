"""Properties that must hold for any input, checked on generated and stored rows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from railscope.functions.faults import ATP, BALISE
from railscope.operators.fault_report import fault_report, rollups
from railscope.operators.lookup import lookup
from railscope.operators.profiles import duration_tags
from railscope.operators.records import format_records, parse_records
from railscope.functions.parsing import event_millis
from railscope.schema import TELEMETRY_FIELDS
from tests.rows import telemetry

# Made-up field values for generated rows; "|" is left out because it separates fields.
TEXT = st.sampled_from(["", " ", "车载主机", "列车接口单元故障", "司法记录单元及车载主机", "应答器", "道岔", "x", "300T", "京"])
TIMES = st.sampled_from(["20240301101010", "20240301101011", "20240301235959", "2024030110", "", "20240230000000"])
ROW = st.fixed_dictionaries({"train_id": st.sampled_from(["3912088", "2000001", ""]), "bureau": TEXT,
                             "atp_error": TEXT, "balise_error": TEXT, "data_time": TIMES,
                             "uuid": st.sampled_from(["a", "b", ""]), "humidity": st.sampled_from(["50", "", "55.5"]),
                             "speed": st.sampled_from(["12", "NaN", "300.5"]), "weather": TEXT})
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=40), st.integers(1, 7))
def test_report_totals_and_laws(spark, rows, parts):
    df = telemetry(spark, rows).repartition(parts)
    report = fault_report(df, ATP, {"bureau": "bureau"}).collect()
    assert sum(r.data_all for r in report) == len(rows)
    for r in report:
        cats = sum(r[c] for c, _ in ATP.categories)
        assert cats <= r.all_error <= r.data_all


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=40))
def test_results_do_not_depend_on_partitioning(spark, rows):
    df = telemetry(spark, rows)
    a = rollups(df.repartition(1), BALISE, "balise_bureau")
    b = rollups(df.repartition(5), BALISE, "balise_bureau")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=40))
def test_record_lines_round_trip(spark, rows):
    df = telemetry(spark, rows)
    back = parse_records(format_records(df))
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=40))
def test_durations_add_up_to_each_trains_span(spark, rows):
    df = telemetry(spark, rows)
    spans = {r.train_id: r.span for r in df.select("train_id", event_millis("data_time").alias("t"))
             .where("t IS NOT NULL").groupBy("train_id").agg((F.max("t") - F.min("t")).alias("span")).collect()}
    per_kind = {}
    for r in duration_tags(df).collect():
        key = (r.train_id, r.tag.split(":")[0])
        per_kind[key] = per_kind.get(key, 0) + r.duration_ms
    for (train, kind), total in per_kind.items():
        assert total == spans[train]


def test_lookups_never_change_row_counts(spark, sf01):
    tel = spark.read.parquet(f"{sf01}/telemetry.parquet")
    dim = spark.createDataFrame([("3912088", "2013-07"), ("", "blank")], "key string, value string")
    assert lookup(tel, dim, "train_id", "build_date").count() == tel.count()
    assert lookup(tel, dim, "train_id", "factory", by_series=True).count() == tel.count()


def test_all_fields_named():
    assert len(set(TELEMETRY_FIELDS)) == 55
