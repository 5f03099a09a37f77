import pytest
from pyspark.sql import functions as F

from railscope.operators.profiles import duration_tags
from railscope.plans import profiles
from railscope.schema import TELEMETRY_FIELDS

JOBS = {
    "train_fault_context_tags": profiles.train_fault_context_tags,
    "train_attribute_tags": profiles.train_attribute_tags,
    "train_count_tags": profiles.train_count_tags,
    "train_duration_tags": profiles.train_duration_tags,
}


def _rows(spark, records):
    rows = []
    for r in records:
        row = {f: "" for f in TELEMETRY_FIELDS}
        row.update(r)
        rows.append(tuple(row[f] for f in TELEMETRY_FIELDS))
    return spark.createDataFrame(rows, ", ".join(f"{f} string" for f in TELEMETRY_FIELDS))


def test_duration_crosses_noon_and_ignores_input_order(spark):
    base = {"train_id": "3001003", "humidity": "90", "temperature": "15", "weather": "雪", "speed": "11"}
    later = dict(base, data_time="20150109120100", uuid="b", weather="雨")
    earlier = dict(base, data_time="20150109115900", uuid="a")
    lone = {"train_id": "3001004", "data_time": "20150109115900"}
    for order in ([earlier, later, lone], [later, lone, earlier]):
        got = {(r.train_id, r.tag): r.duration_ms for r in duration_tags(_rows(spark, order)).collect()}
        assert got == {("3001003", t): 120_000 for t in ("hum:80~100", "tem:10~30", "wea:雪", "spe:0~100")}


def _brute_force_durations(df):
    """Per (train, tag): gaps to the next row over one window per train, with no splitting."""
    from pyspark.sql import Window

    from railscope.functions.parsing import event_millis
    from railscope.operators.profiles import LABELS, condition_labels

    order = ["t", "uuid", *LABELS]
    rows = (df.select("train_id", event_millis("data_time").alias("t"), "uuid", *condition_labels())
            .where(F.col("t").isNotNull()))
    w = Window.partitionBy("train_id").orderBy(*order)
    gaps = rows.withColumn("gap", F.lead("t").over(w) - F.col("t")).where(F.col("gap").isNotNull())
    tags = gaps.select("train_id", "gap", F.explode(F.array(*[F.col(c) for c in LABELS])).alias("tag"))
    return {(r.train_id, r.tag): r.duration_ms
            for r in tags.groupBy("train_id", "tag").agg(F.sum("gap").alias("duration_ms")).collect()}


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_duration_survives_many_pieces_of_one_train(spark, reuse):
    # A single hot train spread across many pieces must get the same totals as one
    # unsplit window, also when the session does not reuse exchanges.  Gaps are irregular so
    # that a gap lost at one piece boundary cannot hide behind one counted twice at another.
    n = 20000
    step = F.col("id") * 7 + (F.col("id") * F.col("id")) % 13
    df = (spark.range(n).select(
        F.when(F.col("id") % 50 == 0, F.lit("3001004")).otherwise(F.lit("3912088")).alias("train_id"),
        F.date_format(F.timestamp_seconds(F.lit(1709251200) + step), "yyyyMMddHHmmss").alias("data_time"),
        F.format_string("%06d", "id").alias("uuid"),
        (F.col("id") % 97).cast("string").alias("humidity"),
        (F.col("id") % 41 - 20).cast("string").alias("temperature"),
        F.lit("晴").alias("weather"), (F.col("id") % 400).cast("string").alias("speed")))
    full = df.select(*[F.col(c) if c in df.columns else F.lit("").alias(c) for c in TELEMETRY_FIELDS])
    expected = _brute_force_durations(full)
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        got = {(r.train_id, r.tag): r.duration_ms for r in duration_tags(full).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.exchange.reuse", "true")
    assert got == expected
