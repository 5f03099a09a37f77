import pytest

from railscope.plans import live
from railscope.plans.checks import check_sql
from railscope.streaming.live import LIVE_REPORTS
from tests.oracle import assert_matches


def test_watermarked_windows_equal_batch_minutes_when_nothing_is_late(spark, sf01):
    # The whole table arrives in one micro-batch, so no record is behind the watermark:
    # every one-minute window must equal a plain batch count per truncated minute.
    from pyspark.sql import functions as F

    from railscope.functions.faults import ATP, BALISE
    from railscope.functions.parsing import event_millis
    from railscope.operators.records import parse_records
    from railscope.streaming.live import live_watermarked_totals

    got = {(r.family, r.window_start, r.metric): r.value for r in live_watermarked_totals(spark, sf01).collect()}
    rows = (parse_records(spark.read.parquet(f"{sf01}/log_lines.parquet"))
            .withColumn("_m", F.date_trunc("minute", F.timestamp_millis(event_millis("data_time"))))
            .where(F.col("_m").isNotNull()))
    want = {}
    for fam in (ATP, BALISE):
        aggs = [F.count(F.lit(1)).alias("data_all"), F.count_if(fam.has_fault()).alias("all_error")]
        aggs += [F.count_if(fam.category_code() == i).alias(name) for i, (name, _) in enumerate(fam.categories, 1)]
        for r in rows.groupBy("_m").agg(*aggs).collect():
            for metric, value in r.asDict().items():
                if metric != "_m":
                    want[(fam.name, r["_m"], metric)] = value
    assert len(got) > 0
    assert got == want


def test_live_report_with_dictionaries_past_the_broadcast_limit(spark, sf01):
    # Dictionaries that are not broadcast are joined to the stored totals by a shuffle join.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert_matches(live.live_atp_by_build_date(spark, sf01), sf01, check_sql("live_atp_by_build_date"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_a_changed_dictionary_takes_effect_at_the_next_publication(spark, tmp_path):
    from railscope.schema import LINES_SCHEMA
    from railscope.streaming.live import CATCH_UP_TRIGGER, named_totals, run_live_report
    from tests.rows import line

    report, source, base = LIVE_REPORTS["live_atp_by_build_date"], tmp_path / "in", str(tmp_path / "run")
    source.mkdir()
    stream = spark.readStream.schema(LINES_SCHEMA).option("recursiveFileLookup", "true").parquet(str(source))

    def deliver(months, *trains):
        """Counters that aren't 0, and the report, after one more delivery under the dictionary ``months``."""
        rows = [("/a", i, line({"train_id": train, "atp_error": "x"})) for i, train in enumerate(trains)]
        spark.createDataFrame(rows, LINES_SCHEMA).coalesce(1).write.parquet(str(source / str(len(list(source.iterdir())))))
        dictionaries = {"train_build": spark.createDataFrame(months, "key string, value string")}
        query, store, counters = run_live_report(spark, stream, report, base, dictionaries, CATCH_UP_TRIGGER)
        query.awaitTermination()
        counted = {row.key: row.value for row in counters.read(spark).where("metric = 'all_error' and value > 0").collect()}
        assert counted == {row.build_date: row.all_error for row in named_totals(store.read(spark), report, dictionaries).collect()}
        return counted

    assert deliver([("1", "2013-05")], "1", "2", "2") == {"2013-05": 1, "2": 2}
    assert deliver([("1", "2013-05"), ("2", "2013-05")], "3") == {"2013-05": 3, "3": 1}
