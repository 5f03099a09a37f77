import pytest

from railscope.plans import ingest, sql_reports
from railscope.plans.checks import check_sql
from tests.oracle import assert_matches

JOBS = {
    "parse_log_records": ingest.parse_log_records,
    "cleanse_telemetry": ingest.cleanse_telemetry,
    "ingest_log_files": ingest.ingest_log_files,
    "cleansed_atp_by_bureau": ingest.cleansed_atp_by_bureau,
    "filter_keyword_lines": ingest.filter_keyword_lines,
    "format_alarm_csv": ingest.format_alarm_csv,
    "read_dictionaries": ingest.read_dictionaries,
    "read_maintenance_ledger": ingest.read_maintenance_ledger,
    "classify_weather": ingest.classify_weather,
    "enrich_weather": ingest.enrich_weather,
    "enriched_atp_by_weather": ingest.enriched_atp_by_weather,
    "atp_by_bureau_sql": sql_reports.atp_by_bureau_sql,
    "atp_by_build_date_sql": sql_reports.atp_by_build_date_sql,
}


@pytest.mark.parametrize("root", ["sf01", "odd"])
def test_weather_join_past_the_broadcast_limit_gives_the_same_rows(spark, request, root):
    # With no broadcast allowed, the location join falls back to a shuffle join.
    from railscope.operators.weather import enrich_weather
    from railscope.sources.tables import read_table, read_telemetry

    path = request.getfixturevalue(root)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = enrich_weather(read_telemetry(spark, path), read_table(spark, path, "weather_responses"),
                            max_broadcast_rows=0)
        assert "SortMergeJoin" in df._jdf.queryExecution().executedPlan().toString()
        assert_matches(df, path, check_sql("enrich_weather"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
