"""Name-to-function index of every job taking (spark, tables root), for the command line and tests."""

from __future__ import annotations

from railscope.plans import cleansed, findings, incremental, ingest, live, profiles, reports, sequences, sql_reports, wire

_REPORTS = (
    "atp_by_bureau", "atp_by_type", "atp_by_train", "atp_by_speed", "atp_by_temperature",
    "atp_by_weather", "atp_by_humidity", "atp_by_factory", "atp_by_model", "atp_by_build_date",
    "atp_by_build_date_clean", "atp_by_build_date_dirty", "atp_driver_violations",
    "balise_by_build_date", "balise_by_bureau", "balise_by_speed", "balise_by_temperature",
    "balise_by_weather", "balise_by_humidity", "balise_by_id",
    "signal_by_build_date", "signal_by_temperature", "signal_by_weather", "signal_by_humidity",
    "signal_by_id",
    "atp_by_day", "atp_by_hour", "atp_by_minute", "atp_by_day_bureau", "atp_by_hour_bureau",
    "atp_by_minute_bureau",
    "balise_by_day", "balise_by_hour", "balise_by_minute", "balise_by_day_bureau",
    "balise_by_hour_bureau", "balise_by_minute_bureau",
    "atp_rollups", "balise_rollups",
)

BATCH_REPORTS = {name: getattr(reports, name) for name in _REPORTS if name not in
                 ("atp_by_build_date_clean", "atp_by_build_date_dirty")}

JOBS = {
    **{name: getattr(reports, name) for name in _REPORTS},
    "atp_by_bureau_sql": sql_reports.atp_by_bureau_sql,
    "atp_by_build_date_sql": sql_reports.atp_by_build_date_sql,
    **{name: getattr(ingest, name) for name in (
        "parse_log_records", "cleanse_telemetry", "ingest_log_files", "cleansed_atp_by_bureau",
        "filter_keyword_lines", "format_alarm_csv", "read_dictionaries", "read_maintenance_ledger",
        "classify_weather", "enrich_weather", "enriched_atp_by_weather", "quarantine_log_lines")},
    **{name: getattr(profiles, name) for name in (
        "train_fault_context_tags", "train_attribute_tags", "train_count_tags", "train_duration_tags",
        "train_profiles", "train_profile_map", "fault_rates_by_condition")},
    **{name: getattr(wire, name) for name in (
        "decode_wire_envelopes", "ingest_wire_messages", "export_wire_messages", "nest_telemetry_records",
        "wire_telemetry")},
    **{name: getattr(live, name) for name in dir(live) if name.startswith("live_") or name == "stream_log_landing"},
    "alarm_train_state": sequences.alarm_train_state,
    "train_fault_episodes": sequences.train_fault_episodes,
    **{name: getattr(findings, name) for name in (
        "forecast_system_failures", "trackside_or_train_faults", "fault_precursors", "audit_build_months")},
    "continuous_cleansing": live.continuous_cleansing,
    "cleansed_reports": cleansed.cleansed_reports,
    "report_counts_by_file": incremental.report_counts_by_file,
}
