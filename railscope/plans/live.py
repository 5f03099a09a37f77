"""Live reports as jobs of (spark, tables root): run until caught up with the landed lines.

In production the same definitions run continuously with a two-second
trigger on a topic or a landing folder (see ``railscope.streaming.live``);
here each job reads the stored landed-lines table as a stream, runs every
available micro-batch, and returns the final totals from its counter store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railscope.streaming import cleansing, live, windows


def live_atp_by_build_date(spark: SparkSession, root: str) -> DataFrame:
    """Running totals of ATP faults by category for each build month."""
    return live.live_report_totals(spark, root, "live_atp_by_build_date")


def live_atp_by_bureau(spark: SparkSession, root: str) -> DataFrame:
    """Running totals of ATP faults by category for each bureau."""
    return live.live_report_totals(spark, root, "live_atp_by_bureau")


def live_atp_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Running totals of ATP faults by category for each ATP type."""
    return live.live_report_totals(spark, root, "live_atp_by_type")


def live_atp_by_factory(spark: SparkSession, root: str) -> DataFrame:
    """Running totals of ATP faults by category for each train manufacturer."""
    return live.live_report_totals(spark, root, "live_atp_by_factory")


def live_atp_by_speed(spark: SparkSession, root: str) -> DataFrame:
    """Running totals of ATP faults by category for each speed band."""
    return live.live_report_totals(spark, root, "live_atp_by_speed")


def live_atp_by_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Running totals of ATP faults by category for each temperature band."""
    return live.live_report_totals(spark, root, "live_atp_by_temperature")


def live_atp_by_weather(spark: SparkSession, root: str) -> DataFrame:
    """Running totals of ATP faults by category for each weather label."""
    return live.live_report_totals(spark, root, "live_atp_by_weather")


def live_atp_by_humidity(spark: SparkSession, root: str) -> DataFrame:
    """Running totals of ATP faults by category for each humidity band."""
    return live.live_report_totals(spark, root, "live_atp_by_humidity")


def live_atp_by_driver(spark: SparkSession, root: str) -> DataFrame:
    """Running totals of ATP faults by category for each head-of-packet driver."""
    return live.live_report_totals(spark, root, "live_atp_by_driver")


def live_atp_by_train(spark: SparkSession, root: str) -> DataFrame:
    """Running totals of ATP faults by category for each train."""
    return live.live_report_totals(spark, root, "live_atp_by_train")


def live_balise_by_build_date(spark: SparkSession, root: str) -> DataFrame:
    """Running totals of balise-side faults by category for each build month."""
    return live.live_report_totals(spark, root, "live_balise_by_build_date")


def live_balise_by_bureau(spark: SparkSession, root: str) -> DataFrame:
    """Running totals of balise-side faults by category for each bureau."""
    return live.live_report_totals(spark, root, "live_balise_by_bureau")


def live_balise_by_speed(spark: SparkSession, root: str) -> DataFrame:
    """Running totals of balise-side faults by category for each speed band."""
    return live.live_report_totals(spark, root, "live_balise_by_speed")


def live_balise_by_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Running totals of balise-side faults by category for each temperature band."""
    return live.live_report_totals(spark, root, "live_balise_by_temperature")


def live_balise_by_weather(spark: SparkSession, root: str) -> DataFrame:
    """Running totals of balise-side faults by category for each weather label."""
    return live.live_report_totals(spark, root, "live_balise_by_weather")


def live_balise_by_humidity(spark: SparkSession, root: str) -> DataFrame:
    """Running totals of balise-side faults by category for each humidity band."""
    return live.live_report_totals(spark, root, "live_balise_by_humidity")


def live_balise_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Running totals of balise-side faults by category for each balise."""
    return live.live_report_totals(spark, root, "live_balise_by_id")


def live_signal_by_build_date(spark: SparkSession, root: str) -> DataFrame:
    """Running totals of signal faults by category for each build month."""
    return live.live_report_totals(spark, root, "live_signal_by_build_date")


def live_signal_by_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Running totals of signal faults by category for each temperature band."""
    return live.live_report_totals(spark, root, "live_signal_by_temperature")


def live_signal_by_weather(spark: SparkSession, root: str) -> DataFrame:
    """Running totals of signal faults by category for each weather label."""
    return live.live_report_totals(spark, root, "live_signal_by_weather")


def live_signal_by_humidity(spark: SparkSession, root: str) -> DataFrame:
    """Running totals of signal faults by category for each humidity band."""
    return live.live_report_totals(spark, root, "live_signal_by_humidity")


def live_signal_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Running totals of signal faults by category for each signal."""
    return live.live_report_totals(spark, root, "live_signal_by_id")


def live_fault_counters(spark: SparkSession, root: str) -> DataFrame:
    """One counter table of every live report: (family, dimension, key, metric, value)."""
    return live.live_fault_counter_totals(spark, root)


def live_atp_rollups(spark: SparkSession, root: str) -> DataFrame:
    """Live ATP totals per day, hour and minute, network-wide and per bureau, never expiring."""
    return live.live_atp_rollup_totals(spark, root)


def live_balise_rollups(spark: SparkSession, root: str) -> DataFrame:
    """Live balise totals per day, hour and minute, network-wide and per balise bureau, never expiring."""
    return live.live_balise_rollup_totals(spark, root)


def live_rollups_watermarked(spark: SparkSession, root: str) -> DataFrame:
    """Live ATP and balise totals per one-minute event-time window; late records past the watermark drop."""
    return live.live_watermarked_totals(spark, root)


def stream_log_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land non-blank lines exactly once, resumable from a checkpoint; return the landed lines."""
    return live.stream_log_landing(spark, root)


def live_bureau_windows(spark: SparkSession, root: str) -> DataFrame:
    """ATP and balise fault totals per bureau for days, hours and minutes; periods that are over leave the state."""
    return windows.live_bureau_windows(spark, root)


def continuous_cleansing(spark: SparkSession, root: str) -> DataFrame:
    """The cleansed table as the stream of landed lines keeps it, each line once however often it is delivered."""
    return cleansing.continuous_cleansing(spark, root)
