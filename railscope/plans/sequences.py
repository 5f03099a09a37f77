"""Jobs that follow each train's records in their order: what came last before an alarm, and how faults went on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railscope.functions.parsing import event_millis
from railscope.operators.asof import asof_join
from railscope.operators.episodes import fault_episodes
from railscope.sources.tables import read_table, read_telemetry

#: What an alarm is told about its train, besides the record's time.
TRAIN_STATE = ("uuid", "speed", "level", "mileage", "bureau", "driver_id", "atp_error")


def train_state_at_alarms(alarms: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Each alarm with the last record of its train at or before ``alarm_time``; NULL where there is none.

    The alarm's wall-clock time is compared with the record's. Records of equal time are ranked by ``TRAIN_STATE``.
    """
    def named(column: str) -> Column:
        return F.when(F.col(column) != F.lit(""), F.col(column))

    columns = ("data_time", *TRAIN_STATE)
    alarm = alarms.select("em_id", "train_id", "alarm_time", "alarm_text", named("train_id").alias("_train"))
    records = telemetry.select(named("train_id").alias("_train"), *columns)
    digits = F.regexp_replace(F.col("alarm_time").cast("string"), "[^0-9]", "")
    joined = asof_join(alarm, records, "_train", event_millis(F.substring(digits, 1, 14)), event_millis("data_time"),
                       TRAIN_STATE, columns, "_state")
    return joined.select("em_id", "train_id", "alarm_time", "alarm_text", "_state.*")


def alarm_train_state(spark: SparkSession, root: str) -> DataFrame:
    """For every polled alarm, what its train last reported before it: place, speed, level, driver and fault."""
    return train_state_at_alarms(read_table(spark, root, "alarm_feed"), read_telemetry(spark, root))


def train_fault_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Per train, when each ATP fault began, ended and cleared, however often it was reported in between."""
    return fault_episodes(read_telemetry(spark, root))
