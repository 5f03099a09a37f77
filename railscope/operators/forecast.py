"""Forecasts of daily system failures, learned from earlier days only."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railscope.functions.parsing import event_millis

#: What a fault text contains when the whole protection system has failed.
SYSTEM_FAILURE = "当前ATP系统处于故"

DAY_MS = 86_400_000
#: Days before the first forecast whose outcomes are learned from.
LEARN_DAYS = 90
#: Days before a forecast that tell how busy the train is and how often it failed.
RECENT_DAYS = 28
#: A group of equally busy trains counts as much as the overall share once it holds this many days.
GROUP_PRIOR = 5
#: A train's own failures count as much as its group's share once this many days are known.
TRAIN_PRIOR = 60


def _day_number(day: str) -> int:
    return (date(int(day[:4]), int(day[4:6]), int(day[6:])) - date(1970, 1, 1)).days


def _before(window: Window, days: int | None = None) -> Window:
    return window.rowsBetween(Window.unboundedPreceding if days is None else -days, -1)


def forecast_failures(df: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """``(day, train_id, probability, failed)`` for each day and each train that reported on any day before it.

    Trains that report more run more, and fail on more days. Trains are grouped by their records a day over the last
    ``RECENT_DAYS``, and the share of earlier days on which trains of that group failed is the forecast, moved toward
    the overall share for small groups and toward the train's own share as its history grows. Nothing that enters a
    forecast lies on its day or later. Records without train or real time are left out; repeats change nothing about
    ``failed``. A day without records is a day without failure.

    Records are first reduced to one row for each train and day, so a busy train costs no more than a quiet one.
    """
    first, last = _day_number(first_day), _day_number(last_day)
    daily = (df.select("train_id", F.floor(event_millis("data_time") / DAY_MS).cast("int").alias("day"),
                       F.col("atp_error").contains(SYSTEM_FAILURE).alias("failed"))
             .where((F.col("train_id") != F.lit("")) & (F.col("day") <= last))
             .groupBy("train_id", "day").agg(F.count(F.lit(1)).alias("records"), F.max("failed").alias("failed")))
    seen = daily.groupBy("train_id").agg(F.min("day").alias("since")).where(F.col("since") < last)
    calendar = seen.select("train_id", "since", F.explode(
        F.sequence(F.greatest("since", F.lit(first - LEARN_DAYS)), F.lit(last))).alias("day"))

    train = Window.partitionBy("train_id").orderBy("day")
    recent = _before(train, RECENT_DAYS)
    days = (calendar.join(daily, ["train_id", "day"], "left")
            .select("train_id", "day", F.coalesce("records", F.lit(0)).alias("records"), F.coalesce("failed", F.lit(False)).alias("failed"))
            .select("train_id", "day", "failed", F.avg("records").over(recent).alias("_busy"),
                    F.count(F.lit(1)).over(recent).alias("_days"), F.count_if("failed").over(recent).alias("_failures"))
            .where("_busy is not null")
            .withColumn("_group", F.floor(2 * F.log2(1 + F.col("_busy")))))

    # One row for each group and day, and one for all groups together (-1).
    earlier = _before(Window.partitionBy("_in").orderBy("_on"))
    learned = (days.select(F.explode(F.array("_group", F.lit(-1).cast("bigint"))).alias("_in"), F.col("day").alias("_on"), "failed")
               .groupBy("_in", "_on").agg(F.count(F.lit(1)).alias("_n"), F.count_if("failed").alias("_f"))
               .select("_in", "_on", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n"),
                       F.coalesce(F.sum("_f").over(earlier), F.lit(0)).alias("_f")))
    overall = learned.where("_in = -1").select(F.col("_on").alias("_day"), ((F.col("_f") + 1) / (F.col("_n") + 2)).alias("_overall"))

    def toward(failures: str, known: str, expected: Column, weight: int) -> Column:
        return (F.col(failures) + weight * expected) / (F.col(known) + weight)

    group_share = toward("_f", "_n", F.col("_overall"), GROUP_PRIOR)
    return (days.where(F.col("day") >= first)
            .join(learned, (F.col("_group") == F.col("_in")) & (F.col("day") == F.col("_on")))
            .join(overall, F.col("day") == F.col("_day"))
            .select(F.date_format(F.date_from_unix_date("day"), "yyyyMMdd").alias("day"), "train_id",
                    toward("_failures", "_days", group_share, TRAIN_PRIOR).alias("probability"), "failed"))
