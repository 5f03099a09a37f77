"""Noise cleansing of telemetry, one rule set per ATP equipment type.

A row is kept when one of five disjoint branches holds; the branches are
written as one predicate so the table is scanned once and no union is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railscope.functions.parsing import event_millis, is_real_time

# Fault words that mark a 300T record as noise: reset, standby, service
# braking, sleep, unknown, no fatal error, consistency message error, NVMEM fault.
NOISE_300T = ("复位", "SB待机", "常用制动", "休眠", "未知", "无致命错误", "一致性消息错误", "NVMEM故障")
SLEEP = "休眠"  # sleep mode
STANDBY_SYSTEM = "备系"  # standby system
SYSTEM_FAILURE = "当前ATP系统处于故"  # "the ATP system is currently in failure"


def _type() -> Column:
    return F.col("atp_type")


def _err() -> Column:
    return F.col("atp_error")


def keep_300t(as_of_ms: int | None = None, max_age_ms: int | None = None) -> Column:
    """300T: no noise word in the fault, and a real record time.

    With ``as_of_ms`` and ``max_age_ms`` the record must also be no older than
    ``max_age_ms`` at ``as_of_ms``; future times always pass.
    """
    cond = _type().startswith("300T") & is_real_time("data_time")
    for word in NOISE_300T:
        cond = cond & ~_err().contains(word)
    if as_of_ms is not None and max_age_ms is not None:
        cond = cond & (F.lit(as_of_ms) - event_millis("data_time") <= F.lit(max_age_ms))
    return cond


def keep_300s() -> Column:
    """300S: not asleep, and not a CTCS-3 standby ('SB' or standby-system) message."""
    standby = F.col("level").contains("CTCS-3") & (_err().contains("SB") | _err().contains(STANDBY_SYSTEM))
    return _type().startswith("300S") & ~_err().contains(SLEEP) & ~standby


def keep_300h() -> Column:
    """300H: anything but sleep mode."""
    return (_type() == "300H") & ~_err().contains(SLEEP)


def keep_200h() -> Column:
    """200H: neither sleep mode nor a VC2 message."""
    return (_type() == "200H") & ~_err().contains(SLEEP) & ~_err().contains("VC2")


def keep_other() -> Column:
    """Other types without an 'H' pass whatever their fault text; types such as 380H vanish."""
    return ~_type().startswith("300T") & ~_type().startswith("300S") & ~_type().contains("H")


def keep_predicate(as_of_ms: int | None = None, max_age_ms: int | None = None) -> Column:
    """A record is kept when any of the five type branches keeps it."""
    return keep_300t(as_of_ms, max_age_ms) | keep_300s() | keep_300h() | keep_200h() | keep_other()


def reject_reason() -> Column:
    """Why ingestion drops a record that ``keep_predicate`` refuses: ``time``, ``type`` or ``noise``."""
    unreal_time = _type().startswith("300T") & ~is_real_time("data_time")
    known = _type().startswith("300T") | _type().startswith("300S") | _type().isin("300H", "200H")
    return F.when(unreal_time, "time").when(_type().contains("H") & ~known, "type").otherwise("noise")


def floor_failure_time() -> Column:
    """300T system-failure records get their time floored to the minute (seconds ``00``)."""
    failed = _type().startswith("300T") & _err().contains(SYSTEM_FAILURE) & is_real_time("data_time")
    return F.when(failed, F.concat(F.substring("data_time", 1, 12), F.lit("00"))).otherwise(F.col("data_time"))


def cleanse(df: DataFrame, as_of_ms: int | None = None, max_age_ms: int | None = None) -> DataFrame:
    """Remove noise records and floor failure times; repeats and all other columns stay."""
    cols = [floor_failure_time().alias(c) if c == "data_time" else F.col(c) for c in df.columns]
    return df.where(keep_predicate(as_of_ms, max_age_ms)).select(*cols)
