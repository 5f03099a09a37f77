"""Fault families and their categories.

A fault text belongs to at most one category: the first keyword, in the
family's order, that the text contains (or equals, in exact mode).  Any
non-empty text is a fault, even when it matches no keyword.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FaultFamily:
    """One equipment family: the column holding its fault text and its categories."""

    name: str
    error_column: str
    categories: tuple[tuple[str, str], ...]  # (report column, keyword), in match order

    @property
    def metrics(self) -> tuple[str, ...]:
        """Report count columns after ``data_all``: ``all_error`` then the categories."""
        return ("all_error",) + tuple(name for name, _ in self.categories)

    def category_code(self, err: Column | None = None, match: str = "contains") -> Column:
        """1-based index of the fault's category, or NULL when it has none."""
        err = F.col(self.error_column) if err is None else err
        expr = None
        for i, (_, keyword) in enumerate(self.categories, start=1):
            if match == "contains":
                cond = err.contains(keyword)
            elif match == "exact":
                cond = err == F.lit(keyword)
            else:
                raise ValueError(f"match must be 'contains' or 'exact', not {match!r}")
            expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
        return expr

    def has_fault(self, err: Column | None = None) -> Column:
        err = F.col(self.error_column) if err is None else err
        return err != F.lit("")


# Automatic train protection (on-board): keywords for on-board computer, radio
# unit, balise receiver, track-circuit reader, speed and distance unit,
# driver-machine interface, train interface unit, juridical recording unit.
ATP = FaultFamily("atp", "atp_error", (
    ("main", "车载主机"),
    ("wifi", "无线传输单元"),
    ("balise", "应答器信息接收单元"),
    ("tcr", "轨道电路信息读取器"),
    ("speed", "测速测距单元"),
    ("dmi", "人机交互接口单元"),
    ("tiu", "列车接口单元"),
    ("jru", "司法记录单元"),
))

# Track-side balise equipment: balise, switch, switch machine, track circuit.
BALISE = FaultFamily("balise", "balise_error", (
    ("balise", "应答器"),
    ("switch", "道岔"),
    ("switch_machine", "转辙机"),
    ("track_circuit", "轨道电路"),
))

# Line-side signals: power supply, bulb, lamp relay, interface circuit.
SIGNAL = FaultFamily("signal", "signal_error", (
    ("power", "电源"),
    ("bulb", "灯泡"),
    ("relay", "开灯继电器"),
    ("interface_circuit", "信号机接口电路"),
))

FAMILIES = {f.name: f for f in (ATP, BALISE, SIGNAL)}
