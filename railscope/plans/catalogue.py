"""Report dimensions as data, shared by batch reports and live reports.

A dimension says how a telemetry row gets its report key: a column as is, a
band or label of a column, or a dictionary lookup of an ID.  A report is a
fault family counted by one dimension.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railscope.functions.bands import humidity_band, speed_band, temperature_band, weather_label
from railscope.functions.faults import FaultFamily
from railscope.functions.parsing import train_series
from railscope.operators.fault_report import fault_report, reaggregate
from railscope.operators.lookup import lookup


@dataclass(frozen=True)
class Dimension:
    """How a report derives its key.

    Either ``expr`` builds the key from the row (given the numeric mode,
    ``"int"`` or ``"double"``), or the key is the dictionary value looked up
    for ``id_col`` (by its first character when ``by_series``).
    """

    name: str
    key: str
    expr: Callable[[str], Column] | None = None
    id_col: str | None = None
    dictionary: str | None = None
    by_series: bool = False

    def source_columns(self) -> list[str]:
        return [self.id_col] if self.id_col else []


def _column(name: str) -> Callable[[str], Column]:
    return lambda numeric: F.col(name)


DIMENSIONS: dict[str, Dimension] = {d.name: d for d in (
    Dimension("by_bureau", "bureau", _column("bureau")),
    Dimension("by_type", "atp_type", _column("atp_type")),
    Dimension("by_train", "train_id", _column("train_id")),
    Dimension("by_driver", "head_driver_id", _column("head_driver_id")),
    Dimension("by_speed", "speed_band", lambda numeric: speed_band("speed")),
    Dimension("by_temperature", "temperature_band", lambda numeric: temperature_band("temperature", numeric)),
    Dimension("by_humidity", "humidity_band", lambda numeric: humidity_band("humidity", numeric)),
    Dimension("by_weather", "weather_label", lambda numeric: weather_label("weather")),
    Dimension("by_build_date", "build_date", id_col="train_id", dictionary="train_build"),
    Dimension("by_factory", "factory", id_col="train_id", dictionary="train_factory", by_series=True),
    Dimension("by_model", "model", id_col="train_id", dictionary="train_model", by_series=True),
    Dimension("balise_by_bureau", "balise_bureau", _column("balise_bureau")),
    Dimension("balise_by_id", "balise_id", _column("balise_id")),
    Dimension("balise_by_build_date", "build_date", id_col="balise_id", dictionary="balise_build"),
    Dimension("signal_by_id", "signal_id", _column("signal_id")),
    Dimension("signal_by_build_date", "build_date", id_col="signal_id", dictionary="signal_build"),
)}


def dimension_report(telemetry: DataFrame, family: FaultFamily, dim: Dimension,
                     dictionaries: Mapping[str, DataFrame] | None = None, numeric: str = "int",
                     empty_is_miss: bool = False) -> DataFrame:
    """Count ``family`` faults by ``dim``.

    Dictionary dimensions aggregate by the raw ID first, then look the
    (few) IDs up and sum again: the join never sees telemetry rows.
    """
    if dim.dictionary is None:
        return fault_report(telemetry, family, {dim.key: dim.expr(numeric)})
    per_id = fault_report(telemetry, family, {dim.id_col: dim.id_col})
    keyed = lookup(per_id, dictionaries[dim.dictionary], dim.id_col, dim.key,
                   by_series=dim.by_series, empty_is_miss=empty_is_miss)
    return reaggregate(keyed, family, {dim.key: dim.key})


def look_up_keys(counts: DataFrame, reports: Iterable[tuple[str, str, Dimension]], dictionaries: Mapping[str, DataFrame]) -> DataFrame:
    """Replace IDs by their dictionary values in counts of many reports, keyed by ``family``, ``dimension`` and ``key``.

    ``reports`` are (family, dimension label, dimension). Keys of reports without dictionary, and IDs that a dictionary
    lacks, stay. Several IDs may end up with one key; the caller sums their counts.
    """
    looked_up = [report for report in reports if report[2].dictionary]
    values = None
    for family, label, dim in looked_up:
        part = dictionaries[dim.dictionary].select(F.lit(family).alias("_family"), F.lit(label).alias("_dimension"),
                                                   F.col("key").alias("_id"), F.col("value").alias("_value"))
        values = part if values is None else values.union(part)
    if values is None:
        return counts
    by_series = F.col("dimension").isin([label for _, label, dim in looked_up if dim.by_series])
    sought = F.when(by_series, train_series("key")).otherwise(F.col("key"))
    named = counts.join(values, (F.col("family") == F.col("_family")) & (F.col("dimension") == F.col("_dimension"))
                        & (sought == F.col("_id")), "left")
    return named.withColumn("key", F.coalesce("_value", "key")).select(*counts.columns)
