"""Weather answers to (weather, humidity), and enrichment of telemetry by location."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railscope.functions.weather import parse_response, weather_class
from railscope.operators.lookup import DEFAULT_BROADCAST_ROWS, sized_broadcast
from railscope.session import checkpoint_root


def classify_weather(responses: DataFrame, body_col: str = "body", keep: tuple[str, ...] = ("obs_id",)) -> DataFrame:
    """Add ``weather`` and ``humidity`` (text) classified from each stored answer."""
    parsed = responses.select(*keep, parse_response(F.col(body_col)).alias("_r"))
    return parsed.select(*keep, weather_class(F.col("_r.cond_txt"), F.col("_r.wind_dir")).alias("weather"),
                         F.col("_r.hum").alias("humidity"))


def latest_per_location(responses: DataFrame) -> DataFrame:
    """Per (longitude, latitude), the answer with the latest ``fetched_at``, ties to the greatest ``obs_id``."""
    return (responses.groupBy("longitude", "latitude")
            .agg(F.max_by(F.struct("obs_id", "body"), F.struct("fetched_at", "obs_id")).alias("_a"))
            .select("longitude", "latitude", "_a.obs_id", "_a.body"))


def enrich_weather(telemetry: DataFrame, responses: DataFrame,
                   max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Replace ``weather`` and ``humidity`` from the latest answer at the next signal's location.

    A row whose next-signal longitude and latitude equal a location's text
    exactly takes that answer's values; other rows keep theirs.  The location
    table is one row per place, computed once and broadcast only when its
    counted size allows.
    """
    places = classify_weather(latest_per_location(responses), keep=("longitude", "latitude")).select(
        F.col("longitude").alias("_w_lon"), F.col("latitude").alias("_w_lat"),
        F.col("weather").alias("_w_weather"), F.col("humidity").alias("_w_humidity"))
    checkpoint_root(telemetry.sparkSession)
    places = sized_broadcast(places.checkpoint(eager=True), max_broadcast_rows)
    joined = telemetry.join(places, (F.col("next_signal_longitude") == F.col("_w_lon"))
                            & (F.col("next_signal_latitude") == F.col("_w_lat")), "left")
    hit = F.col("_w_lon").isNotNull()
    cols = []
    for c in telemetry.columns:
        if c == "weather":
            cols.append(F.when(hit, F.col("_w_weather")).otherwise(F.col(c)).alias(c))
        elif c == "humidity":
            cols.append(F.when(hit, F.col("_w_humidity")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)
