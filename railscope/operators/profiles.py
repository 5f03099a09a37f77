"""Per-train profiles: record-count tags and time spent under each condition.

Count tags say how many records of a train carry a tag (a fault in its
conditions, build month, ATP type, driver, manufacturer, maintenance entry).
Duration tags say how many milliseconds a train ran under each humidity,
temperature, weather and speed label.  Both are long tables keyed by
``(train_id, tag)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railscope.functions.bands import humidity_band, speed_band, temperature_band, weather_label
from railscope.functions.parsing import event_millis, train_series
from railscope.operators.pieces import HOUR_MS, time_piece

OVERHAUL = "检修"  # maintenance action "overhaul"; any other non-empty action is a replacement
LABELS = ("hum", "tem", "wea", "spe")


def condition_labels(numeric: str = "int") -> list[Column]:
    """The four condition labels of a row: humidity, temperature, weather, speed."""
    return [humidity_band("humidity", numeric).alias("hum"), temperature_band("temperature", numeric).alias("tem"),
            weather_label("weather").alias("wea"), speed_band("speed").alias("spe")]


def fault_context_tags(df: DataFrame) -> DataFrame:
    """``PA<hum>/<tem>/<wea>/<spe>:<fault>`` per faulty row, counted per (train, tag)."""
    labelled = df.where(F.col("atp_error") != F.lit("")).select("train_id", "atp_error", *condition_labels())
    tag = F.concat(F.lit("PA"), F.concat_ws("/", *[F.col(c) for c in LABELS]), F.lit(":"), F.col("atp_error"))
    return labelled.groupBy("train_id", tag.alias("tag")).agg(F.count(F.lit(1)).alias("records"))


def attribute_tags(df: DataFrame, train_build: DataFrame, train_factory: DataFrame,
                   maintenance: DataFrame) -> DataFrame:
    """Build-month, type, driver, manufacturer and maintenance tags counted per (train, tag).

    Telemetry is scanned and shuffled once: rows are counted per (train,
    type, driver), and those counts fan out through one generator into type
    and driver tags and per-train totals.  The generator also keeps each
    branch's filters from being pushed into the scan, so both branches reuse
    the one shuffle.  Per-train totals get the build month, manufacturer and
    maintenance entry from three left joins on one row per train; no join
    ever sees telemetry rows.  Dictionaries are ``(key, value)`` with one row
    per key; the ledger is ``(train_id, action, detail_1, detail_2)`` with one
    row per train.
    """
    combos = df.groupBy("train_id", "atp_type", "driver_id").agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(None).cast("string")
    fan = combos.select("train_id", "n", F.inline(F.array(
        F.struct(F.lit(True).alias("per_train"), none.alias("tag")),
        F.struct(F.lit(False).alias("per_train"),
                 F.when(F.col("atp_type") != F.lit(""), F.concat(F.lit("TY"), F.col("atp_type"))).alias("tag")),
        F.struct(F.lit(False).alias("per_train"),
                 F.when(F.col("driver_id") != F.lit(""), F.concat(F.lit("DR"), F.col("driver_id"))).alias("tag")),
    )))
    direct = (fan.where(~F.col("per_train") & F.col("tag").isNotNull())
              .groupBy("train_id", "tag").agg(F.sum("n").cast("bigint").alias("records")))

    per_train = fan.where(F.col("per_train")).groupBy("train_id").agg(F.sum("n").cast("bigint").alias("n"))
    builds = train_build.select(F.col("key").alias("_tb_key"), F.col("value").alias("_build"))
    factories = train_factory.select(F.col("key").alias("_tf_key"), F.col("value").alias("_factory"))
    ledger = maintenance.select(F.col("train_id").alias("_mt_key"), "action", "detail_1", "detail_2")
    wide = (per_train
            .join(builds, F.col("train_id") == F.col("_tb_key"), "left")
            .join(factories, train_series(F.col("train_id")) == F.col("_tf_key"), "left")
            .join(ledger, F.col("train_id") == F.col("_mt_key"), "left"))
    details = F.concat(F.col("detail_1"), F.col("detail_2"))
    maintenance_tag = (F.when(F.col("action") == F.lit(OVERHAUL), F.concat(F.lit("AJX"), details))
                       .when(F.col("action") != F.lit(""), F.concat(F.lit("AGH"), details)))
    looked_up = (wide.select("train_id", F.col("n").alias("records"), F.explode(F.array(
        F.when(F.col("_tb_key").isNotNull(), F.concat(F.lit("TI"), F.col("_build"))),
        F.when(F.col("_tf_key").isNotNull(), F.concat(F.lit("FA"), F.col("_factory"))),
        maintenance_tag)).alias("tag"))
        .where(F.col("tag").isNotNull()).select("train_id", "tag", "records"))
    return direct.unionByName(looked_up)


def count_tags(df: DataFrame, train_build: DataFrame, train_factory: DataFrame, maintenance: DataFrame) -> DataFrame:
    """All record-count tags: fault context plus attributes.  Tag prefixes never collide."""
    return fault_context_tags(df).unionByName(attribute_tags(df, train_build, train_factory, maintenance))


def duration_tags(df: DataFrame, piece_ms: int = HOUR_MS) -> DataFrame:
    """Milliseconds each train spent under each condition label.

    Per train, rows with a real time are ordered by time, ``uuid`` and the
    labels; each row but the last adds the gap to the next row to each of its
    four labels.  Rows are shuffled once, by train and hour, so a train with a
    large share of the data spreads over many tasks.  Gaps inside a piece come
    from ``lead``; the gap from a piece's last row to the next piece from a
    small window over one row per piece.
    """
    order = ["t", "uuid", *LABELS]
    rows = (df.select("train_id", event_millis("data_time").alias("t"), "uuid", *condition_labels())
            .where(F.col("t").isNotNull()).withColumn("_piece", time_piece("t", piece_ms)))
    piece = Window.partitionBy("train_id", "_piece")
    ordered = rows.select("train_id", "_piece", "t", *LABELS, F.lead("t").over(piece.orderBy(*order)).alias("_next"),
                          F.min("t").over(piece).alias("_first"))
    inner = ordered.where(F.col("_next").isNotNull()).select("train_id", (F.col("_next") - F.col("t")).alias("gap"), *LABELS)
    following = F.lead("_first").over(Window.partitionBy("train_id").orderBy("_piece"))
    across = (ordered.where(F.col("_next").isNull()).select("train_id", (following - F.col("t")).alias("gap"), *LABELS)
              .where(F.col("gap").isNotNull()))

    gaps = inner.unionByName(across)
    tags = gaps.select("train_id", "gap", F.explode(F.array(*[F.col(c) for c in LABELS])).alias("tag"))
    return tags.groupBy("train_id", "tag").agg(F.sum("gap").cast("bigint").alias("duration_ms"))


def fault_rates(df: DataFrame) -> DataFrame:
    """Per condition label: records, ATP faults, running time of all trains and faults per hour of it.

    Records without a train or a real time are left out.
    """
    rows = df.where((F.col("train_id") != F.lit("")) & event_millis("data_time").isNotNull())
    counts = (rows.select((F.col("atp_error") != F.lit("")).alias("fault"), *condition_labels())
              .select("fault", F.explode(F.array(*LABELS)).alias("tag"))
              .groupBy("tag").agg(F.count(F.lit(1)).alias("records"), F.count_if("fault").alias("faults")))
    spent = duration_tags(rows).groupBy("tag").agg(F.sum("duration_ms").alias("duration_ms"))
    return (counts.join(spent, "tag", "left").withColumn("duration_ms", F.coalesce("duration_ms", F.lit(0).cast("bigint")))
            .withColumn("faults_per_hour", F.when(F.col("duration_ms") > 0, F.col("faults") / (F.col("duration_ms") / 3_600_000))))


def train_profiles(counts: DataFrame, durations: DataFrame) -> DataFrame:
    """One long profile: ``(train_id, kind, tag, value)`` with kind ``count`` or ``duration_ms``."""
    return (counts.select("train_id", F.lit("count").alias("kind"), "tag", F.col("records").alias("value"))
            .unionByName(durations.select("train_id", F.lit("duration_ms").alias("kind"), "tag",
                                          F.col("duration_ms").alias("value"))))


def profile_map(profiles: DataFrame) -> DataFrame:
    """Each train's profile as one row: ``(train_id, profile map<tag, value>)``.

    One row per train holds one entry per distinct tag of that train, so its
    size follows the train's tag variety, not its record count.
    """
    return profiles.groupBy("train_id").agg(
        F.map_from_entries(F.collect_list(F.struct("tag", "value"))).alias("profile"))
