"""Mix sources to target weights by weighted sampling without replacement.

Each source gets a share of all words by its weight, up to ``MAX_EPOCHS`` times what it holds; what a capped source
can't use goes to the others by weight. A source's target is met by complete epochs first. The rest comes from its
documents in the order of exponential keys divided by their quality weights, up to the word budget. Callers can name a
column with these weights, such as a trained model's scores. The cut is found from sums over ranges of keys, each time
within the range that holds it, until few enough keys are left to be sorted. No task ever sorts a large source.

Null and empty texts have no words: they count nothing and take nothing. A null source is a source of its own and
comes last. Equal rows get equal keys, so they are taken or left together. The result is the same on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from railscope.llm.storage import free_name, stored

WORD = r"[^\x20\x09-\x0D]+"

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3

#: The least quality weight, so that every document can be drawn in the end.
SMALLEST_WEIGHT = 1e-6

#: A key's place among all keys has so many bits, of which each pass over the keys settles some.
PLACE_BITS = 48
PASS_BITS = 12

#: Keys of one source that a task may sort.
SORTED_KEYS = 100_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quality_weight(text: Column) -> Column:
    """1 for plain prose, falling towards 0 as markup symbols take over the text."""
    symbols = F.length(F.regexp_replace(text, r"[^#*$%&|<>!]+", ""))
    return F.coalesce(1 / (1 + 20 * symbols / F.greatest(F.length(text), F.lit(1))), F.lit(1.0))


def sampling_key(doc_id: Column, weight: Column, seed: int) -> Column:
    """An exponential variable at rate ``weight``; the smallest keys are sampled first.

    A weight that is null, not a number or not above 0 counts as a very small one.
    """
    uniform = (F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    usable = F.when((weight > SMALLEST_WEIGHT) & ~F.isnan(weight), weight).otherwise(SMALLEST_WEIGHT)
    return -F.log(uniform) / usable


def key_place(sample_key: Column) -> Column:
    """Where a key stands among all possible ones, as a whole number; a smaller key never has a larger place."""
    most = 1 << PLACE_BITS
    return F.least(F.floor(sample_key / (1 + sample_key) * float(most)), F.lit(most - 1)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words of each source; ``sizes`` has one row for each ``source`` with its ``source_size``."""
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    weighted = sizes.select("source", "source_size", (F.lit(float(MAX_EPOCHS)) * F.col("source_size")).alias("most"),
                            F.get(weights, (F.row_number().over(everything) - 1) % len(WEIGHTS)).alias("weight"))
    # The words a unit of weight gets once the sources that fill up first have been capped. It rises while capped
    # sources hand on their excess and falls afterwards, so its maximum is the level at which all targets are met.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) \
        / F.sum("weight").over(after)
    return (weighted.withColumn("level", level)
            .withColumn("target", F.least("most", F.max("level").over(whole) * F.col("weight")))
            .select("source", "source_size", "target"))


def sampling_plan(rows: DataFrame) -> DataFrame:
    """Complete epochs and where the last, partial one ends, for each source.

    ``rows`` has ``source``, ``size`` and ``sample_key`` for each document. Of the partial epoch, the source gives the
    documents whose key has a place before ``full_to`` and those with a key up to ``cut``; both are null where it gives none.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = stored(source_targets(sizes).withColumn("epochs", epochs)
                     .withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size")), "mix-targets")

    place = key_place(F.col("sample_key"))
    open_ = targets.select(F.col("source").alias("of"), "budget", F.lit(0).cast("long").alias("range"), F.lit(0).cast("long").alias("before"))
    for bits in range(PLACE_BITS - PASS_BITS, -1, -PASS_BITS):
        inside = F.col("source").eqNullSafe(F.col("of")) & (F.shiftright(place, bits + PASS_BITS) == F.col("range"))
        parts = (rows.join(open_, inside).groupBy("of", F.shiftright(place, bits).alias("range"))
                 .agg(F.sum("size").alias("held"), F.count("*").alias("keys"), F.first("budget").alias("budget"),
                      F.first("before").alias("start")))
        running = Window.partitionBy("of").orderBy("range")
        open_ = stored(parts.withColumn("before", F.col("start") + F.sum("held").over(running) - F.col("held"))
                       .where("before < budget and before + held >= budget")
                       .select("of", "budget", "range", "before", "keys"), "mix-ranges")
        if (open_.agg(F.max("keys")).first()[0] or 0) <= SORTED_KEYS:
            break

    # Equal keys are taken or left together; the last one taken brings the source nearest to its budget.
    near = (rows.join(open_, F.col("source").eqNullSafe(F.col("of")) & (F.shiftright(place, bits) == F.col("range")))
            .groupBy("of", "sample_key").agg(F.sum("size").alias("size"), *[F.first(c).alias(c) for c in ("range", "before", "budget")]))
    middle = F.col("before") + F.sum("size").over(Window.partitionBy("of").orderBy("sample_key")) - F.col("size") / 2
    cuts = near.withColumn("middle", middle).groupBy("of").agg(
        F.max(F.when(F.col("middle") <= F.col("budget"), F.col("sample_key"))).alias("cut"),
        F.shiftleft(F.first("range"), bits).alias("full_to"))
    return targets.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")


def mix_sources(docs: DataFrame, seed: int = 1, weight: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Sizes and keys of every document, and the plan that says how often each is taken (see ``repeats``)."""
    rows = stored(docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"),
        sampling_key(F.col("doc_id"), document_weight(docs, weight), seed).alias("sample_key")), "mix-rows")
    return rows, stored(sampling_plan(rows), "mix-plan")


def document_weight(docs: DataFrame, weight: str | None) -> Column:
    """The column ``weight`` or, without one, the weight that the text itself suggests."""
    return docs[weight].cast("double") if weight else quality_weight(docs["text"])


def repeats(sample_key: Column, plan: Column) -> Column:
    """How often a plan takes a document: its source's epochs, and once more in the partial one."""
    partial = (key_place(sample_key) < plan["full_to"]) | (sample_key <= plan["cut"])
    return (plan["epochs"] + F.when(partial, 1).otherwise(0)).cast("int")


def mixture(docs: DataFrame, seed: int = 1, weight: str | None = None) -> DataFrame:
    """Words that the mix takes from every document, repeats counted."""
    rows, plan = mix_sources(docs, seed, weight)
    plan = plan.select(F.struct("*").alias("plan"))
    return rows.join(plan, F.col("source").eqNullSafe(F.col("plan.source"))).select(
        "doc_id", "size", "plan.source_size", "plan.target",
        (F.col("size") * repeats(F.col("sample_key"), F.col("plan"))).alias("taken"))


def mixed_documents(docs: DataFrame, seed: int = 1, weight: str | None = None) -> DataFrame:
    """The mixed corpus: every document as often as the plan takes it, with its own columns."""
    _, plan = mix_sources(docs, seed, weight)
    name, copy = free_name(docs, "mix_plan"), free_name(docs, "mix_copy")
    plan = plan.select(F.struct("*").alias(name))
    times = repeats(sampling_key(docs["doc_id"], document_weight(docs, weight), seed), F.col(name))
    return (docs.join(plan, docs["source"].eqNullSafe(F.col(name)["source"]))
            .select(*[docs[c] for c in docs.columns], F.explode(F.array_repeat(F.lit(0), times)).alias(copy)).select(*docs.columns))
