"""Quality rules: fixed limits on length and repetition, then distance from what a language's texts look like.

Every text becomes a histogram of character classes and of its language's common words. Which words are common, and the
references, the summed histograms of all documents of a language, are counted over the whole table. A text whose Jensen-Shannon distance from its language's reference is too large is rejected.
Short texts say too little for that and are left to the fixed limits.

Null texts have no words and fail the base rules. Of documents without a language, only the base rules decide. Repeated rows
count each time and get equal verdicts. Everything runs on built-in functions in two passes over the texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railscope.llm.mixing import WORD
from railscope.llm.storage import stored
from railscope.operators.lookup import sized_broadcast

#: Common words of each language in a histogram: those that most of its texts contain.
COMMON_WORDS = 8

#: Characters of each class, as the inside of a character class; all others, mostly lower-case letters, are the rest.
CHARACTER_CLASSES = (r"\x20\x09-\x0D", r"\p{Lu}", r"\p{Nd}", r"#*$%&|<>", r".,;:!?'\"()\-")

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Words from which a histogram is judged, and the largest distance (of 1) that is kept.
MIN_JUDGED_WORDS = 50
MAX_DISTANCE = 0.25


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for use in several places of ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _count(text: Column, characters: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


#: Repeated windows that are looked up one by one in a text's list of them; with more, sorting is faster.
FEW_WINDOWS = 64


def _covered_words(starts: Column) -> Column:
    """How many words the three-word windows at these sorted positions cover together."""
    # Each window adds the words that the one before it doesn't cover.
    return F.aggregate(starts, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("total")), lambda state, at: F.struct(
        at.alias("last"), (state["total"] + F.least(F.lit(3), at - state["last"])).alias("total")))["total"]


def repeated_words(words: Column) -> Column:
    """How many words stand in three-word windows that occur at least twice."""
    def listed(hashes: Column) -> Column:
        def starts(again: Column) -> Column:
            places = F.sequence(F.lit(0), F.size(hashes) - 1)
            return F.when(F.size(again) <= FEW_WINDOWS, F.filter(places, lambda i: F.array_contains(again, F.get(hashes, i)))) \
                .otherwise(_let(F.sort_array(F.transform(hashes, lambda value, at: F.struct(
                    value.alias("value"), at.alias("at")))), lambda placed: F.sort_array(F.transform(F.filter(
                        placed, lambda x, i: (x["value"] == F.get(placed, i + 1)["value"])
                        | (x["value"] == F.get(placed, i - 1)["value"])), lambda x: x["at"]))))

        again = _let(F.sort_array(hashes), lambda ordered: F.array_distinct(
            F.filter(ordered, lambda value, i: value == F.get(ordered, i + 1))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _covered_words(_let(again, starts))).otherwise(0)

    def counted(words: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(
            F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
        return F.when(F.size(words) < 4, 0).otherwise(_let(hashes, listed)).cast("long")

    return _let(words, counted)


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _let(lines, lambda held: F.size(held) - F.size(F.array_distinct(held))).cast("long")


def common_words(docs: DataFrame) -> DataFrame:
    """``lang`` and its ``usual_words``, the ``COMMON_WORDS`` that most texts of the language contain, ties by the word."""
    held = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}]+"), F.lit(0)))
    counts = docs.where("lang is not null").select("lang", F.explode(held).alias("word")).groupBy("lang", "word").count()
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    best = counts.select("lang", "word", place.alias("place")).where(F.col("place") <= COMMON_WORDS)
    return best.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "word")))["word"].alias("usual_words"))


def text_measures(docs: DataFrame, usual: DataFrame) -> DataFrame:
    """Counts behind the base rules, and the histogram, of every document; ``usual`` has the common words by ``lang``."""
    text = F.coalesce("text", F.lit(""))
    # Words are letters only, so they need no quoting.
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{M}])("), F.array_join("usual_words", "|"), F.lit(r")(?![\p{L}\p{M}])"))
    common = F.regexp_extract_all(F.lower(text), pattern, F.lit(1))
    docs = docs.select("doc_id", "text", "lang").join(sized_broadcast(usual), "lang", "left")
    classes = [_count(text, characters) for characters in CHARACTER_CLASSES]
    counted = docs.select(
        "doc_id", "lang", F.length(text).cast("long").alias("n_chars"), F.array(*classes).alias("classes"),
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"), "usual_words", common.alias("common"),
        repeated_lines(text).alias("n_dup_lines"))
    return counted.select(
        "doc_id", "lang", F.size("words").cast("long").alias("n_words"), (F.col("n_chars") - F.col("classes")[0]).alias("word_chars"),
        F.col("classes")[3].alias("n_symbols"), "n_dup_lines", repeated_words(F.col("words")).alias("n_repeat_words"),
        F.array(*[F.col("classes")[i] for i in range(len(classes))],
                F.col("n_chars") - sum(F.col("classes")[i] for i in range(len(classes)))).alias("characters"),
        F.concat(F.array(F.size("words").cast("long") - F.size("common")), F.transform("usual_words", lambda word: (
            F.size("common") - F.size(F.array_remove("common", word))).cast("long"))).alias("common"))


def divergence(left: Column, right: Column) -> Column:
    """Jensen-Shannon distance, 0 to 1, of two histograms; null where one is empty."""
    def share(counts: Column) -> Column:
        total = F.aggregate(counts, F.lit(0.0), lambda held, count: held + F.greatest(count, F.lit(0)))
        return F.when(total > 0, _let(total, lambda whole: F.transform(counts, lambda x: F.greatest(x, F.lit(0)) / whole)))

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(share(left), share(right), lambda p, q: (part(p, q) + part(q, p)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda held, term: held + term)))


def rule_report(docs: DataFrame) -> DataFrame:
    """Counts, verdict of the base rules and final verdict for every document (``doc_id``, ``text``, ``lang``)."""
    measures = stored(text_measures(docs, stored(common_words(docs), "rule-words")), "rule-measures")

    def summed(name: str, bins: int) -> Column:
        return F.array(*[F.sum(F.get(name, F.lit(i))) for i in range(bins)]).alias(f"usual_{name}")

    usual = stored(measures.where("lang is not null").groupBy("lang").agg(
        summed("characters", len(CHARACTER_CLASSES) + 1), summed("common", COMMON_WORDS + 1)), "rule-references")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    distance = F.greatest(divergence(F.col("characters"), F.col("usual_characters")),
                          divergence(F.col("common"), F.col("usual_common")))
    unusual = (F.col("n_words") >= MIN_JUDGED_WORDS) & (F.coalesce(distance, F.lit(0.0)) > MAX_DISTANCE)
    return measures.join(usual, "lang", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & ~unusual).alias("kept"), distance.alias("distance"),
        divergence(F.col("characters"), F.col("usual_characters")).alias("character_distance"))
