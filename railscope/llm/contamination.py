"""Find benchmark passages in documents with an Aho-Corasick automaton.

Texts are normalised to their lower-case words, one space apart. Every run of 13 words of a benchmark item is a
passage; a shorter item is one passage. One automaton over all passages scans each text once, and its matches are
mapped back to the original text: as spans of characters, merged where they overlap or touch.

Null texts and texts without words hold no passage, and such items can't be found. Items that repeat a passage all
count. A benchmark too large for one automaton is searched part by part with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railscope.llm.storage import free_name, stored
from railscope.session import ship_package

PASSAGE_WORDS = 13

#: Benchmark text that one automaton takes; its passages need about a hundred times as much memory at most.
PART_BYTES = 1 << 20

#: Lower-cases A-Z; every other ASCII character than a letter or digit separates words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32
                   for b in range(256))

#: A stretch of text inside passages: characters ``start`` to ``end`` (exclusive) and words ``first_word`` to ``end_word``.
SPAN = pa.struct([(name, pa.int64()) for name in ("start", "end", "first_word", "end_word")])
SPANS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in SPAN.names]))
FOUND = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("spans", SPANS),
                      T.StructField("items", T.ArrayType(T.StringType()))])


def normalised(text: bytes | None) -> bytes:
    """The words of a text, each between single spaces."""
    words = (text or b"").translate(WORD_BYTES).split()
    return b" ".join([b"", *words, b""]) if words else b""


def passages(text: str | None) -> set[str]:
    """Normalised passages of one benchmark item, as one character for each byte."""
    words = normalised((text or "").encode()).decode("latin-1").split(" ")[1:-1]
    last = max(1, len(words) - PASSAGE_WORDS + 1)
    return {f" {' '.join(words[i : i + PASSAGE_WORDS])} " for i in range(last)} if words else set()


def automaton(items: list[tuple[str, str | None]]) -> ahocorasick.Automaton | None:
    owners: dict[str, set[str]] = {}
    for item, text in items:
        for passage in passages(text):
            owners.setdefault(passage, set()).add(item)
    if not owners:
        return None
    found = ahocorasick.Automaton()
    for passage, held in owners.items():
        found.add_word(passage, (len(passage), tuple(held)))
    found.make_automaton()
    return found


def original_spans(text: bytes, first: np.ndarray, end: np.ndarray) -> list[dict[str, int]]:
    """Where the runs of words ``first`` to ``end`` (exclusive) stand in the original text."""
    edges = np.flatnonzero(np.diff(np.r_[False, np.frombuffer(text.translate(WORD_BYTES), dtype=np.uint8) != 32, False]))
    # Every byte but the continuing ones of UTF-8 begins a character.
    characters = np.r_[0, np.cumsum((np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80)]
    columns = characters[edges[2 * first]], characters[edges[2 * end - 1]], first, end
    return [dict(zip(SPAN.names, map(int, span), strict=True)) for span in zip(*columns, strict=True)]


def search(text: bytes | None, found: ahocorasick.Automaton | None) -> tuple[int, list[dict[str, int]], set[str]]:
    """Number of words, the spans inside passages, and the items whose passages occur."""
    words = normalised(text)
    items, starts, ends = set(), [], []
    for last, (length, owners) in found.iter(words.decode("latin-1")) if found and words else ():
        starts.append(last - length + 1)
        ends.append(last)
        items.update(owners)
    count = max(0, words.count(b" ") - 1)
    if not starts:
        return count, [], items
    spaces = np.flatnonzero(np.frombuffer(words, dtype=np.uint8) == 32)
    change = np.zeros(len(spaces), dtype=np.int64)
    np.add.at(change, np.searchsorted(spaces, starts), 1)
    np.add.at(change, np.searchsorted(spaces, ends), -1)
    runs = np.flatnonzero(np.diff(np.r_[False, np.cumsum(change) > 0]))
    return count, original_spans(text, runs[::2], runs[1::2]), items


def _parts(benchmark: DataFrame) -> list[DataFrame]:
    """The benchmark in parts of bounded size."""
    held = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-held // PART_BYTES) or 1
    return [benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == part) for part in range(count)]


def find_passages(docs: DataFrame, benchmark: DataFrame, name: str = "passages") -> DataFrame:
    """Add a column with each text's ``n_words``, ``n_hit``, ``items`` (sorted), ``spans`` and whether it is ``contaminated``.

    ``spans`` are the stretches inside passages, in order and apart from each other. Their ``start`` and ``end`` count
    characters of the original text, so ``substring(text, start + 1, end - start)`` is the passage as written.
    A text is contaminated if at least one word in twenty lies inside passages.
    """
    ship_package(docs.sparkSession)
    parts = [scanner(part) for part in _parts(benchmark)]
    if len(parts) == 1:
        return _judged(docs.withColumn(name, parts[0]("text")), name)
    # The texts are written once with a row number, and each part adds its findings only.
    row = free_name(docs, "passages_row")
    docs = stored(docs.withColumn(row, F.monotonically_increasing_id()), "passages-texts")
    found = stored(docs.select(row, parts[0]("text").alias("found")).select(row, "found.*"), "passages")
    for part in parts[1:]:
        more = docs.select(row, part("text").alias("found")).select(row, "found.*").where(F.size("items") > 0)
        found = found.union(stored(more, "passages"))
    joined = found.groupBy(row).agg(F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
                                    F.flatten(F.collect_list("items")).alias("items"))
    merged = joined.select(F.col(row).alias("of"), F.struct(
        "n_words", _merged("spans").alias("spans"), F.sort_array(F.array_distinct("items")).alias("items")).alias(name))
    return _judged(docs.join(merged, docs[row] == merged["of"]).drop(row, merged["of"]), name)


def scanner(benchmark: DataFrame):
    """A column function that searches texts for the passages of these benchmark items."""
    items = [(str(row.item_id), row.text) for row in benchmark.select("item_id", "text").collect()]
    shared = benchmark.sparkSession.sparkContext.broadcast(items)

    @F.arrow_udf(FOUND)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        found = automaton(shared.value)
        for texts in batches:
            rows = [search(text, found) for text in texts.cast(pa.large_binary()).to_pylist()]
            yield pa.StructArray.from_arrays(
                [pa.array([row[0] for row in rows], pa.int64()),
                 pa.array([row[1] for row in rows], pa.list_(SPAN)),
                 pa.array([sorted(row[2]) for row in rows], pa.list_(pa.string()))], ["n_words", "spans", "items"])

    return scan


@F.arrow_udf(SPANS)
def _merged(spans: pa.Array) -> pa.Array:
    """The spans that the parts found, merged where they overlap or touch."""
    out = []
    for row in spans.to_pylist():
        merged: list[dict[str, int]] = []
        for span in sorted(row, key=lambda span: span["first_word"]):
            if not merged or span["first_word"] > merged[-1]["end_word"]:
                merged.append(span)
            elif span["end_word"] > merged[-1]["end_word"]:
                merged[-1] |= {"end": span["end"], "end_word": span["end_word"]}
        out.append(merged)
    return pa.array(out, pa.list_(SPAN))


def _judged(docs: DataFrame, name: str) -> DataFrame:
    """Add the number of words inside passages, and whether they are too many."""
    hit = F.aggregate(F.col(name)["spans"], F.lit(0).cast("long"), lambda sum_, span: sum_ + span["end_word"] - span["first_word"])
    counted = docs.withColumn(name, F.col(name).withField("n_hit", hit))
    contaminated = (F.col(name)["n_hit"] > 0) & (20 * F.col(name)["n_hit"] >= F.col(name)["n_words"])
    return counted.withColumn(name, F.col(name).withField("contaminated", contaminated))


def item_digest(items: Column) -> Column:
    """SHA-256 of the comma-joined item identifiers."""
    return F.sha2(F.array_join(items, ","), 256)


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of every document stands in the benchmark."""
    found = find_passages(docs.select("doc_id", "text"), benchmark).select("doc_id", "passages.*")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        item_digest(F.col("items")).alias("items_sha256"), "contaminated")


def decontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that aren't contaminated, with their own columns."""
    name = free_name(docs, "passages")
    return find_passages(docs, benchmark, name).where(~F.col(name)["contaminated"]).select(*docs.columns)
