"""Draw the documents whose words are most like those of a target text.

Features are words and, on demand, pairs of neighbouring words. Each falls into one of ``buckets`` by its CRC-32. What
a bucket gains for a document is the logarithm of its share in the target over its share in the corpus, both smoothed
by one feature a bucket. A document's weight is the sum of its features' gains, and Gumbel noise on top makes the
highest scores a weighted sample without replacement.

Frequent words have their CRC states in a table that is broadcast, and frequent pairs their buckets. Any other word or
pair gets its CRC computed on the spot, so the table saves time and never changes a result.

Null texts and texts without words have no features and weigh 0. Equal rows get equal scores; ties go to the smaller
``doc_id``, null first. An empty target or corpus gives every feature a gain from the smoothing alone.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from railscope.llm.contamination import WORD_BYTES
from railscope.llm.storage import free_name, stored
from railscope.session import ship_package

BUCKETS = 10_000

#: Entries of the table of frequent words, and of that of frequent pairs; longer words are left out.
HEAD_ENTRIES = 1 << 16
HEAD_WORD_BYTES = 32

#: Different features that a task counts before it passes the frequent ones on.
COUNTED = 1 << 18

#: Texts are split into words in pieces of about this many bytes.
PIECE_BYTES = 4 << 20

#: Bits below the partition number in ``monotonically_increasing_id``.
POSITION_BITS = 33


def word_pieces(text: bytes | None) -> Iterator[list[bytes]]:
    """The lower-case words of a text in order, a bounded piece at a time; each piece begins with the last one's end."""
    data = (text or b"").translate(WORD_BYTES)
    start, before = 0, []
    while start < len(data):
        end = data.find(b" ", start + PIECE_BYTES)
        end = len(data) if end < 0 else end
        words = data[start:end].split()
        yield before + words
        start, before = end, words[-1:] or before


class Buckets:
    """Buckets of a text's features, from the tables where they have them."""

    def __init__(self, words: dict[bytes, int], pairs: dict[tuple[bytes, bytes], int] | None, buckets: int = BUCKETS):
        self.words, self.pairs, self.buckets = words, pairs, buckets

    def of(self, text: bytes | None) -> Iterator[tuple[int, np.ndarray]]:
        """New words of each piece of the text, and the buckets of its new features."""
        first = True
        for words in word_pieces(text):
            known = self.words
            states = [known[word] if word in known else zlib.crc32(word) for word in words]
            new = states if first else states[1:]
            found = np.array(new, dtype=np.int64) % self.buckets
            if self.pairs is not None:
                pairs = zip(words, words[1:])
                found = np.r_[found, np.array([
                    self.pairs[pair] if pair in self.pairs else zlib.crc32(b" " + pair[1], state) % self.buckets
                    for pair, state in zip(pairs, states)], dtype=np.int64)]
            yield len(new), found
            first = first and not words


def frequent_features(texts: DataFrame, pairs: bool) -> DataFrame:
    """Words, or pairs of words, that may be among the most frequent, with how often tasks counted them.

    A feature that makes up one part in ``HEAD_ENTRIES`` of all text makes up as much of some task's, so none is missed.
    """
    schema = "first binary, second binary, seen long"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def frequent() -> pa.RecordBatch:
            least = sum(seen.values()) / HEAD_ENTRIES
            held = [(*(key if pairs else (key, None)), n) for key, n in seen.items() if n >= least]
            held = [row for row in held if max(len(row[0]), len(row[1] or b"")) <= HEAD_WORD_BYTES]
            seen.clear()
            return pa.RecordBatch.from_pylist(
                [dict(zip(("first", "second", "seen"), row, strict=True)) for row in held],
                pa.schema([("first", pa.binary()), ("second", pa.binary()), ("seen", pa.int64())]))

        for batch in batches:
            for text in batch.column(0).cast(pa.large_binary()):
                for words in word_pieces(text.as_py()):
                    seen.update(zip(words, words[1:]) if pairs else words)
                    if len(seen) > COUNTED:
                        yield frequent()
        yield frequent()

    return texts.mapInArrow(count, schema).groupBy("first", "second").agg(F.sum("seen").alias("seen"))


def feature_table(docs: DataFrame, pairs: bool, buckets: int) -> Buckets:
    """CRC states of the corpus's frequent words and, with ``pairs``, buckets of its frequent pairs."""
    def most(of_pairs: bool) -> list:
        held = frequent_features(docs.select("text"), of_pairs).orderBy(F.desc("seen"), "first", "second")
        return [(bytes(row.first), row.second and bytes(row.second)) for row in held.limit(HEAD_ENTRIES).collect()]

    words = {word: zlib.crc32(word) for word, _ in most(False)}
    return Buckets(words, {(a, b): zlib.crc32(a + b" " + b) % buckets for a, b in most(True)} if pairs else None, buckets)


def bucket_totals(texts: DataFrame, table: Broadcast) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = table.value
        held = np.zeros(features.buckets, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.large_binary()):
                for _, found in features.of(text.as_py()):
                    held += np.bincount(found, minlength=features.buckets)
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], ["bucket", "held"])

    totals = np.zeros(table.value.buckets, dtype=np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, held long").groupBy("bucket").agg(F.sum("held")).collect():
        totals[row[0]] = row[1]
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a weight, in thousandths, rounded down."""
    more, less = (target + 1.0) * (corpus.sum() + len(corpus)), (corpus + 1.0) * (target.sum() + len(corpus))
    return np.floor(1000 * np.log(more / less)).astype(np.int64)


def gumbel(doc_id: Column, seed: int) -> Column:
    """Noise of a document in thousandths, rounded down, from a digest of the seed and its identifier."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def scored(docs: DataFrame, target: DataFrame, name: str = "importance", pairs: bool = False, buckets: int = BUCKETS,
           seed: int = 2024) -> DataFrame:
    """Add a column with each document's ``n_words``, ``n_features``, ``weight`` and ``score`` against the target's texts."""
    spark = docs.sparkSession
    ship_package(spark)
    table = spark.sparkContext.broadcast(feature_table(docs, pairs, buckets))
    gains = spark.sparkContext.broadcast(bucket_gains(bucket_totals(docs, table), bucket_totals(target, table)))

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        features, gain = table.value, gains.value
        for texts in batches:
            rows = np.zeros((len(texts), 3), dtype=np.int64)
            for row, text in zip(rows, texts.cast(pa.large_binary()), strict=True):
                for words, found in features.of(text.as_py()):
                    row += words, len(found), gain[found].sum()
            yield pa.StructArray.from_arrays([pa.array(column) for column in rows.T.copy()], ["n_words", "n_features", "weight"])

    weighed = docs.withColumn(name, weigh("text"))
    return weighed.withColumn(name, F.col(name).withField("score", F.col(name)["weight"] + gumbel(F.col("doc_id"), seed)))


def drawn(scores: DataFrame, name: str = "importance", percent: int = 10, least_words: int = 20) -> DataFrame:
    """Add each document's ``rank`` to the scores: 1 for the highest, null for documents that aren't drawn.

    ``percent`` of the documents with at least ``least_words`` words are drawn. The order is made by ranges of scores,
    so no task sorts more than its range.
    """
    candidate = F.col(name)["n_words"] >= least_words
    order = [candidate.desc(), F.col(name)["score"].desc(), F.col("doc_id").asc()]
    placed = stored(scores.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn(name, F.col(name).withField("place", F.monotonically_increasing_id())), "resampling-order")
    piece = F.shiftright(F.col(name)["place"], POSITION_BITS)
    quota = placed.where(candidate).count() * percent // 100
    # One row for each range, of which there are as many as shuffle partitions.
    counts = placed.groupBy(piece.alias("piece")).agg(F.count("*").alias("held"))
    before = Window.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.struct("piece", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("first")).alias("range_start"))
    rank = F.col("range_start.first") + F.col(name)["place"].bitwiseAND((1 << POSITION_BITS) - 1) + 1
    return (placed.join(F.broadcast(starts), piece == F.col("range_start.piece"))
            .select(*[placed[column] for column in scores.columns if column != name],
                    F.col(name).withField("rank", F.when(rank <= quota, rank)).dropFields("place").alias(name)))


def resampling_report(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Weight, score and rank of every document (``doc_id``, ``text``) against the target's texts."""
    # Stored, because dealing rows out by ranges reads them twice.
    scores = stored(scored(docs.select("doc_id", "text"), target).drop("text"), "resampling-scores")
    return drawn(scores).select(
        "doc_id", *[f"importance.{column}" for column in ("n_features", "weight", "score", "rank")])


def resampled(docs: DataFrame, target: DataFrame, percent: int = 10, pairs: bool = True) -> DataFrame:
    """The drawn documents with their own columns."""
    name = free_name(docs, "importance")
    return drawn(scored(docs, target, name, pairs), name, percent).where(F.col(name)["rank"].isNotNull()).select(*docs.columns)
