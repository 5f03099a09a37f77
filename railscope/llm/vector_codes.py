"""Compress vectors to a byte for each of their parts, by product quantisation in whole numbers.

Components become ``floor(SCALE * x)``. A vector is cut into equal parts, and every part position has a codebook that
starts from the vectors with the smallest identifiers and is refined over all vectors: each part goes to its nearest
entry, then each entry moves to the mean of its parts, rounded down.

The nearest entry is found by Orchard's search. Each entry keeps the others sorted by distance from it. The search goes
down the current entry's list, jumps to the list of any entry that is nearer to the part, skips entries it has marked as
visited, and stops where the list's distances pass twice the distance to the current entry: nothing beyond can be nearer.
All parts of a batch search at once. Of entries at equal distance the one with the lower index wins.

Vectors that are null, hold null or non-finite components, or don't have the length of the first vector used are left
out, and so is everything if that length can't be cut into equal parts. Equal rows get equal codes. Components are held
to +-2**20, so that sums stay exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railscope.llm.storage import stored
from railscope.session import ship_package

SCALE = 256
LARGEST = float(1 << 20)

PARTS = 16
ENTRIES = 64
ROUNDS = 2

#: Parts that search at once.
SEARCHED = 1 << 16


@dataclass(frozen=True)
class Lists:
    """For every entry of a codebook, the entries by distance from it (itself first) and those squared distances."""

    entries: np.ndarray
    order: np.ndarray
    distances: np.ndarray

    @classmethod
    def of(cls, entries: np.ndarray) -> Lists:
        between = ((entries[:, None, :] - entries[None, :, :]) ** 2).sum(axis=2)
        order = np.argsort(between, axis=1, kind="stable")
        return cls(entries, order, np.take_along_axis(between, order, axis=1))


def nearest(lists: Lists, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of each part's nearest entry and the squared distance to it."""
    best = np.zeros(len(parts), dtype=np.int64)
    error = ((parts - lists.entries[0]) ** 2).sum(axis=1)
    visited = np.zeros((len(parts), len(lists.entries)), dtype=bool)
    visited[:, 0] = True
    searching, place = np.arange(len(parts)), np.ones(len(parts), dtype=np.int64)
    while True:
        # Squared distances: twice as far is four times as much.
        going = place < len(lists.entries)
        searching, place = searching[going], place[going]
        now = best[searching]
        going = lists.distances[now, place] <= 4 * error[searching]
        searching, place, now = searching[going], place[going], now[going]
        if not len(searching):
            return best, error
        tried = lists.order[now, place]
        place += 1
        new = np.flatnonzero(~visited[searching, tried])
        rows, tried = searching[new], tried[new]
        visited[rows, tried] = True
        distance = ((parts[rows] - lists.entries[tried]) ** 2).sum(axis=1)
        better = (distance < error[rows]) | ((distance == error[rows]) & (tried < now[new]))
        best[rows[better]], error[rows[better]] = tried[better], distance[better]
        place[new[better]] = 1


def whole_numbers(vectors: pa.Array, parts: int) -> np.ndarray:
    """The vectors (of equal lengths) as whole numbers, with one row for each and one more axis for its parts."""
    values = np.asarray(vectors.flatten(), dtype=np.float64)
    values = np.floor(SCALE * np.clip(values, -LARGEST, LARGEST)).astype(np.int64)
    return values.reshape(len(vectors), parts, -1) if len(vectors) else np.zeros((0, parts, 1), dtype=np.int64)


def encoded(vectors: np.ndarray, codebooks: list[Lists]) -> tuple[np.ndarray, np.ndarray]:
    """The index of each part's nearest entry, and the squared distances summed over each vector's parts."""
    codes = np.zeros(vectors.shape[:2], dtype=np.int64)
    errors = np.zeros(len(vectors), dtype=np.int64)
    for first in range(0, len(vectors), SEARCHED):
        rows = slice(first, first + SEARCHED)
        for part, lists in enumerate(codebooks):
            codes[rows, part], error = nearest(lists, vectors[rows, part])
            errors[rows] += error
    return codes, errors


def usable(vector: Column, parts: int) -> Column:
    """Whether a vector is there, has finite components only and can be cut into equal parts."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0) & (F.size(vector) % parts == 0), F.lit(False))


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) of ``vectors`` (``vec_id``, ``embedding``; usable and of one length)."""
    spark = vectors.sparkSession
    ship_package(spark)
    first = vectors.orderBy("vec_id", "embedding").limit(entries).select("embedding").collect()
    start = pa.array([row.embedding for row in first], pa.list_(pa.float64()))
    codebooks = whole_numbers(start, parts).transpose(1, 0, 2)
    width = codebooks.shape[2]
    schema = ", ".join(["part int, entry int, held long", *(f"c{i} long" for i in range(width))])
    for _ in range(rounds if len(first) else 0):
        shared = spark.sparkContext.broadcast(codebooks)

        def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            books = [Lists.of(book) for book in shared.value]
            sums = np.zeros((*shared.value.shape[:2], width + 1), dtype=np.int64)
            for batch in batches:
                held = whole_numbers(batch.column(0), parts)
                codes, _ = encoded(held, books)
                for part in range(parts):
                    np.add.at(sums[part], codes[:, part], np.c_[np.ones(len(held), dtype=np.int64), held[:, part]])
            part, entry = np.nonzero(sums[:, :, 0])
            columns = [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), *map(pa.array, sums[part, entry].T.copy())]
            yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "held", *(f"c{i}" for i in range(width))])

        moved = (vectors.select("embedding").mapInArrow(totals, schema).groupBy("part", "entry")
                 .agg(F.sum("held"), *[F.sum(f"c{i}") for i in range(width)]))
        codebooks = codebooks.copy()
        for part, entry, held, *sums in moved.collect():
            codebooks[part, entry] = [total // held for total in sums]
    return codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in decimal, comma-joined in the order part, entry, component."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, name: str = "compressed") -> DataFrame:
    """Add a column with each vector's ``code``, a byte for each part, and its ``error`` (usable vectors of one length)."""
    spark = vectors.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(codebooks)

    @F.arrow_udf("code binary, error long")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        books = [Lists.of(book) for book in shared.value]
        for batch in batches:
            codes, errors = encoded(whole_numbers(batch, len(books)), books)
            packed = [bytes(row) for row in codes.astype(np.uint8)]
            yield pa.StructArray.from_arrays([pa.array(packed, pa.binary()), pa.array(errors)], ["code", "error"])

    return vectors.withColumn(name, encode("embedding"))


def decoded(code: bytes, codebooks: np.ndarray) -> np.ndarray:
    """The vector that a code stands for."""
    return (codebooks[np.arange(len(codebooks)), list(code)].ravel() + 0.5) / SCALE


def same_length(vectors: DataFrame, parts: int = PARTS) -> DataFrame:
    """The usable vectors that are as long as the one with the smallest identifier."""
    held = vectors.where(usable(F.col("embedding"), parts))
    first = held.orderBy("vec_id", "embedding").select(F.size("embedding")).first()
    return held.where(F.size("embedding") == (first[0] if first else 0))


def compression_report(vectors: DataFrame) -> DataFrame:
    """Code and error of every usable vector (``vec_id``, ``embedding``, ``label``), with the error of its whole label."""
    held = same_length(vectors)
    codebooks = fit_codebooks(held)
    rows = stored(encode_vectors(held, codebooks).select(
        "vec_id", "label", F.lower(F.hex("compressed.code")).alias("code"), "compressed.error"), "vector-codes")
    labels = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return rows.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256"))
