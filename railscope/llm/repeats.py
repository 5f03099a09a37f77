"""Remove every passage of 200 bytes that also starts somewhere else, by a depth-limited radix sort of suffixes.

Suffixes are told apart digit by digit, and only through the first 200 bytes. The first digit of a window is its
lowest-hashed block of ``BLOCK`` bytes. Consecutive windows with the same block form a run, so a text needs one row
for dozens of suffixes. Each pass groups what the last one left together by the next digit:

1. Runs by their block. A run alone in its group holds no repeated window.
2. Within a group, runs by all the bytes they cover. If two runs agree, all their windows are repeated.
3. What remains is cut into pieces of ``PIECE`` windows at fixed distances from the block. Pieces are grouped by the
   core that all their windows share, and compared as a whole like runs.
4. Pieces that agree in their core only are compared window by window, through all 200 bytes.

Groups of equal windows are exactly the repeated passages. Digits longer than a few bytes are compared as pairs of
64-bit hashes.

Null texts count as empty. Texts shorter than a window keep everything. Equal rows repeat each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railscope.llm.hashing import minimizers, prefix_hashes, slices, substring_hashes
from railscope.llm.storage import discard, stored
from railscope.session import ship_package

WINDOW = 200
BLOCK = 60
PIECE = 16
CORE = WINDOW - PIECE + 1

RUNS = "doc_id bigint, text_hash bigint, start int, windows int, anchor int, block bigint, run bigint"
PIECES = ("doc_id bigint, text_hash bigint, block bigint, core bigint, at int, least int, most int, before binary, "
          "after binary")
REPORT = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"


def window_runs(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Runs of windows that share their first digit.

    Returns text index, start, number of windows, start of the shared block, its hash and the hash of all bytes of
    each run.
    """
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    if len(data) < WINDOW:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(6))
    bounds = np.cumsum([0, *map(len, texts)])
    prefix = prefix_hashes(data)
    at = np.arange(len(data) - BLOCK + 1)
    blocks = substring_hashes(prefix, at, at + BLOCK)
    lowest = minimizers(blocks, WINDOW - BLOCK + 1)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))[: len(lowest)]
    inside = np.flatnonzero(bounds[owner + 1] - at[: len(lowest)] >= WINDOW)
    if not len(inside):
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(6))
    lowest = lowest[inside]
    first = np.flatnonzero(np.r_[True, (np.diff(lowest) != 0) | (np.diff(inside) != 1)])
    starts, ends = inside[first], np.r_[inside[first[1:] - 1], inside[-1]]
    text = owner[starts]
    return (text, starts - bounds[text], ends - starts + 1, lowest[first] - bounds[text], blocks[lowest[first]].view(np.int64),
            substring_hashes(prefix, starts, ends + WINDOW).view(np.int64))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, texts in slices(batch["text"]):
            text, start, windows, anchor, block, run = window_runs(texts)
            rows = pa.array(text + first)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(rows), batch["text_hash"].take(rows), pa.array(start, pa.int32()),
                 pa.array(windows, pa.int32()), pa.array(anchor, pa.int32()), pa.array(block), pa.array(run)],
                ["doc_id", "text_hash", "start", "windows", "anchor", "block", "run"])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the asked-for runs into pieces.

    A piece has its core at ``at``. Its windows start ``least`` to ``most`` bytes before that, and ``before`` and
    ``after`` are the bytes around the core that they cover.
    """
    for batch in batches:
        asked = batch["asked"].to_pylist()
        for first, last, texts in slices(batch["text"]):
            joined = b"".join(texts)
            bounds = np.cumsum([0, *map(len, texts)])
            runs = [(i, run["block"], run["start"], run["windows"], run["anchor"])
                    for i in range(last - first) for run in asked[first + i]]
            text, block, start, windows, anchor = (np.array(column, dtype=np.int64) for column in zip(*runs, strict=True))
            far = anchor - start
            near = far - windows + 1
            count = far // PIECE - near // PIECE + 1
            run = np.repeat(np.arange(len(runs)), count)
            nth = near[run] // PIECE + np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
            least = np.maximum(near[run] - nth * PIECE, 0)
            most = np.minimum(far[run] - nth * PIECE, PIECE - 1)
            at = anchor[run] - nth * PIECE
            here = at + bounds[text[run]]
            core = substring_hashes(prefix_hashes(np.frombuffer(joined, dtype=np.uint8)), here, here + CORE)
            rows = pa.array(text[run] + first)
            edges = list(zip(here.tolist(), least.tolist(), most.tolist(), strict=True))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(rows), batch["text_hash"].take(rows), pa.array(block[run]), pa.array(core.view(np.int64)),
                 pa.array(at, pa.int32()), pa.array(least, pa.int32()), pa.array(most, pa.int32()),
                 pa.array([joined[i - high : i] for i, _, high in edges], pa.binary()),
                 pa.array([joined[i + CORE : i + WINDOW - low] for i, low, _ in edges], pa.binary())],
                ["doc_id", "text_hash", "block", "core", "at", "least", "most", "before", "after"])


def cut_spans(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    """The text without the spans, the number of bytes removed and of maximal removed stretches."""
    kept, removed, stretches, end = [], 0, 0, 0
    for start, stop in sorted(spans):
        if start > end or not stretches:
            kept.append(text[end:start])
            stretches += 1
            end = start
        removed += max(0, stop - end)
        end = max(end, stop)
    return b"".join([*kept, text[end:]]), removed, stretches


def _reports(with_text: bool):
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            cuts = [cut_spans(text or b"", [(span["start"], span["stop"]) for span in spans or ()])
                    for text, spans in zip(texts, batch["spans"].to_pylist(), strict=True)]
            columns = {"doc_id": batch["doc_id"], "n_bytes": pa.array([len(text or b"") for text in texts], pa.int64()),
                       "n_removed": pa.array([cut[1] for cut in cuts], pa.int64()),
                       "n_spans": pa.array([cut[2] for cut in cuts], pa.int64()),
                       "kept_sha256": pa.array([hashlib.sha256(cut[0]).hexdigest() for cut in cuts], pa.string())}
            if with_text:
                columns["kept"] = pa.array([cut[0] for cut in cuts], pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    return report


def _same(left: str, right: str) -> Column:
    return F.col(left).eqNullSafe(F.col(right))


def _next_digit(rows: DataFrame, group: list[str], digit: list[str], place: list[str]) -> tuple[DataFrame, ...]:
    """Split groups by the next digit.

    Returns the rows that agree with another one, one row of each kind in groups that have several kinds, and the
    written table of kinds that both read.
    """
    key = [*group, *digit]
    kinds = stored(rows.groupBy(*key).agg(F.count("*").alias("copies"), F.min(F.struct(*place)).alias("place")), "repeat-kinds")
    equal = rows.join(kinds.where("copies > 1").select(*key), key, "left_semi")
    mixed = kinds.groupBy(*group).agg(F.count("*").alias("kinds")).where("kinds > 1").select(*group)
    return equal, kinds.join(mixed, group).select(*key, "place.*"), kinds


def _by_text(spans: DataFrame) -> DataFrame:
    """One written row of distinct spans for each text, so the rows that they came from can go."""
    return stored(spans.groupBy(F.col("doc_id").alias("of"), F.col("text_hash").alias("hash"))
                  .agg(F.collect_set(F.struct("start", "stop")).alias("spans")), "repeat-spans")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """The byte ranges (``start`` to ``stop``) that repeated windows cover in each text.

    Texts are named by ``of`` (the document) and ``hash``; those without repeated windows are left out. Every pass
    writes what it found before the next one begins, so the disk never holds the shuffles of two passes.
    """
    runs = stored(docs.mapInArrow(_runs, RUNS), "repeat-runs")
    # Written first, so that Spark can split a very common block in the join and frees the first shuffle before it.
    blocks = stored(runs.groupBy("block").agg(F.count("*").alias("held")).where("held > 1").select("block"),
                    "repeat-blocks")
    shared = stored(runs.join(blocks, "block"), "repeat-shared")
    discard(runs, blocks)

    equal, rest, kinds = _next_digit(shared, ["block"], ["run"], ["doc_id", "text_hash", "start", "windows", "anchor"])
    by_run = _by_text(equal.select("doc_id", "text_hash", "start",
                                   (F.col("start") + F.col("windows") - 1 + WINDOW).alias("stop")))
    discard(shared)

    # One run of each kind stands for its copies from here on.
    asked = rest.groupBy(F.col("doc_id").alias("of"), F.col("text_hash").alias("hash")).agg(
        F.collect_list(F.struct("block", "start", "windows", "anchor")).alias("asked"))
    pieces = stored(docs.join(asked, _same("doc_id", "of") & _same("text_hash", "hash"))
                    .select("doc_id", "text_hash", "text", "asked").mapInArrow(_pieces, PIECES), "repeat-pieces")
    discard(kinds)
    equal, rest, kinds = _next_digit(pieces, ["block", "core"], ["least", "most", "before", "after"],
                                     ["doc_id", "text_hash", "at"])
    by_piece = _by_text(equal.select("doc_id", "text_hash", (F.col("at") - F.col("most")).alias("start"),
                                     (F.col("at") - F.col("least") + WINDOW).alias("stop")))
    discard(pieces)

    # Windows with the same core agree if they start equally far ahead of it and have the same bytes around it.
    windows = rest.withColumn("ahead", F.explode(F.sequence("least", "most"))).select(
        "core", F.xxhash64("ahead", F.expr("substring(before, most - ahead + 1, ahead)"),
                           F.expr(f"substring(after, 1, {PIECE - 1} - ahead)")).alias("edges"),
        "doc_id", "text_hash", (F.col("at") - F.col("ahead")).alias("start"))
    key = ["core", "edges"]
    equal = windows.groupBy(*key).agg(F.count("*").alias("held")).where("held > 1").select(*key)
    by_window = _by_text(windows.join(equal, key, "left_semi")
                         .select("doc_id", "text_hash", "start", (F.col("start") + WINDOW).alias("stop")))
    discard(kinds)
    return (by_run.union(by_piece).union(by_window).groupBy("of", "hash")
            .agg(F.flatten(F.collect_list("spans")).alias("spans")))


def repeat_report(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """What is left of every document once repeated passages are gone: counts and a checksum.

    ``with_text`` adds the remaining bytes as ``kept``; they may end inside a character.
    """
    ship_package(docs.sparkSession)
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return (rows.join(repeated_spans(rows), _same("doc_id", "of") & _same("text_hash", "hash"), "left")
            .select("doc_id", "text", "spans")
            .mapInArrow(_reports(with_text), REPORT + ", kept binary" * with_text))
