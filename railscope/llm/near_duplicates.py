"""Join near-duplicate texts: all pairs whose word-shingle sets have a Jaccard similarity of at least 0.8.

Documents with equal sets are merged first. Sets that share one of ``BANDS`` pairs of minimum hashes meet in a tile;
two similar sets miss each other in all of them with a probability below 1e-14. A tile is sorted by set size, and each
set is only compared with the band of sizes that can reach the threshold. A hashed bitmap of each set then bounds
the overlap from above by counting bits, and what passes is decided by intersecting the sorted shingle arrays.

Only connected groups are asked for. So the first round follows the most promising partner of each set, and the second
round compares only sets that are not connected yet. No link between different groups is lost, and a large group of
copies never lists all its pairs. Tiles with many sets are cut into blocks that separate tasks compare.

Texts with fewer words than a shingle are one shingle. Texts without words, and null texts, are linked with nothing.
Every row gets a number of its own first, so identifiers may be missing or repeated: only texts decide what is linked.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railscope.llm.components import components
from railscope.llm.hashing import mix, slices, word_hashes
from railscope.llm.storage import stored
from railscope.session import ship_package

SHINGLE = 5
BANDS = 32
BITS = 1024

#: Sets that one task compares with each other; more are cut into blocks.
TILE = 4096

_rng = np.random.default_rng(20240312)
_FLIPS = _rng.integers(1, 1 << 63, 2 * BANDS, dtype=np.uint64)
_FACTORS = _rng.integers(1, 1 << 63, 2 * BANDS, dtype=np.uint64) | np.uint64(1)

SETS = "row bigint, doc_id bigint, n_shingles bigint, set_id binary, bitmap binary, bands array<bigint>"
SHINGLES = "set_id binary, shingles binary"
PAIRS = "left bigint, right bigint"


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    words, bounds = word_hashes(texts)
    runs = len(words) - SHINGLE + 1
    shingles = np.zeros(max(0, runs), dtype=np.uint64)
    for i in range(SHINGLE if runs > 0 else 0):
        shingles = mix(shingles + words[i : i + runs])
    out = []
    for first, last in zip(bounds[:-1], bounds[1:], strict=True):
        if last - first >= SHINGLE:
            out.append(np.unique(shingles[first : last - SHINGLE + 1]))
        else:
            short = np.full(min(1, last - first), last - first, dtype=np.uint64)
            for word in words[first:last]:
                short = mix(short + word)
            out.append(short)
    return out


def set_id(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def bitmap(shingles: np.ndarray) -> bytes:
    """Bit i is set if an odd number of shingles hash to it, so differing bits count differing shingles at least."""
    counts = np.bincount((shingles & np.uint64(BITS - 1)).astype(np.int64), minlength=BITS)
    return np.packbits(counts & 1).tobytes()


def band_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """Pairs of minimum hashes of each set, which must not be empty, as one 64-bit value for each band."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), BANDS), dtype=np.uint64)
    for band in range(BANDS):
        pair = [np.minimum.reduceat((values ^ _FLIPS[i]) * _FACTORS[i], starts) for i in (2 * band, 2 * band + 1)]
        out[:, band] = mix(mix(pair[0] + np.uint64(band + 1)) + pair[1])
    return out.view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, texts in slices(batch["text"]):
            sets = shingle_sets(texts)
            full = [i for i, shingles in enumerate(sets) if len(shingles)]
            bands = dict(zip(full, band_hashes([sets[i] for i in full]).tolist() if full else (), strict=True))
            yield pa.RecordBatch.from_arrays(
                [batch["row"][first:last], batch["doc_id"][first:last], pa.array(map(len, sets), pa.int64()),
                 pa.array([set_id(s) if len(s) else None for s in sets], pa.binary()),
                 pa.array([bitmap(s) if len(s) else None for s in sets], pa.binary()),
                 pa.array([bands.get(i) for i in range(len(sets))], pa.list_(pa.int64()))],
                ["row", "doc_id", "n_shingles", "set_id", "bitmap", "bands"])


def _list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, texts in slices(batch["text"]):
            sets = shingle_sets(texts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_id(s) for s in sets], pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())],
                ["set_id", "shingles"])


def tile_pairs(tile: np.ndarray, sizes: np.ndarray, blocks: np.ndarray, groups: np.ndarray, bitmaps: np.ndarray,
               crossing: np.ndarray, best: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs within tiles that may reach the threshold and aren't connected yet.

    Rows are sorted by tile and size. ``crossing`` marks tiles that compare two blocks with each other. ``best`` keeps
    only the most similar partner of each row.
    """
    left = np.arange(len(tile))
    closest = np.full(len(tile), np.inf)
    partner = np.full(len(tile), -1)
    found = []
    step = 0
    while len(left):
        step += 1
        left = left[left + step < len(tile)]
        right = left + step
        # Sizes only grow within a tile, so a row that has left its band of sizes has no further partners.
        keep = (tile[left] == tile[right]) & (5 * sizes[left] >= 4 * sizes[right])
        left, right = left[keep], right[keep]
        open_ = (groups[left] != groups[right]) & ~(crossing[left] & (blocks[left] == blocks[right]))
        a, b = left[open_], right[open_]
        differing = np.bitwise_count(bitmaps[a] ^ bitmaps[b]).sum(axis=1, dtype=np.int64)
        near = 9 * differing <= sizes[a] + sizes[b]
        a, b, share = a[near], b[near], differing[near] / (sizes[a[near]] + sizes[b[near]])
        if best:
            for mine, other in ((a, b), (b, a)):
                better = share < closest[mine]
                closest[mine[better]] = share[better]
                partner[mine[better]] = other[better]
        else:
            found.append((a, b))
    if best:
        mine = np.flatnonzero(partner >= 0)
        return mine, partner[mine]
    return tuple(np.concatenate([pair[i] for pair in found] or [np.zeros(0, dtype=np.int64)]) for i in (0, 1))


def _compare(best: bool):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def pairs(rows: pa.Table) -> pa.RecordBatch:
            column = {name: rows[name].to_numpy() for name in ("band", "tile", "n_shingles", "block")}
            changes = (np.diff(column["band"]) != 0) | (np.diff(column["tile"]) != 0)
            ids = rows["node"].to_numpy()
            bits = np.frombuffer(b"".join(rows["bitmap"].to_pylist()), dtype=np.uint64).reshape(len(ids), -1)
            left, right = tile_pairs(np.r_[0, np.cumsum(changes)], column["n_shingles"], column["block"],
                                     rows["component"].to_numpy(), bits, rows["crossing"].to_numpy(), best)
            return pa.RecordBatch.from_arrays([pa.array(ids[left]), pa.array(ids[right])], ["left", "right"])

        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            # Whole tiles are compared; the last one may go on in the next batch.
            rows = pa.Table.from_batches(held)
            band, tile = rows["band"].to_numpy(), rows["tile"].to_numpy()
            last = (band == band[-1]) & (tile == tile[-1])
            end = len(rows) - int(last.sum())
            if end:
                yield pairs(rows.slice(0, end))
                held = rows.slice(end).combine_chunks().to_batches()
        if held:
            yield pairs(pa.Table.from_batches(held))

    return compare


def _tiles(sets: DataFrame) -> DataFrame:
    """One row for each set and tile that has other sets too; large tiles are cut into pairs of blocks."""
    keys = sets.select("node", F.explode("bands").alias("band"))
    counts = keys.groupBy("band").agg(F.count("*").alias("held")).where("held > 1")
    parts = F.ceil(F.col("held") / TILE).cast("int")
    placed = keys.join(counts, "band").select(
        "node", "band", parts.alias("parts"), F.pmod(F.xxhash64("node"), parts).cast("int").alias("block"))
    others = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    return placed.select("*", others).select(
        "node", "band", "block", (F.col("block") != F.col("other")).alias("crossing"),
        (F.least("block", "other") * F.col("parts") + F.greatest("block", "other")).alias("tile"))


def _candidates(tiles: DataFrame, sets: DataFrame, best: bool) -> DataFrame:
    """Pairs of sets in different components that may reach the threshold."""
    compared = (tiles.join(sets.select("node", "n_shingles", "bitmap", "component"), "node")
                .repartition("band", "tile").sortWithinPartitions("band", "tile", "n_shingles"))
    return stored(compared.mapInArrow(_compare(best), PAIRS)
                  .select(F.least("left", "right").alias("left"), F.greatest("left", "right").alias("right"))
                  .distinct(), "near-candidates")


@F.arrow_udf(T.BooleanType())
def _similar(lefts: pa.Array, rights: pa.Array) -> pa.Array:
    """Whether the sorted shingle arrays of a pair reach the threshold."""
    out = []
    for left, right in zip(lefts.to_pylist(), rights.to_pylist(), strict=True):
        left, right = np.frombuffer(left, dtype=np.uint64), np.frombuffer(right, dtype=np.uint64)
        common = len(np.intersect1d(left, right, assume_unique=True))
        out.append(100 * common >= 80 * (len(left) + len(right) - common))
    return pa.array(out, pa.bool_())


def _links(candidates: DataFrame, shingles: DataFrame) -> DataFrame:
    """The candidates that reach the threshold."""
    return (candidates.join(shingles.toDF("left", "left_shingles"), "left")
            .join(shingles.toDF("right", "right_shingles"), "right")
            .where(_similar("left_shingles", "right_shingles")).select(F.col("left").alias("a"), F.col("right").alias("b")))


def _grouped(sets: DataFrame, links: DataFrame) -> DataFrame:
    groups = components(links).select(F.col("member").alias("node"), F.col("component").alias("linked"))
    return stored(sets.join(groups, "node", "left").withColumn("component", F.coalesce("linked", "node")).drop("linked"),
                  "near-grouped")


def _numbered(docs: DataFrame, row: str) -> DataFrame:
    """The documents with a number for each row, which stays the same as it is written with them."""
    return stored(docs.withColumn(row, F.monotonically_increasing_id()), "near-documents")


def _row_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every ``row`` (with ``doc_id`` and ``text``).

    ``component_id`` is the smallest identifier of the row's group and ``kept`` the row that stands for the group: one
    with that identifier. Both are null for texts without words.
    """
    ship_package(docs.sparkSession)
    described = stored(docs.select("row", "doc_id", "text").mapInArrow(_describe, SETS), "near-sets")
    sets = stored(described.where("set_id is not null").groupBy("set_id").agg(
        F.min("row").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("bitmap").alias("bitmap"),
        F.first("bands").alias("bands")).withColumn("component", F.col("node")), "near-distinct")
    tiles = stored(_tiles(sets), "near-tiles")

    # Every set that may have a partner at all is in the first candidates, so its shingles are listed once.
    promising = _candidates(tiles, sets, best=True)
    nodes = promising.select(F.col("left").alias("node")).union(promising.select("right")).distinct()
    wanted = sets.join(nodes, "node").select("set_id", "node")
    listed = (docs.select(F.col("row").alias("node"), "text").join(nodes, "node")
              .select("text").mapInArrow(_list_shingles, SHINGLES))
    shingles = stored(listed.join(wanted, "set_id").select("node", "shingles"), "near-shingles")
    first_links = stored(_links(promising, shingles), "near-links")
    linked = _grouped(sets, first_links)
    rest = _links(_candidates(tiles, linked, best=False), shingles)
    grouped = _grouped(sets, first_links.union(rest))

    members = grouped.select("set_id", "component")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    smallest = described.where("set_id is not null").join(members, "set_id").groupBy("component").agg(first.alias("first"))
    names = stored(members.join(smallest, "component").select(
        "set_id", F.col("first.doc_id").alias("component_id"), F.col("first.row").alias("kept")), "near-names")
    return described.join(names, "set_id", "left").select("row", "doc_id", "n_shingles", "component_id", "kept")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``n_shingles`` and ``component_id`` of every document (``doc_id``, ``text``).

    ``component_id`` is the smallest identifier that links reach, the document's own included.
    """
    return _row_groups(_numbered(docs.select("doc_id", "text"), "row")).select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with their own columns, one row of each near-duplicate group: one with the smallest identifier.

    Rows without an identifier stay only where no row of their group has one, and then one of them does. Texts without
    words are in no group and all stay.
    """
    row = "row"
    while row in [column.lower() for column in docs.columns]:
        row += "_"
    numbered = _numbered(docs, row)
    groups = _row_groups(numbered.select(F.col(row).alias("row"), "doc_id", "text"))
    repeats = stored(groups.where("kept <> row").select(F.col("row").alias(row)), "near-repeats")
    return numbered.join(repeats, row, "left_anti").select(*docs.columns)
