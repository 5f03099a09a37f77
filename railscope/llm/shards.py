"""Byte-balanced shards by multi-way number differencing.

Documents with equal texts form a group that always stays in one shard. The largest differencing method balances the
groups: take the two partial partitions with the largest spread, add them in opposite order, repeat until one is left.
Groups are dealt into about as many blocks as a block has groups, so no task ever holds more than a few times the square
root of all groups. Groups too large for a block to balance are placed first. Each block then begins with its part of
their loads, as one more partial partition, so that the smaller groups make up for what the large ones left uneven.

A null text counts as an empty one. Equal rows are kept. An empty table gives an empty result. A group larger than
a fair share gets a shard mostly to itself, since it can't be divided.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from railscope.llm.storage import free_name, stored
from railscope.session import ship_package

#: Groups per block at least: smaller blocks only add calls.
MIN_BLOCK = 4096

#: Rows numbered by one task.
SLOT_ROWS = 100_000


def text_group(text: Column) -> Column:
    """The identity of a text: equal texts, and null and empty ones, share it."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of the text and one more for its end."""
    return (F.octet_length(F.coalesce(text, F.lit(""))) + 1).cast("long")


def difference(loads: np.ndarray) -> np.ndarray:
    """Combine partial partitions, one a row with one load for each shard, into a single balanced one.

    Returns, for each row and part, the shard that the part goes to. Parts of one row go to different shards.
    """
    items, shards = loads.shape
    heap = []
    for item, row in enumerate(loads.tolist()):
        parts = sorted(((load, item * shards + part) for part, load in enumerate(row)), reverse=True)
        heap.append((parts[-1][0] - parts[0][0], item, parts))
    heapq.heapify(heap)
    for step in range(items, 2 * items - 1):
        largest, second = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        parts = [(a + b, (x, y)) for (a, x), (b, y) in zip(largest, reversed(second), strict=True)]
        parts.sort(key=lambda part: -part[0])
        heapq.heappush(heap, (parts[-1][0] - parts[0][0], step, parts))
    out = np.zeros(items * shards, dtype=np.int32)
    for shard, (_, content) in enumerate(heap[0][2]):
        pending = [content]
        while pending:
            node = pending.pop()
            if isinstance(node, tuple):
                pending += node
            else:
                out[node] = shard
    return out.reshape(items, shards)


def place(groups: pd.DataFrame, loads: np.ndarray) -> pd.DataFrame:
    """Give each group a ``shard``, so that with ``loads``, what every shard has already, they end up even."""
    groups = groups.sort_values(["group_bytes", "text_group"], ascending=False)
    items = np.zeros((len(groups) + 1, len(loads)), dtype=np.int64)
    items[0] = loads
    items[1:, 0] = groups["group_bytes"]
    parts = difference(items)
    # The parts of the loads have their shards; what was added to a part goes there too.
    return groups.assign(shard=np.argsort(parts[0])[parts[1:, 0]].astype(np.int32))


def group_shards(groups: DataFrame, shards: int) -> DataFrame:
    """The shard of each group; ``groups`` has ``text_group`` (unique) and ``group_bytes``."""
    ship_package(groups.sparkSession)
    count, held = groups.agg(F.count("*"), F.coalesce(F.sum("group_bytes"), F.lit(0))).first()
    blocks = max(1, math.ceil(count / max(MIN_BLOCK, math.isqrt(count))))
    # More than a block's share of one shard; there are fewer of these groups than blocks times shards.
    large = F.col("group_bytes") > (held // (shards * blocks) if blocks > 1 else held)
    schema = "text_group binary, group_bytes long, shard int"

    first = stored(groups.where(large).select("text_group", "group_bytes", F.lit(0).alias("block")).groupBy("block").applyInPandas(
        lambda rows: place(rows.drop(columns="block"), np.zeros(shards, dtype=np.int64)), schema), "shard-large-groups")
    loads = np.zeros(shards, dtype=np.int64)
    for shard, load in first.groupBy("shard").agg(F.sum("group_bytes")).collect():
        loads[shard] = load
    rest = max(1, held - int(loads.sum()))

    def within(block: pd.DataFrame) -> pd.DataFrame:
        return place(block.drop(columns="block"), np.floor(loads * (block["group_bytes"].sum() / rest)).astype(np.int64))

    blocked = groups.where(~large).select("text_group", "group_bytes", F.pmod(F.xxhash64("text_group"), F.lit(blocks)).alias("block"))
    placed = stored(blocked.groupBy("block").applyInPandas(within, schema), "shard-groups-placed")
    return placed.union(first).select("text_group", "shard")


def number_slots(rows: DataFrame, order: list[str]) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in pieces that separate tasks can sort."""
    pieces = max(1, math.ceil(rows.count() / SLOT_ROWS))
    cut = rows.withColumn("piece", F.pmod(F.xxhash64(*order), F.lit(pieces)))
    counts = cut.groupBy("shard", "piece").agg(F.count("*").alias("held"))
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "piece", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("shard", "piece").orderBy(*order))
    return (cut.withColumn("within", within).join(starts, ["shard", "piece"])
            .withColumn("slot", F.col("first") + F.col("within") - 1).drop("piece", "first", "within"))


def shard_manifest(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Shard and gapless slot of every document (``doc_id``, ``text``), with its size and checksum."""
    rows = stored(docs.select(
        "doc_id", text_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        text_group(F.col("text")).alias("text_group")), "shard-rows")
    groups = rows.groupBy("text_group").agg(F.sum("size").alias("group_bytes"))
    placed = stored(rows.join(group_shards(groups, shards), "text_group")
                    .select("doc_id", "size", "text_crc32", "shard"), "shard-placed")
    return number_slots(placed, ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def with_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """The documents with all their columns and the ``shard`` that each goes to, in place of any column of that name."""
    group = text_group(docs["text"])
    groups = docs.groupBy(group.alias("text_group")).agg(F.sum(text_bytes(docs["text"])).alias("group_bytes"))
    name = free_name(docs, "shard_of")
    placed = group_shards(stored(groups, "shard-groups"), shards).select(F.struct("text_group", "shard").alias(name))
    return docs.join(placed, group == F.col(name)["text_group"]).select(
        *[docs[column] for column in docs.columns if column.lower() != "shard"], F.col(name)["shard"].alias("shard"))
