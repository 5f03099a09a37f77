"""Bounded samples of labelled documents for fitting models on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Bytes of the longest text that is brought to the driver for fitting. With the number of texts, it bounds the sample's size.
LONGEST_TEXT = 1 << 16


def short_enough(text: Column) -> Column:
    """Whether a text may be part of a sample that the driver holds. Null texts may."""
    return F.coalesce(F.octet_length(text), F.lit(0)) <= LONGEST_TEXT


def held_out(doc_id: Column) -> Column:
    """One document in five, by a checksum of its identifier, is kept from training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``text`` and ``label`` of at most ``most`` labelled documents outside the held-out part.

    The documents are chosen by a hash of their identifier, so the sample is the same on every run.
    """
    chosen = (labels.where(F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
              .select("doc_id", F.col(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
