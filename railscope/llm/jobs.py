"""Corpus jobs over the stored tables ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from railscope.llm import (contamination, language, mixing, near_duplicates, quality, repeats, resampling, rules, shards, tokens,
                           toxicity, vector_codes, web_archives)
from railscope.sources.tables import read_table


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Deal all documents into eight shards of nearly equal bytes; equal texts stay together."""
    return shards.shard_manifest(read_table(spark, root, "documents"))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of the sources by their weights takes."""
    return mixing.mixture(read_table(spark, root, "documents"))


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What remains of each document without the passages of 200 bytes that occur more than once."""
    return repeats.repeat_report(read_table(spark, root, "documents"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of each document, named by its smallest identifier."""
    return near_duplicates.near_duplicate_groups(read_table(spark, root, "documents"))


def report_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document consists of passages of the benchmark."""
    return contamination.contamination_report(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def count_tokens(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the context length.

    ``vocabulary`` is a tokenizer file; by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    return tokens.token_report(read_table(spark, root, "documents"),
                               vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def check_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which documents pass the base rules and look like their language."""
    return rules.rule_report(read_table(spark, root, "documents"))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document, learnt from the labelled ones."""
    return quality.quality_report(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def grade_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity of each document, learnt from the labelled ones, and whether it is to be rejected."""
    return toxicity.toxicity_report(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def identify_page_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each web page; the documents' languages teach what each looks like."""
    return language.identify_languages(read_table(spark, root, "pages"), read_table(spark, root, "documents"))


def resample_documents(spark: SparkSession, root: str) -> DataFrame:
    """Draw the tenth of the documents whose words are most like the benchmark's."""
    return resampling.resampling_report(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def compress_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding as sixteen bytes, and what that loses."""
    return vector_codes.compression_report(read_table(spark, root, "embeddings"))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all web pages, equal payloads once, and tell from the archives how each page is held."""
    return web_archives.archive_report(read_table(spark, root, "pages"))
