"""Token counts of whole texts under a byte-level BPE vocabulary, without a shuffle.

A text splits into pre-tokens whose tokens don't depend on their neighbours. Lengths of the frequent ones, which are
those that have an entry in the vocabulary, are looked up in a table that is broadcast once; its size is bounded by
the vocabulary. Each worker encodes the others when it first meets them and keeps their lengths.

That holds for tokenizer files that declare this splitting and leave the text before it as it is; with any other file,
whole texts are encoded.

Null texts count as empty: 0 tokens. Equal rows get equal counts. Special tokens written out in a text count as one token each, as the tokenizer
does by default.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from railscope.session import ship_package

#: The pre-tokens of the byte-level scheme.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: How a tokenizer file declares that scheme.
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}

#: Characters outside these ranges may be letters in one Unicode version and unassigned in another, so texts that
#: have any go to the tokenizer whole.
UNSETTLED = re.compile("[^\u0000-ԯḀ-⁯₠-₿℀-⯿　-鿿가-힣＀-￯"
                       "\U0001f300-\U0001f6ff\U0001f900-\U0001f9ff]")

#: Lengths that a worker keeps, and the longest pre-token worth keeping.
CACHE_ENTRIES = 500_000
CACHED_CHARS = 64


def encoded_length(tokenizer: Tokenizer, text: str) -> int:
    return len(tokenizer.encode(text, add_special_tokens=False).ids)


def splits_byte_level(definition: str) -> bool:
    """Whether a tokenizer splits texts as ``PRE_TOKEN`` does, without changing them first."""
    declared = json.loads(definition)
    return not declared.get("normalizer") and BYTE_LEVEL.items() <= (declared.get("pre_tokenizer") or {}).items()


def frequent_lengths(tokenizer: Tokenizer) -> dict[str, int]:
    """Token counts of all vocabulary entries that are whole pre-tokens."""
    special = {token.content for token in tokenizer.get_added_tokens_decoder().values()}
    entries = tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())], skip_special_tokens=False)
    whole = [text for text in dict.fromkeys(entries)
             if text not in special and "�" not in text and PRE_TOKEN.findall(text) == [text]]
    return dict(zip(whole, (len(e.ids) for e in tokenizer.encode_batch(whole, add_special_tokens=False)), strict=True))


class Lengths(dict):
    """Token counts by pre-token; those not in the table yet are encoded when asked for."""

    def __init__(self, tokenizer: Tokenizer, table: dict[str, int]):
        super().__init__(table)
        self.tokenizer = tokenizer
        self.most = len(table) + CACHE_ENTRIES
        self.table = table

    def __missing__(self, pre_token: str) -> int:
        length = encoded_length(self.tokenizer, pre_token)
        if len(pre_token) <= CACHED_CHARS:
            if len(self) >= self.most:
                self.clear()
                self.update(self.table)
            self[pre_token] = length
        return length


def token_counter(spark: SparkSession, tokenizer_json: str):
    """A column function that counts tokens; the driver reads the tokenizer file, workers get its content."""
    ship_package(spark)
    definition = Path(tokenizer_json).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    known = splits_byte_level(definition)
    shared = spark.sparkContext.broadcast((tokenizer.to_str(), frequent_lengths(tokenizer) if known else {}))

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        text_form, table = shared.value
        own = Tokenizer.from_str(text_form)
        lengths = Lengths(own, table)

        def tokens(text: str | None) -> int:
            if not text:
                return 0
            if not known or any(token in text for token in special) or (not text.isascii() and UNSETTLED.search(text)):
                return encoded_length(own, text)
            return sum(map(lengths.__getitem__, PRE_TOKEN.findall(text)))

        for texts in batches:
            yield pa.array([tokens(text.as_py()) for text in texts], pa.int64())

    return count


def token_report(docs: DataFrame, tokenizer_json: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    count = token_counter(docs.sparkSession, tokenizer_json)
    text: Column = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), count(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
