"""Language of web pages from several kinds of evidence, combined by Bayes' rule.

- the likelihood of the visible text under byte-trigram models of each language,
- the language that the markup declares,
- the last label of the address's host,
- what the host's other pages are written in, smoothed by its domain and by all pages.

How far a declaration or an address suffix can be trusted, and what hosts are written in, follows from grouped sums of
the text evidence over all pages. A page's own text never counts towards its host's prior.

Null or empty pages have no text evidence and follow the rest. Null addresses share one unnamed host. Languages are
those of the training texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railscope.llm.hashing import slices
from railscope.llm.samples import short_enough
from railscope.llm.storage import stored
from railscope.session import ship_package

#: Texts that the language models are fitted on at most. Those longer than ``samples.LONGEST_TEXT`` are left out.
TRAINING_TEXTS = 4000

#: Trigrams overlap and repeat, so each counts as this part of an independent observation.
TRIGRAM_SHARE = 0.2

#: Pages' worth of weight that a domain lends to its hosts, and all pages lend to a domain.
PRIOR_PAGES = 5.0

HIDDEN = re.compile(rb"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&[#\w]+;", re.DOTALL | re.IGNORECASE)
DECLARED = re.compile(rb"<html\b[^>]*?\blang\s*=\s*[\"']?\s*([a-z]+)", re.IGNORECASE)

#: Lower-cases A-Z and turns every other ASCII character than a letter into a space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))

EVIDENCE = "page_id bigint, host string, declared string, likelihood array<double>"


def trigrams(text: bytes) -> np.ndarray:
    """A 16-bit code for each byte trigram of the words of a text."""
    data = np.frombuffer(b" ".join([b"", *text.translate(LETTERS).split(), b""]), dtype=np.uint8).astype(np.uint32)
    return (data[:-2] * 40503 + data[1:-1] * 9973 + data[2:] * 331) & 0xFFFF


def fit_models(texts: list[bytes], languages: list[str]) -> tuple[list[str], np.ndarray]:
    """The languages and the logarithm of each trigram's share in each of them."""
    names = sorted(set(languages))
    counts = np.full((1 << 16, max(1, len(names))), 0.1)
    for i, name in enumerate(names):
        for text, language in zip(texts, languages, strict=True):
            if language == name:
                counts[:, i] += np.bincount(trigrams(text), minlength=1 << 16)
    return names, np.log(counts / counts.sum(axis=0)).astype(np.float32)


def text_likelihoods(texts: list[bytes], model: np.ndarray) -> np.ndarray:
    """Log-likelihood of each text under each language, relative to the likeliest."""
    out = np.zeros((len(texts), model.shape[1]))
    for i, text in enumerate(texts):
        codes = trigrams(text)
        if len(codes):
            out[i] = np.bincount(codes, minlength=1 << 16).astype(np.float32) @ model if len(codes) > 20_000 \
                else model[codes].sum(axis=0, dtype=np.float64)
    out *= TRIGRAM_SHARE
    return out - out.max(axis=1, keepdims=True)


def _shares(scores: Column) -> Column:
    """Probabilities from log-scores whose largest is near 0."""
    raised = F.transform(scores, F.exp)
    total = F.aggregate(raised, F.lit(0.0), lambda held, value: held + value)
    return F.transform(raised, lambda value: value / total)


def identify_languages(pages: DataFrame, texts: DataFrame) -> DataFrame:
    """Likeliest language of every page (``page_id``, ``url``, ``html``) and its probability.

    ``texts`` (``doc_id``, ``text``, ``lang``) are texts of known language.
    """
    spark = pages.sparkSession
    ship_package(spark)
    chosen = texts.where("lang is not null and text is not null").select("doc_id", "lang") \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS)
    sample = texts.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "lang").where(short_enough(F.col("text"))).toPandas()
    names, model = fit_models([(text or "").encode() for text in sample["text"]], list(sample["lang"]))
    shared = spark.sparkContext.broadcast(model)
    count = len(names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, held in slices(batch["html"]):
                likelihood = text_likelihoods([HIDDEN.sub(b" ", page) for page in held], shared.value)
                declared = [found[1].decode().lower() if (found := DECLARED.search(page)) else "" for page in held]
                yield pa.RecordBatch.from_arrays(
                    [batch["page_id"][first:last], batch["host"][first:last], pa.array(declared),
                     pa.array(list(likelihood), pa.list_(pa.float64()))], ["page_id", "host", "declared", "likelihood"])

    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
    evidence = stored(pages.select("page_id", host.alias("host"), "html").mapInArrow(read, EVIDENCE), "page-evidence")
    read_as = evidence.withColumn("by_text", _shares(F.col("likelihood"))) \
        .withColumn("suffix", F.substring_index("host", ".", -1)).withColumn("domain", F.substring_index("host", ".", -2))

    def summed(column: str) -> list[Column]:
        return [F.array(*[F.sum(F.col(column)[i]) for i in range(count)]).alias("pages")]

    def trusted(kind: str) -> DataFrame:
        """How likely each language's pages are to show this value, up to a factor."""
        sums = read_as.groupBy(kind).agg(*summed("by_text"))
        return sums.crossJoin(F.broadcast(totals)).select(kind, F.zip_with(
            "pages", "all_pages", lambda n, whole: F.log((n + 0.5) / (whole + 1))).alias(f"by_{kind}"))

    totals = stored(read_as.agg(*summed("by_text")).withColumnRenamed("pages", "all_pages"), "page-totals")
    hosts = stored(read_as.groupBy("host", "domain").agg(*summed("by_text")), "page-hosts")
    domains = hosts.groupBy("domain").agg(*summed("pages")).withColumnRenamed("pages", "domain_pages")
    priors = hosts.join(domains, "domain").select("host", F.col("pages").alias("host_pages"), "domain_pages")

    def smoothed(pages_: Column, above: Column) -> Column:
        whole = F.aggregate(pages_, F.lit(0.0), lambda held, value: held + F.greatest(value, F.lit(0.0)))
        return F.zip_with(pages_, above, lambda n, prior: (F.greatest(n, F.lit(0.0)) + PRIOR_PAGES * prior)
                          / (whole + PRIOR_PAGES))

    def others(name: str) -> Column:
        return F.zip_with(name, "by_text", lambda whole, own: whole - own)

    joined = (read_as.join(priors, "host").join(trusted("declared"), "declared").join(trusted("suffix"), "suffix")
              .join(F.broadcast(totals)))
    everywhere = smoothed(F.col("all_pages"), F.array_repeat(F.lit(1.0 / max(1, count)), count))
    prior = smoothed(others("host_pages"), smoothed(others("domain_pages"), everywhere))
    scores = F.transform(prior, lambda share, i: F.log(share) + F.col("likelihood")[i] + F.col("by_declared")[i]
                         + F.col("by_suffix")[i])
    fused = joined.select("page_id", "host", "declared", scores.alias("scores"), F.array(*map(F.lit, names)).alias("names"))
    centred = fused.withColumn("chances", _shares(F.transform("scores", lambda x: x - F.array_max("scores"))))
    best = F.array_max("chances")
    return centred.select("page_id", F.get("names", (F.array_position("chances", best) - 1).cast("int")).alias("lang"),
                          best.alias("probability"), F.nullif("declared", F.lit("")).alias("declared"), "host")
