"""Quality rules' verdicts against a plain version, with a language that has no list of words anywhere."""

import math
import random
from collections import Counter, defaultdict

import pytest
import regex

from railscope.llm import language, rules
from railscope.llm.samples import LONGEST_TEXT
from tests.llm import plain

COLUMNS = "doc_id long, text string, lang string"


def plain_distances(rows):
    """Distance of each (doc_id, text, lang) from its language."""
    texts_with = defaultdict(Counter)
    for _, text, lang in rows:
        if lang is not None:
            texts_with[lang].update(set(regex.findall(r"[\p{L}\p{M}]+", (text or "").lower())))
    common = {lang: [word for word, _ in sorted(held.items(), key=lambda item: (-item[1], item[0]))[:rules.COMMON_WORDS]]
              for lang, held in texts_with.items()}

    def histograms(text, lang):
        held = Counter(regex.findall(r"[\p{L}\p{M}]+", text.lower()))
        words = [held[word] for word in common[lang]]
        characters = [len(regex.findall(f"[{inside}]", text)) for inside in rules.CHARACTER_CLASSES]
        return [*characters, len(text) - sum(characters)], [max(0, len(regex.findall(r"[^\x20\x09-\x0D]+", text)) - sum(words)), *words]

    counted = {doc: (lang, histograms(text or "", lang)) for doc, text, lang in rows if lang is not None}
    usual = {lang: [[sum(bins) for bins in zip(*[h[kind] for of, h in counted.values() if of == lang])] for kind in (0, 1)] for lang in common}

    def distance(left, right):
        if not sum(left) or not sum(right):
            return 0.0
        pairs = [(a / sum(left), b / sum(right)) for a, b in zip(left, right)]
        return math.sqrt(max(0.0, sum(x * math.log2(2 * x / (p + q)) / 2 for p, q in pairs for x in (p, q) if x)))

    return {doc: max(distance(held[kind], usual[lang][kind]) for kind in (0, 1)) for doc, (lang, held) in counted.items()}


def check(docs):
    rows = [tuple(row) for row in docs.select("doc_id", "text", "lang").collect()]
    distances = plain_distances(rows)
    got = {row.doc_id: row for row in rules.rule_report(docs).collect()}
    assert len(got) == len(rows)
    for doc, text, _ in rows:
        n_words, failed = (plain.base_rules(text)[i] for i in (0, -1))
        apart = distances.get(doc, 0.0)
        assert (got[doc].distance or 0.0) == pytest.approx(apart, abs=1e-9)
        assert got[doc].kept == (not failed and (n_words < rules.MIN_JUDGED_WORDS or apart <= rules.MAX_DISTANCE))
    return got


def test_verdicts_equal_a_plain_version(spark, sf001):
    got = check(spark.read.parquet(f"{sf001}/documents.parquet")).values()
    assert {row.kept for row in got} == {True, False}


def test_every_language_is_judged_by_its_own_words(spark):
    # Made up for the test: an invented language, and a list of part numbers that claims to be written in it.
    names = [a + b for a in ("sor", "mik", "tel", "pun", "gra", "vel", "dom", "lis") for b in ("a", "en", "ish", "olu", "ar")]
    pick = random.Random(5)
    usual = [" ".join(f"ka {a} no {b} lu" for a, b in zip(held[::2], held[1::2])) for held in (pick.sample(names, 30) for _ in range(29))]
    strange = " ".join(f"X{i * 7919}-{i}" for i in range(80))
    texts = [*[(text, "qx") for text in usual], (strange, "qx"), (strange, None), ("ka no lu", "qx"), ("", "qx"), (None, "qx"), ("", "empty")]
    got = check(spark.createDataFrame([(i, *row) for i, row in enumerate(texts)], COLUMNS))
    assert sorted(doc for doc, row in got.items() if row.kept) == [*range(29), 30]


def test_texts_too_long_for_the_driver_are_not_learnt_from(spark):
    texts = spark.createDataFrame([(1, "the cat sat on the mat", "en"), (2, "x" * (LONGEST_TEXT + 1), "zz")], COLUMNS)
    pages = spark.createDataFrame([(1, "http://a.example/", "<p>the cat</p>")], "page_id long, url string, html string")
    row = language.identify_languages(pages, texts).first()
    assert (row.lang, row.probability) == ("en", 1.0)
