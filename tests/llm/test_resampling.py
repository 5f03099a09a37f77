"""Importance resampling against a plain version, with and without pairs."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from railscope.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
NAMES = ("n_words", "n_features", "weight", "score", "rank")


def features(text, pairs):
    words = [w.encode() for w in WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))]
    runs = words + ([a + b" " + b for a, b in zip(words, words[1:])] if pairs else [])
    return len(words), [zlib.crc32(run) % 10_000 for run in runs]


def plain(docs, target, pairs):
    held = [(doc, *features(text, pairs)) for doc, text in docs]
    corpus, wanted = Counter(), Counter()
    for _, _, found in held:
        corpus.update(found)
    for text in target:
        wanted.update(features(text, pairs)[1])
    s, t = corpus.total() + 10_000, wanted.total() + 10_000
    out = []
    for doc, n_words, found in held:
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in found)
        h = int(hashlib.sha256(f"2024:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        out.append([doc, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    candidates = sorted((row for row in out if row[1] >= 20), key=lambda row: (-row[4], row[0] is not None, row[0]))
    for rank, row in enumerate(candidates[: 10 * len(candidates) // 100], 1):
        row[5] = rank
    return out


@pytest.fixture(scope="module")
def docs():
    # Made-up words, some much more frequent than others, with odd rows among the texts.
    pick = random.Random(2)
    words = ["".join(pick.choices("abcdé", k=pick.randint(1, 6))) for _ in range(300)]
    texts = [" ".join(pick.choices(words, [1 / (i + 1) for i in range(300)], k=pick.randint(1, 90))) for _ in range(120)]
    return list(enumerate([*texts, None, "", "-- !", "ONE One one", "x" * 50_000, "a b " * 40_000])) + [(3, texts[3]), (None, texts[4])]


@pytest.mark.parametrize("pairs", [False, True])
def test_scores_and_ranks_equal_a_plain_version(spark, docs, pairs):
    frame = spark.createDataFrame([(*row, "own") for row in docs], "doc_id long, text string, weight string").repartition(3)
    target = [docs[5][1], docs[6][1].upper(), None]
    wanted = spark.createDataFrame([(text,) for text in target], "text string")
    got = resampling.drawn(resampling.scored(frame, wanted, pairs=pairs)).select("doc_id", *[f"importance.{n}" for n in NAMES])
    expected = plain(docs, target, pairs)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected), key=str)
    chosen = resampling.resampled(frame, wanted, pairs=pairs)
    assert chosen.columns == frame.columns
    assert sorted(row.doc_id for row in chosen.collect()) == sorted(row[0] for row in expected if row[5])


def test_tables_and_pieces_never_change_a_bucket(monkeypatch):
    text = b"One two three two one " * 50
    whole = features(text.decode(), True)
    monkeypatch.setattr(resampling, "PIECE_BYTES", 16)
    for words, pairs in (({}, {}), ({b"one": zlib.crc32(b"one")}, {(b"two", b"three"): zlib.crc32(b"two three") % 10_000})):
        pieces = list(resampling.Buckets(words, pairs).of(text))
        assert sum(words for words, _ in pieces) == whole[0]
        assert Counter(int(b) for _, found in pieces for b in found) == Counter(whole[1])


def test_empty_tables(spark, docs):
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    none = frame.limit(0)
    assert resampling.resampling_report(none, frame).count() == 0
    assert resampling.resampling_report(frame, none).where("rank is not null").count() > 0
