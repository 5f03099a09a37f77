"""Toxicity grades by cumulative-link ordinal regression on sparse word features.

A text's features are which telling words and stems it holds, by hash. A stem counts where a text
has several of its forms, which catches insults that are inflected or put together anew each time. One weight vector
serves all grades; the grades differ only in their thresholds, so P(grade >= k) = logistic(weights . features -
threshold_k). The result is the expected grade, between 0 (harmless) and ``GRADES``.

Labels say only whether a text is toxic. Toxic training texts are graded by how many of these features they hold: at
most one is grade 1, two or three are grade 2, more are grade 3.

Null and empty texts hold no words and get the grade of such texts, which is near 0. Without toxic examples, nothing
is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railscope.llm.hashing import slices, substring_hashes, word_spans
from railscope.llm.samples import labelled_sample
from railscope.session import ship_package

#: Labelled documents that the model is fitted on at most.
TRAINING_DOCUMENTS = 5000
GRADES = 3

#: Words that begin with the same bytes count as forms of one stem.
STEM_BYTES = 6

#: A stem is frequent in a text with two forms or more, and one among so many distinct words.
WORDS_PER_FORM = 150

#: Words that fewer training texts hold tell too little.
MIN_TEXTS = 3

#: Probability, at most, that any harmless word is taken for a telling one by chance, however many words are tried.
CHANCE = 0.05

#: Texts whose probability of any toxic grade reaches this are rejected.
REJECTED_FROM = 0.5

#: Lower-cases A-Z; ASCII characters other than letters separate words.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


@dataclass
class Grading:
    """Sorted hashes of the telling words, their weights, and the thresholds of the grades."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def _distinct(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by text and hash, and where each distinct pair begins in that order."""
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    return order, np.flatnonzero(np.r_[True, (np.diff(text) != 0) | (hashes[1:] != hashes[:-1])][: len(hashes)])


def text_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every distinct word and every frequent stem of every text, sorted by text."""
    prefix, starts, ends, bounds = word_spans(texts, LETTERS)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    words = substring_hashes(prefix, starts, ends)
    order, first = _distinct(text, words)
    kept = order[first]
    text, words = text[kept], words[kept]
    stems = ~substring_hashes(prefix, starts[kept], np.minimum(ends[kept], starts[kept] + STEM_BYTES))
    order, first = _distinct(text, stems)
    forms = np.diff(np.r_[first, len(order)])
    stem_at = order[first]
    frequent = stem_at[(forms > 1) & (forms * WORDS_PER_FORM >= np.bincount(text, minlength=len(texts))[text[stem_at]])]
    text, features = np.r_[text, text[frequent]], np.r_[words, stems[frequent]]
    order = np.argsort(text, kind="stable")
    return text[order], features[order]


def _marks(text: np.ndarray, words: np.ndarray, telling: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and telling word, both by index, wherever a text holds such a word."""
    if not len(telling):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    at = np.minimum(np.searchsorted(telling, words), len(telling) - 1)
    held = telling[at] == words
    return text[held], at[held]


def _logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -500, 500)))


def toxic_evidence(held: np.ndarray, bad: np.ndarray, usual: float) -> np.ndarray:
    """Evidence that words are more frequent in toxic texts, from how many texts and toxic texts hold each.

    A word that has nothing to do with toxicity stands in so many toxic texts or more with a probability of at most
    exp(-evidence). This bound of Chernoff and Hoeffding holds for any number of texts, so for rare words too.
    """
    share = bad / np.maximum(held, 1)
    toxic = share * np.log(np.maximum(share, 1e-12) / usual)
    clean = (1 - share) * np.log(np.maximum(1 - share, 1e-12) / (1 - usual))
    return np.where(share > usual, held * (toxic + clean), 0)


def fit_grading(text: np.ndarray, words: np.ndarray, toxic: np.ndarray) -> Grading:
    """Fit the shared weights and ordered thresholds on the words of labelled texts."""
    vocabulary, at = np.unique(words, return_inverse=True)
    held = np.bincount(at, minlength=len(vocabulary))
    bad = np.bincount(at, weights=toxic[text], minlength=len(vocabulary))
    usual = np.clip(toxic.mean() if len(toxic) else 0, 1e-6, 1 - 1e-6)
    evidence = toxic_evidence(held, bad, usual)
    needed = np.log(max(1, len(vocabulary)) / CHANCE)
    chosen = np.flatnonzero((held >= MIN_TEXTS) & (evidence >= needed) & (2 * bad >= held))
    telling = vocabulary[chosen]
    text, word = _marks(text, words, telling)
    marks = np.bincount(text, minlength=len(toxic))
    grades = np.where(toxic > 0, np.select([marks <= 1, marks <= 3], [1, 2], 3), 0)

    weights = np.full(len(telling), 1.0)
    gaps = np.r_[2.0, np.zeros(GRADES - 1)]  # the first threshold, then logarithms of the steps to the next ones
    state = [np.zeros(len(weights) + GRADES), np.zeros(len(weights) + GRADES)]
    for step in range(1, 801):
        thresholds = np.cumsum(np.r_[gaps[0], np.exp(gaps[1:])])
        total = np.bincount(text, weights=weights[word], minlength=len(toxic))
        # P(grade >= k) for k = 0 to GRADES + 1; the likelihood of a grade is the difference of two neighbours.
        above = np.hstack([np.ones((len(toxic), 1)), _logistic(total[:, None] - thresholds), np.zeros((len(toxic), 1))])
        rows = np.arange(len(toxic))
        chance = np.maximum(above[rows, grades] - above[rows, grades + 1], 1e-9)
        slopes = above * (1 - above)
        toward = np.zeros_like(above)
        toward[rows, grades] += slopes[rows, grades] / chance
        toward[rows, grades + 1] -= slopes[rows, grades + 1] / chance
        by_threshold = -toward[:, 1:-1].sum(axis=0)
        tail = np.cumsum(by_threshold[::-1])[::-1]
        pull = np.bincount(word, weights=toward.sum(axis=1)[text], minlength=len(telling))
        slope = np.r_[pull - 0.05 * weights, tail[0], tail[1:] * np.exp(gaps[1:]) - 0.1 * gaps[1:]]
        slope /= max(1, len(toxic))
        state[0] = 0.9 * state[0] + 0.1 * slope
        state[1] = 0.99 * state[1] + 0.01 * slope**2
        move = 0.05 * (state[0] / (1 - 0.9**step)) / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-9)
        weights, gaps = weights + move[: len(weights)], gaps + move[len(weights) :]
    return Grading(telling, weights, np.cumsum(np.r_[gaps[0], np.exp(gaps[1:])]))


def grade_chances(grading: Grading, texts: list[bytes]) -> np.ndarray:
    """P(grade >= k) of each text for k = 1 to ``GRADES``."""
    text, word = _marks(*text_features(texts), grading.words)
    total = np.bincount(text, weights=grading.weights[word], minlength=len(texts))
    return _logistic(total[:, None] - grading.thresholds)


def toxicity_grades(docs: DataFrame, labels: DataFrame, text: str = "text") -> Column:
    """A column with ``severity`` (the expected grade) and ``toxic`` (whether the text is to be rejected).

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) for some of the documents.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sample = labelled_sample(docs, labels, "toxic", TRAINING_DOCUMENTS)

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, texts in slices(batch["text"]):
                owner, words = text_features(texts)
                split = np.split(words.view(np.int64), np.searchsorted(owner, np.arange(1, len(texts))))
                yield pa.RecordBatch.from_arrays([pa.array(split, pa.list_(pa.int64())), batch["label"][first:last]],
                                                 ["words", "label"])

    rows = sample.mapInArrow(list_words, "words array<bigint>, label int").toArrow()
    lists = rows["words"].combine_chunks()
    owner = np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy(zero_copy_only=False))
    grading = fit_grading(owner, lists.flatten().to_numpy().view(np.uint64), rows["label"].to_numpy().astype(float))

    @F.arrow_udf("struct<severity: double, toxic: boolean>")
    def grade(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            chances = np.concatenate([grade_chances(grading, texts) for _, _, texts in slices(column)]
                                     or [np.zeros((0, GRADES))])
            yield pa.StructArray.from_arrays(
                [pa.array(chances.sum(axis=1)), pa.array(chances[:, 0] >= REJECTED_FROM)], ["severity", "toxic"])

    return grade(F.col(text))


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Expected severity of every document, and whether it is toxic."""
    return docs.select("doc_id", toxicity_grades(docs, labels).alias("grade")).select("doc_id", "grade.*")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that aren't toxic, with their own columns."""
    return docs.where(~toxicity_grades(docs, labels)["toxic"])
