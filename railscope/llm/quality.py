"""Document quality from a linear-chain conditional random field over the lines of a text.

Each line is good or bad. Its features are shares of character classes and of words that repeat the one
before, word and line lengths and whether the line repeats an earlier one, together with the same features of the lines around it; a transition weight ties neighbouring
labels. Forward-backward gives the marginal of each line, and their mean weighted by line length, calibrated on
the training sample, is the document's score.

Training sees only document labels. Lines start with their document's label; after a first fit, lines of bad documents
that look good are relabelled and the field is fitted again.

Null and empty texts have one empty line and get its score. If all labels agree, every score is near that label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railscope.llm.hashing import prefix_hashes, slices, substring_hashes
from railscope.llm.samples import held_out, labelled_sample, short_enough
from railscope.session import ship_package

#: Labelled documents that the field is fitted on at most. Those longer than ``samples.LONGEST_TEXT`` are left out.
TRAINING_DOCUMENTS = 3000
GOOD_SCORE = 0.3

#: Character classes whose share of a line is a feature.
CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b"#*$%&<>@=_~^\\{}[]", b"|",
           b"!?", b".,;:", b" \t\r\x0b\x0c")
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
_CLASS_TABLES = [np.isin(np.arange(256), list(members)) for members in CLASSES]


@dataclass
class Field:
    """Weights of the features for "good", the reward for equal neighbouring labels, and the calibration."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    tie: float
    slope: float = 1.0
    offset: float = 0.0


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, the index of each text's first line (one more at the end), and the line lengths."""
    data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.r_[0, ends[:-1] + 1]
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in texts)]))
    length = ends - starts
    size = np.maximum(length, 1)
    columns = []
    for table in _CLASS_TABLES:
        total = np.r_[0, np.cumsum(table[data], dtype=np.int32)]
        columns.append((total[ends] - total[starts]) / size)
    spaces = columns[-1] * size
    prefix = prefix_hashes(data)
    # Words that repeat the one before them.
    edges = np.flatnonzero(np.diff(np.r_[False, ~_IS_SPACE[data], False]))
    words = substring_hashes(prefix, edges[::2], edges[1::2])
    line = np.searchsorted(starts, edges[::2], side="right") - 1
    stutter = line[1:][(words[1:] == words[:-1]) & (line[1:] == line[:-1])]
    columns.append(np.bincount(stutter, minlength=len(starts)) / np.maximum(1, np.bincount(line, minlength=len(starts))))

    hashes = substring_hashes(prefix, starts, ends)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    order = np.lexsort((hashes, text))
    again = np.zeros(len(starts))
    same = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
    again[order[1:][same]] = 1
    columns += [np.log1p(length), np.log1p(size / (spaces + 1)), again * (length > 0), length == 0]
    own = np.stack(columns, axis=1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    linked = text[1:] == text[:-1]
    before[1:][linked] = own[:-1][linked]
    after[:-1][linked] = own[1:][linked]
    edge = np.stack([np.r_[True, ~linked], np.r_[~linked, True]], axis=1)
    return np.hstack([own, own**2, before, after, edge]), bounds, length


def marginals(scores: np.ndarray, tie: float, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and that it has the same label as the line before it.

    ``scores`` are log-odds of "good" by the features alone. All texts advance together, one line a step.
    """
    counts = np.diff(bounds)
    order = np.argsort(-counts, kind="stable")
    first, counts = bounds[:-1][order], counts[order]
    steps = int(counts[0]) if len(counts) else 0
    forward, backward = np.zeros(len(scores)), np.zeros(len(scores))

    def passed(odds: np.ndarray) -> np.ndarray:
        """Log-odds that a neighbour with these log-odds passes on."""
        return np.logaddexp(odds + tie, 0) - np.logaddexp(odds, tie)

    for step in range(steps):
        at = first[: np.searchsorted(-counts, -step, side="left")] + step
        forward[at] = scores[at] + (passed(forward[at - 1]) if step else 0)
    for step in range(steps - 2, -1, -1):
        at = first[: np.searchsorted(-counts, -(step + 1), side="left")] + step
        backward[at] = passed(backward[at + 1] + scores[at + 1])
    good = 1 / (1 + np.exp(-np.clip(forward + backward, -500, 500)))
    same = np.zeros(len(scores))
    inner = np.setdiff1d(np.arange(len(scores)), bounds[:-1])
    left, right = forward[inner - 1], backward[inner] + scores[inner]
    agree = np.logaddexp(left + right, 0) + tie
    same[inner] = np.exp(agree - np.logaddexp(agree, np.logaddexp(left, right)))
    return good, same


def _fit_lines(features: np.ndarray, labels: np.ndarray, bounds: np.ndarray, share: np.ndarray, steps: int = 150) -> Field:
    """Maximise the conditional likelihood of the line labels; ``share`` weighs the lines."""
    mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-6
    inputs = np.hstack([(features - mean) / scale, np.ones((len(features), 1))])
    inner = np.setdiff1d(np.arange(len(features)), bounds[:-1])
    agree = np.zeros(len(features))
    agree[inner] = labels[inner] == labels[inner - 1]
    weights = np.zeros(inputs.shape[1] + 1)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        good, same = marginals(inputs @ weights[:-1], weights[-1], bounds)
        slope = np.r_[inputs.T @ ((labels - good) * share), ((agree - same) * share)[inner].sum()] - 1e-3 * weights
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        weights += 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    return Field(mean, scale, weights[:-1], float(weights[-1]))


def _document_odds(field: Field, features: np.ndarray, bounds: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Log-odds of the mean line marginal, weighted by line length."""
    good, _ = marginals(np.hstack([(features - field.mean) / field.scale, np.ones((len(features), 1))]) @ field.weights,
                        field.tie, bounds)
    weight = length + 1.0
    total = np.add.reduceat(weight, bounds[:-1])
    mean = np.clip(np.add.reduceat(good * weight, bounds[:-1]) / total, 1e-4, 1 - 1e-4)
    return np.log(mean / (1 - mean))


def fit_field(texts: list[bytes], labels: np.ndarray) -> Field:
    """Fit the field on texts and their document labels (1: good)."""
    if not texts:
        texts, labels = [b""], np.ones(1)
    features, bounds, length = line_features(texts)
    counts = np.diff(bounds)
    lines = np.repeat(labels.astype(float), counts)
    # Every document weighs the same, whatever its number of lines.
    share = np.repeat(1 / counts, counts) / len(texts)
    field = _fit_lines(features, lines, bounds, share)
    inputs = np.hstack([(features - field.mean) / field.scale, np.ones((len(features), 1))])
    good, _ = marginals(inputs @ field.weights, field.tie, bounds)
    lines[(lines == 0) & (good > 0.5)] = 1
    field = _fit_lines(features, lines, bounds, share)
    odds = _document_odds(field, features, bounds, length)
    slope, offset = 1.0, 0.0
    for _ in range(50):
        guess = 1 / (1 + np.exp(-(slope * odds + offset)))
        spread = guess * (1 - guess)
        step = np.linalg.solve([[(spread * odds**2).sum() + 1, (spread * odds).sum()], [(spread * odds).sum(), spread.sum() + 1e-2]],
                               [((labels - guess) * odds).sum() - (slope - 1), (labels - guess).sum() - 1e-2 * offset])
        slope, offset = slope + np.clip(step[0], -1, 1), offset + np.clip(step[1], -1, 1)
    field.slope, field.offset = max(slope, 1e-3), offset
    return field


def document_scores(field: Field, texts: list[bytes]) -> np.ndarray:
    odds = _document_odds(field, *line_features(texts))
    return 1 / (1 + np.exp(-(field.slope * odds + field.offset)))


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality score of every document; ``labels`` has ``doc_id`` and ``quality`` (1: good) for some of them."""
    spark = docs.sparkSession
    ship_package(spark)
    sample = labelled_sample(docs, labels, "quality", TRAINING_DOCUMENTS).where(short_enough(F.col("text"))).toPandas()
    field = fit_field([(text or "").encode() for text in sample["text"]], sample["label"].to_numpy(dtype=float))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.concatenate([document_scores(field, held) for _, _, held in slices(texts)] or [[]]), pa.float64())

    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))
