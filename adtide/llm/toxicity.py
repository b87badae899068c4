"""Toxicity grades by cumulative-link ordinal regression on the words of a text.

All thresholds between grades share one weight per word: the chance that a text is above threshold
k is the logistic function of its words' weights less that threshold.  The expected severity is the sum of these
chances.  Weights are fitted with an absolute penalty, so only words that tell grades apart keep one.

Labels only say whether a document is toxic.  Its grade follows from the number of different words in it
that are typical of toxic documents: up to MILD_WORDS make grade 1, more make grade 2.

Null and empty texts and texts without known words get the severity of a text without signs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.llm.words import chunks, hash_spans, trim, words

#: Labelled documents of each kind to learn from.  A word must be in as many as this share of the toxic ones, and in two at least.
SAMPLE_DOCUMENTS = 3000
LEAST_SHARE = 8 / 3000
MILD_WORDS = 2
TYPICAL_ODDS = 20.0
PENALTY = 2e-3
STEPS = 400


class Grader(NamedTuple):
    """``weights[i]`` belongs to the word with hash ``keys[i]``."""

    keys: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and word hash, once for each different word of a text."""
    found = trim(words(texts))
    solid = np.flatnonzero(found.end > found.start)
    text = np.repeat(np.arange(len(texts)), np.diff(found.first))[solid]
    h = hash_spans(found.data, found.start[solid], found.end[solid])
    order = np.lexsort([h, text])
    text, h = text[order], h[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (text[1:] != text[:-1])
    return text[new], h[new]


def chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(rows: list[tuple[str, int]]) -> Grader:
    """Fit weights and thresholds on (text, toxic) rows; if no word tells toxic texts apart, none will be graded as toxic."""
    toxic = np.array([y for _, y in rows], int)
    unable = Grader(np.zeros(0, np.uint64), np.zeros(0), np.full(2, 30.0))
    if not len(rows) or toxic.min() == toxic.max():
        return unable
    text, h = distinct_words(pa.array([t for t, _ in rows]))
    keys, column, count = np.unique(h, return_inverse=True, return_counts=True)
    common = count >= max(2, LEAST_SHARE * (toxic > 0).sum())
    if not common.any():
        return unable
    text, column, keys = text[common[column]], (np.cumsum(common) - 1)[column[common[column]]], keys[common]
    inside = np.bincount(column, toxic[text] > 0, len(keys))
    outside = np.bincount(column, toxic[text] == 0, len(keys))
    typical = (inside + 0.5) / (toxic > 0).sum() > TYPICAL_ODDS * (outside + 0.5) / (toxic == 0).sum()
    signs = np.bincount(text, typical[column], len(rows))
    grade = np.where(toxic > 0, 1 + (signs > MILD_WORDS), 0)
    above = grade[:, None] > np.arange(2)

    weights, thresholds = regress(text, column, above, len(keys), PENALTY)
    # The penalty also shrinks the weights it keeps, so these are fitted again almost without it.
    kept = np.flatnonzero(weights > 0)
    if not len(kept):
        return unable
    inside = np.isin(column, kept)
    weights, thresholds = regress(text[inside], np.searchsorted(kept, column[inside]), above, len(kept), PENALTY / 20)
    return Grader(keys[kept], weights, thresholds)


def regress(text: np.ndarray, column: np.ndarray, above: np.ndarray, width: int, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """Shared weights and ordered thresholds by accelerated proximal gradient steps."""
    size = len(above)
    weights = ahead = np.zeros(width)
    thresholds, momentum, norm, probe = np.array([1.0, 3.0]), 1.0, 0.0, np.ones(width)
    for _ in range(20):
        probe = np.bincount(column, np.bincount(text, probe[column], size)[text], width)
        norm = np.linalg.norm(probe) or 1.0
        probe /= norm
    # Two thresholds, each with at most a quarter of the features' own curvature.
    rate = 2 * size / (norm + size)
    for _ in range(STEPS):
        score = np.bincount(text, ahead[column], size)
        miss = chance(score[:, None] - thresholds) - above
        new = ahead + rate * np.bincount(column, -miss.sum(1)[text], width) / size
        new = np.sign(new) * np.maximum(np.abs(new) - rate * penalty, 0)
        faster = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead, weights, momentum = new + (momentum - 1) / faster * (new - weights), new, faster
        thresholds = np.sort(thresholds + miss.mean(0))
    return weights, thresholds


def grade_texts(grader: Grader, texts: pa.Array) -> np.ndarray:
    """Chance of being above each threshold."""
    found = trim(words(texts))
    h = hash_spans(found.data, found.start, found.end)
    score = np.zeros(len(texts))
    if len(grader.keys):
        place = np.minimum(np.searchsorted(grader.keys, h), len(grader.keys) - 1)
        hit = np.flatnonzero((grader.keys[place] == h) & (found.end > found.start))
        text = np.searchsorted(found.first, hit, side="right") - 1
        pairs = np.unique(np.stack([text, place[hit]]), axis=1)
        score = np.bincount(pairs[0], grader.weights[pairs[1]], len(texts))
    return chance(score[:, None] - grader.thresholds)


def grade(spark: SparkSession, documents: DataFrame, grader: Grader) -> DataFrame:
    """doc_id, severity (expected grade, 0 to 2), grade (the likeliest) and toxic (grade above 0) of every whole text."""
    shared = spark.sparkContext.broadcast(grader)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            above = grade_texts(shared.value, batch.column("text"))
            own = (above > 0.5).sum(1)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "severity": pa.array(above.sum(1)),
                                              "grade": pa.array(own, pa.int32()), "toxic": pa.array(own > 0)})

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, severity double, grade int, toxic boolean")
