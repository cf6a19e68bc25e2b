"""Document quality by ordinal regression on graded ratings.

All grades share one weight vector over hashed features of the text; ordered
thresholds on the weighted sum separate the grades (a cumulative-link, or
proportional-odds, model). A document gets its expected grade and the
probability of reaching a chosen grade, by which documents are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.text_arrays import Hasher, TextBlock, byte_set, split_words, text_blocks
from marketbars.llm.training import labelled_texts
from marketbars.shipping import ship_by_value

WORD_BUCKETS = 1024
SAMPLE_PER_GRADE = 4000

# Eight classes of bytes; their runs of three tell prose from shouting, tables and debris.
CLASSES = np.full(256, 7, np.uint8)
for _class, _chars in enumerate((b" \t", b"\n\r", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                 b"0123456789", b".,;:'\"()-?", b"!#$%&*+/<=>@[\\]^_`{|}~")):
    CLASSES[byte_set(_chars)] = _class
REPEATS = (1, 2, 3, 4)
WIDTH = 8**3 + len(REPEATS) + WORD_BUCKETS


class QualityModel(NamedTuple):
    """``grades`` in order, ``thresholds`` between them, and the shared ``weights``."""

    grades: list[float]
    thresholds: np.ndarray
    weights: np.ndarray


def text_features(block: TextBlock, hasher: Hasher) -> np.ndarray:
    """One row per text: shares of byte-class triples, of words equal to one of the
    last four words, and of hashed words."""
    length = np.diff(block.starts)
    row = np.repeat(np.arange(block.count), length)
    kind = CLASSES[block.data].astype(np.int64)
    out = np.zeros((block.count, WIDTH), np.float32)
    if len(kind) > 2:
        same = row[:-2] == row[2:]
        triple = row[:-2] * 512 + kind[:-2] * 64 + kind[1:-1] * 8 + kind[2:]
        counts = np.bincount(triple[same], minlength=block.count * 512).reshape(block.count, 512)
        out[:, :512] = counts / np.maximum(length - 2, 1)[:, None]
    words = split_words(block)
    ids = hasher.spans(hasher.sums(block.data), words.start, words.end)
    n_words = np.diff(words.of)
    row = np.repeat(np.arange(block.count), n_words)
    per_word = 1 / np.maximum(n_words, 1)
    for at, back in enumerate(REPEATS):
        again = row[back:][(ids[back:] == ids[:-back]) & (row[back:] == row[:-back])]
        out[:, 512 + at] = np.bincount(again, minlength=block.count) * per_word
    bucket = (ids >> np.uint64(54)).astype(np.int64)
    counts = np.bincount(row * WORD_BUCKETS + bucket, minlength=block.count * WORD_BUCKETS)
    out[:, 512 + len(REPEATS) :] = counts.reshape(block.count, WORD_BUCKETS) * per_word[:, None]
    return np.sqrt(out)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def fit_ordinal(features: np.ndarray, grades: np.ndarray, steps: int = 400, decay: float = 1e-3) -> QualityModel:
    """Fits thresholds and weights by gradient descent (Adam) on the likelihood.

    Grades count equally, however many rows each has. With one grade only, every
    text is expected to have it.
    """
    levels, level = np.unique(np.asarray(grades, float), return_inverse=True)
    n_cuts = len(levels) - 1
    weight = 1 / np.bincount(level)[level] / max(len(levels), 1)
    # The first threshold, then logarithms of the gaps, keep the thresholds in order.
    params = np.zeros(features.shape[1] + n_cuts)
    mean = square = np.zeros_like(params)
    for step in range(1, steps + 1 if n_cuts else 1):
        weights, free = params[n_cuts:], params[:n_cuts]
        gaps = np.exp(free[1:])
        cuts = np.concatenate(([-np.inf], free[0] + np.concatenate(([0], np.cumsum(gaps))), [np.inf]))
        score = features @ weights.astype(np.float32)
        below, above = _sigmoid(cuts[level] - score), _sigmoid(cuts[level + 1] - score)
        slope_below, slope_above = below * (1 - below), above * (1 - above)
        chance = np.maximum(above - below, 1e-9)
        by_cut = np.zeros(n_cuts + 2)
        np.add.at(by_cut, level + 1, -weight * slope_above / chance)
        np.add.at(by_cut, level, weight * slope_below / chance)
        by_cut = by_cut[1:-1]
        gradient = np.concatenate((
            [by_cut.sum()], np.cumsum(by_cut[::-1])[::-1][1:] * gaps,
            (weight * (slope_above - slope_below) / chance).astype(np.float32) @ features + decay * weights,
        ))
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        params = params - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    free = params[:n_cuts]
    cuts = np.cumsum(np.concatenate((free[:1], np.exp(free[1:]))))
    return QualityModel(levels.tolist(), cuts, params[n_cuts:].astype(np.float32))


def grade_chances(model: QualityModel, features: np.ndarray) -> np.ndarray:
    """For each text and each threshold, the probability of a grade above it."""
    return _sigmoid((features @ model.weights)[:, None] - model.thresholds[None, :])


def fit_quality(docs: DataFrame, ratings: DataFrame, grade_col: str, per_grade: int = SAMPLE_PER_GRADE) -> QualityModel:
    """Fits on at most ``per_grade`` rated documents of each grade.

    Raises ValueError without any rated document.
    """
    sample = labelled_texts(docs, ratings, grade_col, per_grade)
    if not sample.num_rows:
        raise ValueError("no rated documents to learn from")
    hasher = Hasher(lower=True)
    texts = sample["text"].combine_chunks()
    features = np.concatenate([text_features(block, hasher) for block in text_blocks(texts, rows=1024)])
    return fit_ordinal(features, sample["label"].to_numpy())


def with_quality(docs: DataFrame, model: QualityModel, good: float, text_col: str = "text", out_col: str = "quality") -> DataFrame:
    """``docs`` with a struct ``out_col``: ``expected_grade`` and ``good_chance``,
    the probability of grade ``good`` or better.

    Whole texts are scored; null and empty texts have no features and get the
    scores of the thresholds alone. An existing column ``out_col`` is replaced.
    """
    grades = np.array(model.grades)
    above = int(np.searchsorted(grades, good)) - 1

    @F.arrow_udf("expected_grade double, good_chance double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = Hasher(lower=True)
        for texts in batches:
            parts = [grade_chances(model, text_features(block, hasher)) for block in text_blocks(texts, rows=1024)]
            chances = np.concatenate(parts or [np.zeros((0, len(grades) - 1))]).astype(float)
            expected = grades[0] + chances @ np.diff(grades)
            tail = chances[:, above] if 0 <= above < len(grades) - 1 else np.full(len(chances), float(above < 0))
            yield pa.StructArray.from_arrays([pa.array(expected), pa.array(tail)], ["expected_grade", "good_chance"])

    # Not repeated when a later filter reads the scores.
    return docs.withColumn(out_col, score.asNondeterministic()(F.col(f"`{text_col}`")))


ship_by_value(__name__)
