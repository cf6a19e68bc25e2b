"""Language identification with averaged subword embeddings.

Letter runs of one to three bytes are hashed to embeddings; a text is the
average of its runs' embeddings, and a linear softmax over it gives the
language. Embeddings and softmax are trained together by stochastic gradient
descent. A temperature fitted on texts kept out of training calibrates the
probabilities, so that a threshold on them rejects uncertain texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.text_arrays import TextBlock, lower_case, text_blocks
from marketbars.llm.training import labelled_texts
from marketbars.shipping import ship_by_value

BUCKETS = 4096
DIMENSIONS = 16
SAMPLE_PER_LANGUAGE = 1500
UNDETERMINED = "und"

LETTERS = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])


class LanguageModel(NamedTuple):
    """``table`` holds each bucket's embedding times the softmax weights over the
    temperature, so a text's logits are the average of its rows."""

    languages: list[str]
    table: np.ndarray


def subword_shares(block: TextBlock) -> np.ndarray:
    """One row per text: each bucket's share of the text's letter runs."""
    letters = LETTERS[block.data]
    codes = np.where(letters, lower_case(block.data), 32).astype(np.uint32)
    row = np.repeat(np.arange(block.count), np.diff(block.starts))
    counts = np.zeros(block.count * BUCKETS, np.int64)
    for width in (1, 2, 3):
        n = len(codes) - width + 1
        if n <= 0:
            continue
        run = codes[:n].copy()
        inside = letters[:n].copy()
        for ahead in range(1, width):
            run |= codes[ahead : ahead + n] << np.uint32(8 * ahead)
            inside |= letters[ahead : ahead + n]
        inside &= row[:n] == row[width - 1 :]
        bucket = (run * np.uint32(0x9E3779B1) + np.uint32(width)) * np.uint32(0x85EBCA6B) >> np.uint32(20)
        counts += np.bincount(row[:n][inside] * BUCKETS + bucket[inside], minlength=len(counts))
    counts = counts.reshape(block.count, BUCKETS)
    return (counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp / exp.sum(axis=1, keepdims=True)


def fit_language_model(
    shares: np.ndarray, labels: list[str], epochs: int = 30, batch: int = 32, rate: float = 1.0, seed: int = 7
) -> LanguageModel:
    """Stochastic gradient descent on nine tenths of the rows; the rest calibrate."""
    languages = sorted(set(labels))
    target = np.searchsorted(languages, labels)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(target))
    kept = order[: len(order) // 10]
    order = order[len(order) // 10 :]
    embeddings = rng.normal(0, 1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = np.zeros((DIMENSIONS, len(languages)), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            average = shares[rows] @ embeddings
            error = softmax(average @ weights)
            error[np.arange(len(rows)), target[rows]] -= 1
            error /= len(rows)
            to_embeddings = shares[rows].T @ (error @ weights.T)
            weights -= step * (average.T @ error)
            # An average spreads its gradient over hundreds of embeddings.
            embeddings -= 30 * step * to_embeddings
        rng.shuffle(order)
    table = embeddings @ weights
    if len(kept):
        logits = shares[kept] @ table
        temperatures = np.geomspace(0.1, 10, 41)
        loss = [
            -np.log(softmax(logits / t)[np.arange(len(kept)), target[kept]] + 1e-12).mean() + 1e-4 * abs(np.log(t))
            for t in temperatures
        ]
        table /= temperatures[int(np.argmin(loss))]
    return LanguageModel(languages, table.astype(np.float32))


def fit_languages(docs: DataFrame, lang_col: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learns from at most ``per_language`` documents of each language in ``docs``.

    Documents without a language are left out; ValueError if none is left.
    """
    sample = labelled_texts(docs, docs, lang_col, per_language)
    if not sample.num_rows:
        raise ValueError("no documents with a language to learn from")
    texts = sample["text"].combine_chunks()
    shares = np.concatenate([subword_shares(block) for block in text_blocks(texts, rows=256)])
    return fit_language_model(shares, sample["label"].to_pylist())


def with_language(docs: DataFrame, model: LanguageModel, reject_below: float = 0.0, text_col: str = "text") -> DataFrame:
    """``docs`` with a ``language`` struct: ``name`` and its calibrated ``score``.

    The name is ``und`` for a null text or one without letters (score 0) and for a
    text whose best score lies under ``reject_below``. Whole texts are read. An
    existing column ``language`` is replaced.
    """
    names = pa.array(model.languages, pa.string())

    @F.arrow_udf("name string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chances = [softmax(subword_shares(block) @ model.table) for block in text_blocks(texts, rows=256)]
            chances = np.concatenate(chances or [np.zeros((0, len(names)), np.float32)]).astype(float)
            best = chances.argmax(axis=1) if len(chances) else np.zeros(0, np.int64)
            yield pa.StructArray.from_arrays(
                [names.take(pa.array(best)), pa.array(chances.max(axis=1, initial=0))], ["name", "score"]
            )

    text = F.col(f"`{text_col}`")
    found = docs.withColumn("language", identify.asNondeterministic()(text))
    lettered = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    sure = lettered & (F.col("language.score") >= reject_below)
    return found.withColumn("language", F.struct(
        F.when(sure, F.col("language.name")).otherwise(UNDETERMINED).alias("name"),
        F.when(lettered, F.col("language.score")).otherwise(0.0).alias("score"),
    ))


ship_by_value(__name__)
