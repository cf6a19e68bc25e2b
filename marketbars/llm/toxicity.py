"""Toxicity scores by weak supervision.

Many voters look for one word or word beginning each: a short lexicon of insults
and patterns found to mark toxic texts among the labelled ones. A generative
model estimates how often each voter fires on toxic and on clean texts, how
far voters repeat one another, and how reliable the human labels are; its
posterior replaces the labels. A linear classifier learns those posteriors from
the voters' hits and scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.text_arrays import PUNCTUATED, Hasher, TextBlock, lower_case, split_words, text_blocks
from marketbars.llm.training import labelled_texts
from marketbars.shipping import ship_by_value

# Insults that count as voters before any label is seen.
LEXICON = ("idiot", "moron", "imbecile", "stupid", "loser", "scum", "trash", "worthless", "pathetic", "disgusting",
           "clown", "dumbass", "bastard", "idiota", "estúpido", "imbécil", "connard", "crétin", "dummkopf", "arschloch")
BEGINNINGS = (4, 5, 6, 7, 8)
SAMPLE_PER_LABEL = 5000
MOST_VOTERS = 400
LEAST_TEXTS = 4
LEAST_LIFT = 12.0


class ToxicityModel(NamedTuple):
    """``voters`` are sorted pattern hashes; ``weights`` belong to them, then to the
    logarithm of all hits."""

    voters: np.ndarray
    weights: np.ndarray
    bias: float


def patterns(block: TextBlock, hasher: Hasher) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings, and the text of each."""
    data = lower_case(block.data)
    words = split_words(block._replace(data=data), PUNCTUATED)
    sums = hasher.sums(data)
    row = np.repeat(np.arange(block.count), np.diff(words.of))
    found, rows = [hasher.spans(sums, words.start, words.end)], [row]
    for length in BEGINNINGS:
        long = words.end - words.start >= length
        start = words.start[long]
        found.append(hasher.spans(sums, start, start + length) + np.uint64(length))
        rows.append(row[long])
    return np.concatenate(found), np.concatenate(rows)


def votes(block: TextBlock, hasher: Hasher, voters: np.ndarray, maybe: np.ndarray) -> np.ndarray:
    """How often each voter fires on each text; ``maybe`` tells by 16 bits of a hash
    whether any voter can have it."""
    found, rows = patterns(block, hasher)
    likely = maybe[found >> np.uint64(48)]
    found, rows = found[likely], rows[likely]
    at = np.minimum(np.searchsorted(voters, found), max(len(voters) - 1, 0))
    hit = voters[at] == found if len(voters) else np.zeros(0, bool)
    counts = np.bincount(rows[hit] * len(voters) + at[hit], minlength=block.count * len(voters))
    return counts.reshape(block.count, len(voters))


def first_bits(voters: np.ndarray) -> np.ndarray:
    maybe = np.zeros(1 << 16, bool)
    maybe[voters >> np.uint64(48)] = True
    return maybe


def find_voters(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """The lexicon and the patterns that toxic texts hold far more often than others."""
    hasher = Hasher()
    lexicon = [patterns(block, hasher)[0][: block.count] for block in text_blocks(pa.array(LEXICON))]

    def texts_with(which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        seen = [np.zeros(0, np.uint64)]
        for block in text_blocks(texts.filter(pa.array(which))):
            found, rows = patterns(block, hasher)
            order = np.lexsort((rows, found))
            found, rows = found[order], rows[order]
            new = np.ones(len(found), bool)
            new[1:] = (found[1:] != found[:-1]) | (rows[1:] != rows[:-1])
            seen.append(found[new])
        return np.unique(np.concatenate(seen), return_counts=True)

    found, in_toxic = texts_with(toxic)
    often = in_toxic >= LEAST_TEXTS
    found, in_toxic = found[often], in_toxic[often]
    others, in_others = texts_with(~toxic)
    at = np.minimum(np.searchsorted(others, found), max(len(others) - 1, 0))
    in_clean = np.where(others[at] == found, in_others[at], 0) if len(others) else np.zeros(len(found))
    lift = (in_toxic + 0.5) / (toxic.sum() + 1) / ((in_clean + 0.5) / ((~toxic).sum() + 1))
    strong = lift >= LEAST_LIFT
    rank = np.argsort(-(in_toxic * np.log(np.maximum(lift, 1)))[strong], kind="stable")[:MOST_VOTERS]
    return np.unique(np.concatenate([*lexicon, found[strong][rank]]))


def label_posteriors(fired: np.ndarray, toxic: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability that each text is toxic under the generative model.

    Voters and the human label are noisy observations of one hidden class. Each
    voter's log-odds are divided by the number of voters it amounts to repeating,
    the sum of its correlations with all voters.
    """
    observed = np.column_stack((fired, toxic)).astype(np.float32)
    centred = observed[:, :-1] - observed[:, :-1].mean(axis=0)
    spread = np.sqrt((centred**2).sum(axis=0)) + 1e-9
    alike = np.maximum(centred.T @ centred / spread[:, None] / spread[None, :], 0)
    np.fill_diagonal(alike, 1)
    discount = np.append(1 / alike.sum(axis=1), 1)
    chance = np.where(toxic, 0.9, 0.1)
    for _ in range(rounds):
        on = (chance @ observed + 0.5) / (chance.sum() + 1)
        off = ((1 - chance) @ observed + 0.05) / ((1 - chance).sum() + 1)
        prior = np.clip(chance.mean(), 0.01, 0.99)
        present, absent = np.log(on / off) * discount, np.log((1 - on) / (1 - off)) * discount
        odds = np.log(prior / (1 - prior)) + observed @ present + (1 - observed) @ absent
        chance = 0.5 * (1 + np.tanh(0.5 * np.clip(odds, -30, 30)))
    return chance


def hit_features(counts: np.ndarray) -> np.ndarray:
    return np.column_stack((counts > 0, np.log1p(counts.sum(axis=1)))).astype(np.float32)


def fit_linear(features: np.ndarray, target: np.ndarray, steps: int = 500, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression on soft targets; both classes weigh the same."""
    share = np.clip(target.mean(), 1e-3, 1 - 1e-3)
    weight = (target / share + (1 - target) / (1 - share)) / (2 * len(target))
    inputs = np.column_stack((features, np.ones(len(features), np.float32)))
    params = np.zeros(inputs.shape[1])
    mean = square = np.zeros_like(params)
    for step in range(1, steps + 1):
        score = 0.5 * (1 + np.tanh(0.5 * (inputs @ params)))
        gradient = (weight * (score - target)) @ inputs + decay * np.append(params[:-1], 0)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        params = params - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return params[:-1], float(params[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, toxic_col: str = "toxic", per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Learns from at most ``per_label`` toxic and as many other labelled documents.

    Without labels the lexicon alone votes, with equal weights.
    """
    sample = labelled_texts(docs, labels, toxic_col, per_label)
    texts = sample["text"].combine_chunks() if sample.num_rows else pa.array([], pa.string())
    toxic = np.array(sample["label"].to_pylist(), dtype=float) > 0
    voters = find_voters(texts, toxic)
    if toxic.all() or not toxic.any():
        return ToxicityModel(voters, np.append(np.full(len(voters), 4.0), 0.0), -2.0)
    hasher, maybe = Hasher(), first_bits(voters)
    counts = np.concatenate([votes(block, hasher, voters, maybe) for block in text_blocks(texts, rows=2048)])
    weights, bias = fit_linear(hit_features(counts), label_posteriors(counts > 0, toxic))
    return ToxicityModel(voters, weights, bias)


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, a score from 0 to 1 over the whole text.

    Null and empty texts have no hits and get the lowest evidence. An existing
    column ``toxicity`` is replaced.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher, maybe = Hasher(), first_bits(model.voters)
        for texts in batches:
            parts = [
                hit_features(votes(block, hasher, model.voters, maybe)) @ model.weights + model.bias
                for block in text_blocks(texts, rows=2048)
            ]
            yield pa.array(0.5 * (1 + np.tanh(0.5 * np.concatenate(parts or [np.zeros(0)]))), pa.float64())

    return docs.withColumn("toxicity", score.asNondeterministic()(F.col(f"`{text_col}`")))


ship_by_value(__name__)
