"""Toxicity scores from subword embeddings averaged into a linear softmax.

A text is the bag of its character n-grams.  Their embeddings are averaged
and a linear softmax turns the average into the probability of label 1.
Embeddings and softmax are trained jointly, so a misspelling that was never
seen still shares most of its n-gram vectors with the word it imitates.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.samples import sampled_texts
from loanbook.llm.subwords import letters, ngram_ids

SIZES = (3, 4, 5, 6)
BITS = 17
DIMENSIONS = 4
# A bad word is a small share of a text; the gain keeps its trace in the average visible.
GAIN = 60.0
# Neutral n-grams added to every bag, so that a handful of letters cannot decide a very short text.
NEUTRAL = 100
BATCH = 128
TRAINING_ROWS_PER_LABEL = 5000


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` holds, for each n-gram id, its embedding projected on the softmax axis."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        total, count = 0.0, 0
        for _, ids in ngram_ids(letters(text), SIZES, BITS):
            total += float(self.weights[ids].sum(dtype=np.float64))
            count += len(ids)
        logit = self.bias + GAIN * total / (count + NEUTRAL)
        return float(1.0 / (1.0 + np.exp(-np.clip(logit, -50, 50))))


def bag(text: str) -> tuple[np.ndarray, np.ndarray]:
    """N-gram ids of a text and their counts, these in the smallest type that holds them: a sample has many millions."""
    ids, counts = np.unique(np.concatenate([ids for _, ids in ngram_ids(letters(text), SIZES, BITS)]), return_counts=True)
    return ids, counts.astype(np.min_scalar_type(counts.max(initial=0)))


def train(labels: list[int], texts: list[str], steps: int = 320, rate: float = 0.15, seed: int = 7) -> ToxicityModel:
    """Fit embeddings and softmax by Adagrad on mini-batches of whole texts.

    With no rows, or with one label only, the model scores every text with the smoothed share of label 1.
    """
    y = np.array([int(v == 1) for v in labels], dtype=np.float32)
    share = (float(y.sum()) + 0.5) / (len(y) + 1.0)
    if len(set(y.tolist())) < 2:
        return ToxicityModel(np.zeros(1 << BITS, np.float32), float(np.log(share / (1 - share))))
    bags = [bag(t) for t in texts]
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.02, (1 << BITS, DIMENSIONS)).astype(np.float32)
    softmax = random.normal(0, 0.3, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.array([np.log(1 - share), np.log(share)], np.float32)
    seen = [np.full_like(x, 1e-6) for x in (vectors, softmax, bias)]

    def step(x, gradient, total):
        total += gradient * gradient
        x -= rate * gradient / np.sqrt(total)

    order = np.zeros(0, np.int64)
    for _ in range(steps):
        order = order if len(order) else random.permutation(len(bags))
        rows, order = order[:BATCH], order[BATCH:]
        ids = np.concatenate([bags[r][0] for r in rows])
        counts = np.concatenate([bags[r][1] / (bags[r][1].sum() + NEUTRAL) for r in rows]).astype(np.float32)
        lengths = np.array([len(bags[r][0]) for r in rows])
        starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
        average = GAIN * np.add.reduceat(vectors[ids] * counts[:, None], starts, axis=0)
        logits = average @ softmax + bias
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        p[np.arange(len(rows)), y[rows].astype(int)] -= 1
        p /= len(rows)
        back = GAIN * p @ softmax.T
        each = np.repeat(back, lengths, axis=0) * counts[:, None]
        gradient = np.stack([np.bincount(ids, each[:, d], 1 << BITS) for d in range(DIMENSIONS)], axis=1)
        step(vectors, gradient.astype(np.float32), seen[0])
        step(softmax, average.T @ p, seen[1])
        step(bias, p.sum(axis=0), seen[2])
    axis = softmax[:, 1] - softmax[:, 0]
    return ToxicityModel((vectors @ axis).astype(np.float32), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, per_label: int = TRAINING_ROWS_PER_LABEL) -> ToxicityModel:
    """Train on at most ``per_label`` labelled documents of each label (columns doc_id, text and toxic)."""
    return train(*sampled_texts(labels, docs, "doc_id", "text", "toxic", per_label))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that a text is toxic; null and empty texts score by the softmax bias alone."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(text)
