"""Quality scores from a logistic regression over hashed word n-grams.

A text is a sequence of words and of runs of punctuation.  Two marker words
make habits visible that no word list could hold: one before a word in
capitals, one before a word that repeats the word before it.  Single words
and pairs of neighbours are hashed into a fixed number of weights.  These are
learned by follow-the-regularised-leader updates, which leave most of them at
zero, and a text's score is a sparse dot product with them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.samples import sampled_rows

WORDS = re.compile(rb"[A-Za-z\x80-\xff]+|[0-9]+|[^\sA-Za-z0-9\x80-\xff]+")
CAPITALS, REPEATED = (np.uint32(crc32(name)) for name in (b"<capitals>", b"<repeated>"))
BITS = 18
TRAINING_ROWS_PER_LABEL = 5000
# Words hashed at a time, so that a very long text needs little more memory than its n-grams' weights.
PIECE_BYTES = 1 << 20


def word_ids(data: bytes) -> np.ndarray:
    """32-bit hashes of the words in ASCII lower case, with their markers before them."""
    words = WORDS.findall(data)
    ids = np.fromiter(map(crc32, map(bytes.lower, words)), np.uint32, len(words))
    capitals = np.fromiter((len(w) > 1 and w.isupper() for w in words), bool, len(words))
    repeated = np.concatenate(([False], ids[1:] == ids[:-1]))[: len(ids)]
    # Each word moves back by the markers up to it; they fill the gaps.
    place = np.arange(len(ids)) + np.cumsum(capitals) + np.cumsum(repeated)
    out = np.empty(len(ids) + int(capitals.sum()) + int(repeated.sum()), np.uint32)
    out[place] = ids
    out[place[capitals] - 1] = CAPITALS
    out[place[repeated] - 1 - capitals[repeated]] = REPEATED
    return out


def bag(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a text's n-grams and their weights, which have unit length together; id 0 stands for the bias."""
    data = (text or "").encode("utf-8", "replace")
    counts, at = None, 0
    while at < len(data):
        end = at + PIECE_BYTES
        # Pieces end at white space where there is any.
        end = len(data) if end >= len(data) else max(data.rfind(b" ", at, end), data.rfind(b"\n", at, end)) + 1 or end
        end = max(end, at + 1)
        words = word_ids(data[at:end])
        pairs = (words[:-1] * np.uint32(0x9E3779B1)) ^ words[1:]
        ids = (np.concatenate((words, pairs)) * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BITS)
        if counts is None and end == len(data):
            found, n = np.unique(ids, return_counts=True)
            break
        counts = np.zeros(1 << BITS, np.int64) if counts is None else counts
        counts += np.bincount(ids, minlength=1 << BITS)
        at = end
    else:
        counts = np.zeros(1, np.int64) if counts is None else counts
        found = np.flatnonzero(counts)
        n = counts[found]
    values = np.sqrt(n) / max(np.sqrt(n.sum()), 1.0)
    return np.concatenate(([0], found + 1)).astype(np.int32), np.concatenate(([1.0], values)).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """``weights`` holds the bias and one weight per n-gram id."""

    weights: np.ndarray

    def score(self, text: str | None) -> float:
        ids, values = bag(text)
        return sigmoid(float(self.weights[ids] @ values))


def sigmoid(x: float) -> float:
    return float(1.0 / (1.0 + np.exp(-min(max(x, -50.0), 50.0))))


def train(labels: list[int], bags: list[tuple], passes: int = 4, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.001,
          seed: int = 7) -> QualityModel:
    """Fit on bags of n-grams, one text at a time.

    ``alpha`` and ``beta`` set each weight's own learning rate, ``l1`` and
    ``l2`` the regularisation.  Without any rows every score is 0.5.
    """
    leader, squares = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(ids):
        z = leader[ids]
        w = (np.sign(z) * l1 - z) / ((beta + np.sqrt(squares[ids])) / alpha + l2)
        return np.where(np.abs(z) <= l1, 0.0, w)

    random = np.random.default_rng(seed)
    for _ in range(passes):
        for row in random.permutation(len(bags)):
            ids, values = bags[row]
            w = weights(ids)
            gradient = (sigmoid(float(w @ values)) - (labels[row] == 1)) * values
            grown = squares[ids] + gradient * gradient
            leader[ids] += gradient - (np.sqrt(grown) - np.sqrt(squares[ids])) / alpha * w
            squares[ids] = grown
    return QualityModel(weights(np.arange(len(leader))).astype(np.float32))


def bags_of(texts: pd.Series) -> pd.DataFrame:
    """Bags as the bytes of their arrays, which the driver holds in a tenth of the memory of Python numbers."""
    return pd.DataFrame([[part.tobytes() for part in bag(t)] for t in texts], columns=["ids", "weights"])


def fit(docs: DataFrame, labels: DataFrame, per_label: int = TRAINING_ROWS_PER_LABEL) -> QualityModel:
    """Train on at most ``per_label`` labelled documents of each label (columns doc_id, text and quality).

    Only n-gram ids and weights leave the tasks, at most 2**BITS of them for a text of any length.
    """
    rows = sampled_rows(labels, docs, "doc_id", "text", "quality", per_label)
    if rows is None:
        return train([], [])
    found = rows.select("id", "label", F.pandas_udf(bags_of, "ids binary, weights binary")("text").alias("bag")).collect()
    found.sort(key=lambda r: (r["id"], r["label"], r["bag"]["ids"]))
    return train([r["label"] for r in found], [(np.frombuffer(r["bag"]["ids"], np.int32), np.frombuffer(r["bag"]["weights"], np.float32)) for r in found])


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability from 0 to 1 that a text is good; null and empty texts score by the bias alone."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(text)
