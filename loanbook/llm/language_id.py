"""Language of texts from a conditional random field over their words.

Every line is a linear chain of words.  A word's potentials come from its
affixes and character n-grams (hashed) and from a lexicon of the words that
training saw often; learned transitions make neighbours agree, so a line that
switches language is labelled piecewise.  Forward-backward gives each word's
label probabilities, and a text's language is the label with the largest
share of them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.samples import sampled_texts
from loanbook.llm.subwords import SPACE, letters, ngram_ids

UNKNOWN = "und"
SIZES = (3, 4)
BITS = 16
LEXICON_MIN_COUNT = 5
# Characters labelled side by side; more of them share the cost of each step along the chains, but take about 60 bytes each.
BATCH_CHARS = 1 << 18
TRAINING_ROWS_PER_LANGUAGE = 400
# A whole word is known by the sum of random codes of its n-grams.
WORD_CODES = np.random.default_rng(11).integers(1 << 44, size=1 << BITS).astype(np.float64)
A_LETTER = re.compile(r"[^\W\d_]")


@dataclass
class Chains:
    """The words of some texts: their features, the text of each and the chain (line) starts."""

    word_of: np.ndarray
    ids: np.ndarray
    hashes: np.ndarray
    text_of: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def chains(texts: list[str]) -> Chains:
    """Split texts into lines and words, with the hashed n-grams of every word."""
    data = np.concatenate([np.zeros(0, np.uint8)] + [letters(t) for t in texts])
    # A line break is one byte in the text too, so its place is the same before and after the clean-up.
    breaks = np.concatenate([np.zeros(0, bool)] + [
        np.frombuffer(b"\n" + t.lower().encode("utf-8", "replace") + b" ", np.uint8) == 0x0A for t in texts])
    text_ends = np.cumsum([0] + [len(t.lower().encode("utf-8", "replace")) + 2 for t in texts])
    inside = data != SPACE
    begins = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    if len(begins) == 0:
        none = np.zeros(0, np.int64)
        return Chains(none, none, none, none, none, none)
    word_at = np.zeros(len(data) + 1, np.int32)
    word_at[begins] = 1
    word_at = np.cumsum(word_at, dtype=np.int32) - 1
    word_of, ids = [], []
    for starts, found in ngram_ids(data, SIZES, BITS):
        word_of.append(word_at[starts + 1])
        ids.append(found)
    word_of, ids = np.concatenate(word_of), np.concatenate(ids).astype(np.int32)
    keep = word_of >= 0
    word_of, ids = word_of[keep], ids[keep]
    hashes = np.bincount(word_of, WORD_CODES[ids], len(begins)).astype(np.int64)
    text_of = np.searchsorted(text_ends, begins, side="right") - 1
    lines = np.cumsum(breaks, dtype=np.int32)[begins]
    starts = np.flatnonzero(np.concatenate(([True], lines[1:] != lines[:-1])))
    return Chains(word_of, ids, hashes, text_of, starts, np.diff(np.concatenate((starts, [len(begins)]))))


def batches(texts: list[str]):
    """Lists of (row, text) with at most BATCH_CHARS characters together; longer texts are cut after a line, longer lines after a word."""
    batch, held = [], 0
    for row, text in enumerate(texts):
        at = 0
        while at < len(text):
            end = min(at + BATCH_CHARS, len(text))
            if end < len(text):
                end = text.rfind("\n", at, end) + 1 or text.rfind(" ", at, end) + 1 or end
            if held + end - at > BATCH_CHARS:
                yield batch
                batch, held = [], 0
            batch.append((row, text[at:end]))
            held += end - at
            at = end
    if batch:
        yield batch


@dataclass
class LanguageModel:
    labels: list[str]
    ngrams: np.ndarray
    lexicon: np.ndarray
    words: np.ndarray
    transitions: np.ndarray

    def potentials(self, c: Chains):
        """Per word: its potentials, its lexicon row and the reciprocal of its number of n-grams."""
        n, share = len(c.hashes), 1.0 / np.maximum(np.bincount(c.word_of, minlength=len(c.hashes)), 1)
        row = np.searchsorted(self.lexicon, c.hashes).clip(max=max(len(self.lexicon) - 1, 0))
        row = np.where(self.lexicon[row] == c.hashes, row, len(self.lexicon)) if len(self.lexicon) else np.zeros(n, np.int64)
        sums = [np.bincount(c.word_of, self.ngrams[label][c.ids], n) for label in range(len(self.labels))]
        return np.stack(sums, axis=1) * share[:, None] + self.words[row], row, share

    def marginals(self, c: Chains, potentials: np.ndarray, count_pairs: bool = False):
        """Forward-backward over all chains side by side: word marginals and, if asked for, summed transition marginals."""
        k = len(self.labels)
        move = np.exp(self.transitions - self.transitions.max()).astype(np.float32)
        # Words are laid out step by step (longest chains first), so that every step is one slice.
        rank = np.empty(len(c.starts), np.int64)
        rank[np.argsort(-c.lengths, kind="stable")] = np.arange(len(c.starts))
        live = len(c.starts) - np.searchsorted(np.sort(c.lengths), np.arange(c.lengths.max()), side="right")
        offsets = np.concatenate(([0], np.cumsum(live)))
        step = np.arange(len(potentials)) - np.repeat(c.starts, c.lengths)
        place = offsets[step] + np.repeat(rank, c.lengths)
        local = np.empty(potentials.shape, np.float32)
        local[place] = np.exp(potentials - potentials.max(axis=1, keepdims=True))
        word, pairs = np.empty_like(local), np.zeros((k, k))
        state = local[: offsets[1]]
        for t in range(len(live)):
            state = (state[: live[t]] @ move) * local[offsets[t] : offsets[t + 1]] if t else state
            state = state / state.sum(axis=1, keepdims=True)
            word[offsets[t] : offsets[t + 1]] = state
        state = np.ones((live[-1], k), np.float32)
        for t in range(len(live) - 2, -1, -1):
            after = local[offsets[t + 1] : offsets[t + 2]] * state
            after /= after.sum(axis=1, keepdims=True)
            forward = word[offsets[t] : offsets[t + 1]]
            if count_pairs:
                joint = forward[: len(after), :, None] * move[None] * after[:, None, :]
                pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            state = np.ones((live[t], k), np.float32)
            state[: len(after)] = after @ move.T
            forward *= state
        word = word[place]
        return word / word.sum(axis=1, keepdims=True), pairs

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score of every text: the label with the largest mean word probability."""
        texts = [t or "" for t in texts]
        total = np.zeros((len(texts), max(len(self.labels), 1)))
        for batch in batches(texts) if self.labels else ():
            rows = np.array([row for row, _ in batch])
            c = chains([text for _, text in batch])
            if len(c.hashes):
                word, _ = self.marginals(c, self.potentials(c)[0])
                for i in range(len(self.labels)):
                    total[:, i] += np.bincount(rows[c.text_of], word[:, i], len(texts))
        known = np.array([bool(self.labels) and A_LETTER.search(t) is not None for t in texts], bool)
        known &= total.sum(axis=1) > 0
        best = total.argmax(axis=1)
        score = np.where(known, total[np.arange(len(texts)), best] / np.maximum(total.sum(axis=1), 1e-9), 0.0)
        return [self.labels[b] if k else UNKNOWN for b, k in zip(best, known)], np.clip(score, 0.0, 1.0)


def train(labels: list[str], texts: list[str], steps: int = 100, rate: float = 0.3, seed: int = 7) -> LanguageModel:
    """Fit the field by Adagrad on whole texts, each word carrying the label of its text.

    With no rows the model knows no language and answers ``und``.
    """
    names = sorted(set(labels))
    k = len(names)
    parts = [chains(texts[i : i + 64]) for i in range(0, len(texts), 64)]
    seen, counts = np.unique(np.concatenate([np.zeros(0, np.int64)] + [p.hashes for p in parts]), return_counts=True)
    lexicon = seen[counts >= LEXICON_MIN_COUNT]
    model = LanguageModel(names, np.zeros((k, 1 << BITS)), lexicon, np.zeros((len(lexicon) + 1, k)), np.zeros((k, k)))
    if k < 2:
        return model
    order = np.random.default_rng(seed).permutation(len(texts))
    parts = []
    for at in range(0, len(order), 64):
        rows = order[at : at + 64]
        parts.append((chains([texts[r] for r in rows]), np.array([names.index(labels[r]) for r in rows])))
    past = [np.full_like(x, 1e-4) for x in (model.ngrams, model.words, model.transitions)]

    def step(x, gradient, total):
        total += gradient * gradient
        x -= rate * gradient / np.sqrt(total)

    parts = [part for part in parts if len(part[0].hashes)]
    for number in range(steps if parts else 0):
        c, y = parts[number % len(parts)]
        potentials, row, share = model.potentials(c)
        word, pairs = model.marginals(c, potentials, count_pairs=True)
        truth = y[c.text_of]
        word[np.arange(len(truth)), truth] -= 1
        word /= len(truth)
        inner = np.ones(len(truth), bool)
        inner[c.starts] = False
        kept = np.bincount(truth[inner], minlength=k)
        each = word * share[:, None]
        step(model.ngrams, np.stack([np.bincount(c.ids, each[c.word_of, i], 1 << BITS) for i in range(k)]), past[0])
        gradient = np.stack([np.bincount(row, word[:, i], len(lexicon) + 1) for i in range(k)], axis=1)
        gradient[-1] = 0
        step(model.words, gradient, past[1])
        step(model.transitions, (pairs - np.diag(kept)) / len(truth) + 0.01 * model.transitions, past[2])
    return model


def fit(docs: DataFrame, per_language: int = TRAINING_ROWS_PER_LANGUAGE) -> LanguageModel:
    """Train on at most ``per_language`` documents of every language (columns doc_id, text and lang)."""
    return train(*sampled_texts(docs, docs, "doc_id", "text", "lang", per_language))


def language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score``; texts that are null or have no letter are ``und`` with score 0."""

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found, scores = model.predict(list(texts))
        return pd.DataFrame({"lang": found, "score": scores})

    return predict(text)
