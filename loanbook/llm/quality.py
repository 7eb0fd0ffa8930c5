"""Quality rules for documents: counts of suspicious features and compression bands.

Repetitive text compresses far better than prose, encoded or random text
hardly at all.  Zstandard ratios (compressed by plain size) are taken of the
whole document and of fixed chunks, since a long document can hide a bad
stretch, and are held against limits that depend on the length: short texts
compress worse.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
# Up to so many bytes: lowest and highest ratio of acceptable text.  The highest lie between prose and base64 text of
# each length; below 128 bytes the two compress alike.
BANDS = ((128, 0.50, 1.40), (192, 0.50, 0.96), (256, 0.50, 0.89), (384, 0.45, 0.83), (512, 0.45, 0.79), (1024, 0.45, 0.75),
         (2048, 0.43, 0.68), (4096, 0.43, 0.60), (16384, 0.39, 0.58), (None, 0.36, 0.55))
CHUNK = 4096
CHUNK_BAND = (0.36, 0.59)
# Share of a document's full chunks that may lie outside the band.
BAD_CHUNKS = 0.2
LEVEL = 3
MULTIPLIERS = np.random.default_rng(5).integers(1, 1 << 63, WINDOW, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of WINDOW words found at least twice in the text."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(n, np.uint64)
    for i, by in enumerate(MULTIPLIERS):
        mixed += hashes[i : i + n] * by
    order = np.argsort(mixed, kind="stable")
    equal = mixed[order[1:]] == mixed[order[:-1]]
    if not equal.any():
        return 0
    # Equal hashes only nominate windows; the words decide.
    places = order[np.concatenate((equal, [False])) | np.concatenate(([False], equal))].tolist()
    windows = [tuple(words[p : p + WINDOW]) for p in places]
    counts = Counter(windows)
    marks = np.zeros(len(words) + 1, np.int64)
    for place, window in zip(places, windows):
        if counts[window] > 1:
            marks[place] += 1
            marks[place + WINDOW] -= 1
    return int((np.cumsum(marks) > 0).sum())


def within_bands(data: bytes, compressor: zstandard.ZstdCompressor) -> bool:
    """Whether a document and enough of its full chunks compress as prose does."""
    if not data:
        return False
    low, high = next((low, high) for limit, low, high in BANDS if limit is None or len(data) <= limit)
    if not low <= len(compressor.compress(data)) / len(data) <= high:
        return False
    starts = range(0, len(data) - CHUNK + 1, CHUNK)
    bad = sum(not CHUNK_BAND[0] <= len(compressor.compress(data[at : at + CHUNK])) / CHUNK <= CHUNK_BAND[1] for at in starts)
    return bad <= BAD_CHUNKS * len(starts)


def measure(text: str | None, compressor: zstandard.ZstdCompressor) -> tuple:
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), within_bands(data, compressor))


def quality(text: Column) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and in_bands of every whole text.

    Null and empty texts count 0 everywhere and are outside the bands.
    """

    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, in_bands boolean")
    def features(texts: pd.Series) -> pd.DataFrame:
        compressor = zstandard.ZstdCompressor(level=LEVEL)
        return pd.DataFrame([measure(t, compressor) for t in texts],
                            columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "in_bands"])

    return features(text)
