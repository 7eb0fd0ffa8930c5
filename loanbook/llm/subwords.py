"""Character n-grams of whole texts as hashed ids, computed for all positions at once."""

from __future__ import annotations

import numpy as np

SPACE = 0x20
# Bytes that cannot be part of a word become spaces; every byte of a non-ASCII character stays.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else SPACE for b in range(256))


def letters(text: str | None) -> np.ndarray:
    """Lower-case UTF-8 bytes of ``text`` with one space before and after, punctuation as spaces."""
    raw = (text or "").lower().encode("utf-8", "replace").translate(WORD_BYTES)
    return np.frombuffer(b" " + raw + b" ", dtype=np.uint8)


def ngram_ids(data: np.ndarray, sizes: tuple[int, ...], bits: int):
    """For every size, the starts and hashed ids of the n-grams that lie in one word.

    The spaces around a word count as its first and last letter, so n-grams
    that begin or end with a space are its prefixes and suffixes.
    """
    spaces = np.concatenate(([0], np.cumsum(data == SPACE, dtype=np.int32)))
    hashed = data.astype(np.uint32)
    n = 1
    for size in sizes:
        while n < size:
            hashed = hashed[:-1] * np.uint32(16777619) + data[n:]
            n += 1
        if len(hashed) == 0:
            return
        inner = spaces[size - 1 : len(data)] == spaces[1 : len(data) - size + 2]
        starts = np.flatnonzero(inner)
        mixed = hashed[starts] * np.uint32(2654435761) + np.uint32(size * 40503)
        yield starts, ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(2246822519)) >> np.uint32(32 - bits)
