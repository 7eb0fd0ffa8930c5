"""Byte-level byte-pair encoding and decoding by tree reduction.

Encoding is a monoid: a text is halved until the parts are small, the parts
are encoded on their own, and neighbours are joined by encoding a window
around their boundary again.  The window grows until the tokens outside it
provably stay as they are, so the result equals that of encoding the whole
text from left to right.  This holds on both levels:

* split pieces (words, numbers, space): a match is final once it ends before
  the last characters of the window, and the right half is back in step at the
  first boundary that both share;
* tokens inside one piece: a token sequence is the encoding of its bytes if
  and only if every two neighbours are the encoding of their own bytes.

No step is quadratic in the length of a text or of a piece.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters that the pattern looks at from the start of a match (the longest contraction).
LOOKAHEAD = 3
LEAF_CHARS = 2048
LEAF_BYTES = 4
SMALL_BYTES = 64
KEPT_BYTES = 16
CACHED_PIECES = 300_000
NO_TOKEN = 1 << 60
TWO_SPACES = re.compile(r"\s\s")
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file (base64 token, space, rank per line).

    ``path`` defaults to the file byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class Encoder:
    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.pattern = pattern
        self.find = regex.compile(pattern).findall
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.parts: dict[str, list[int]] = {}
        self.pieces: dict[bytes, list[int]] = {}
        self.pairs: dict[tuple[int, int], bool] = {}

    def __reduce__(self):
        return Encoder, (self.ranks, self.pattern)

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text; special tokens in it are ordinary text."""
        # No match crosses a single space between two other characters, so joining there needs no window.
        parts = text.split(" ") if TWO_SPACES.search(text) is None else LONE_SPACE.split(text)
        ids, known = [*self.encode_part(parts[0])], self.parts
        for part in parts[1:]:
            found = known.get(part)
            if found is None:
                found = self.encode_part(" " + part)
                if len(part) <= 64:
                    if len(known) >= CACHED_PIECES:
                        known.clear()
                    known[part] = found
            ids += found
        return ids

    def encode_part(self, text: str) -> list[int]:
        pieces = self.split(text)
        if len(pieces) == 1:
            return self.encode_piece(pieces[0].encode("utf-8"))
        return [token for piece in pieces for token in self.encode_piece(piece.encode("utf-8"))]

    def split(self, text: str) -> list[str]:
        """The matches of the split pattern, found half by half."""
        if len(text) <= LEAF_CHARS:
            return self.find(text)
        middle = len(text) // 2
        return self.join_splits(self.split(text[:middle]), self.split(text[middle:]))

    def join_splits(self, left: list[str], right: list[str]) -> list[str]:
        keep, tail = len(left), 0
        while keep and tail < LOOKAHEAD:
            keep -= 1
            tail += len(left[keep])
        window, taken, grow = "".join(left[keep:]), 0, 2
        ends = {tail: 0}
        while True:
            for piece in right[taken : taken + grow]:
                taken += 1
                window += piece
                ends[len(window)] = taken
            grow *= 2
            found, at = self.find(window), 0
            for n, piece in enumerate(found, 1):
                at += len(piece)
                if taken < len(right) and at > len(window) - LOOKAHEAD:
                    break
                if at in ends:
                    return left[:keep] + found[:n] + right[ends[at] :]

    def encode_piece(self, data: bytes) -> list[int]:
        """Token ids of one piece, encoded half by half."""
        found = self.pieces.get(data)
        if found is None:
            if len(data) <= LEAF_BYTES:
                return self.encode_window(data)
            middle = len(data) // 2
            found = self.join_tokens(self.encode_piece(data[:middle]), self.encode_piece(data[middle:]))
        return found

    def join_tokens(self, left: list[int], right: list[int]) -> list[int]:
        # Both halves are final, so if the tokens at their boundary stay, all others do.
        if self.are_neighbours(left[-1], right[0]):
            return left + right
        a = b = 1
        while True:
            window = self.encode_window(b"".join([self.bytes_of[t] for t in left[len(left) - a :] + right[:b]]))
            before = a == len(left) or self.are_neighbours(left[-a - 1], window[0])
            after = b == len(right) or self.are_neighbours(window[-1], right[b])
            if before and after:
                return left[: len(left) - a] + window + right[b:]
            a, b = (a if before else min(2 * a, len(left))), (b if after else min(2 * b, len(right)))

    def are_neighbours(self, first: int, second: int) -> bool:
        """Whether the bytes of two tokens, side by side, are encoded as these two tokens."""
        known = self.pairs.get((first, second))
        if known is None:
            if len(self.pairs) >= CACHED_PIECES:
                self.pairs.clear()
            known = self.pairs[first, second] = self.encode_window(self.bytes_of[first] + self.bytes_of[second]) == [first, second]
        return known

    def encode_window(self, data: bytes) -> list[int]:
        """Token ids of a few bytes; short windows recur in many words and are kept."""
        found = self.pieces.get(data)
        if found is None:
            found = [self.ranks[data]] if data in self.ranks else self.merge(data)
            if len(data) <= KEPT_BYTES:
                if len(self.pieces) >= CACHED_PIECES:
                    self.pieces.clear()
                self.pieces[data] = found
        return found

    def merge(self, data: bytes) -> list[int]:
        """Join the neighbouring parts of lowest rank, leftmost first, until no joined part is a token."""
        ranks = self.ranks
        if len(data) <= SMALL_BYTES:
            parts = [data[i : i + 1] for i in range(len(data))]
            joined = [ranks.get(data[i : i + 2], NO_TOKEN) for i in range(len(data) - 1)]
            while joined and (lowest := min(joined)) != NO_TOKEN:
                at = joined.index(lowest)
                parts[at] += parts.pop(at + 1)
                del joined[at]
                if at < len(joined):
                    joined[at] = ranks.get(parts[at] + parts[at + 1], NO_TOKEN)
                if at:
                    joined[at - 1] = ranks.get(parts[at - 1] + parts[at], NO_TOKEN)
            return [ranks[p] for p in parts]
        end = len(data)
        ends, before = list(range(1, end + 1)), list(range(-1, end))
        queue = [(ranks[data[i : i + 2]], i, i + 2) for i in range(end - 1) if data[i : i + 2] in ranks]
        heapq.heapify(queue)
        while queue:
            _, at, stop = heapq.heappop(queue)
            middle = ends[at]
            if middle in (0, end) or ends[middle] != stop:
                continue
            ends[at], ends[middle] = stop, 0
            if stop < end:
                before[stop] = at
                if (rank := ranks.get(data[at : ends[stop]])) is not None:
                    heapq.heappush(queue, (rank, at, ends[stop]))
            if at and (rank := ranks.get(data[before[at] : stop])) is not None:
                heapq.heappush(queue, (rank, before[at], stop))
        ids, at = [], 0
        while at < end:
            ids.append(ranks[data[at : ends[at]]])
            at = ends[at]
        return ids


def decode_ids(ids: list[int], bytes_of: dict[int, bytes]) -> bytes:
    """The bytes of a token sequence, concatenated up the tree."""
    if len(ids) <= LEAF_CHARS:
        return b"".join([bytes_of[i] for i in ids])
    middle = len(ids) // 2
    return decode_ids(ids[:middle], bytes_of) + decode_ids(ids[middle:], bytes_of)


def encode(text: Column, ranks: dict[bytes, int], pattern: str = PATTERN) -> Column:
    """Token ids of every whole text as array<int>; null and empty texts give an empty array."""
    encoder = Encoder(ranks, pattern)

    @F.arrow_udf("array<int>")
    def tokens(texts: pa.Array) -> pa.Array:
        ids, offsets = array("i"), [0]
        for text in texts:
            ids.extend(encoder.encode(text.as_py() or ""))
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(ids, np.int32) if ids else [], pa.int32()))

    # Spark would otherwise put the encoder into every expression that reads the tokens, and encode once for each.
    return tokens.asNondeterministic()(text)


def decode(tokens: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes (binary) that token arrays stand for; null gives empty bytes."""
    bytes_of = {rank: token for token, rank in ranks.items()}

    @F.arrow_udf("binary")
    def data(rows: pa.Array) -> pa.Array:
        # Python numbers take ten times the room of the array, so only one row at a time becomes a list.
        ids, ends = rows.flatten().to_numpy(), np.cumsum(pc.fill_null(pc.list_value_length(rows), 0).to_numpy()).tolist()
        return pa.array([decode_ids(ids[a:b].tolist(), bytes_of) for a, b in zip([0, *ends], ends)], pa.binary())

    return data(tokens)
