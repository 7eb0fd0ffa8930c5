"""Near-duplicate groups from SimHash fingerprints.

Fingerprints within a few bits of each other are linked, and linked texts
form groups.  Equal fingerprints collapse to one first.  The rest meet in
buckets of equal bits: with the 64 bits cut into ``radius + 2`` blocks, two
fingerprints within the radius agree on at least two whole blocks, so every
link is found.  A bucket is compared bit-sliced: bit planes are stored
vertically, the distances of 64 pairs are counted at once by carry-save
counters, and a block of pairs is abandoned as soon as all of it exceeds the
radius.  Large buckets are cut into pieces that meet pairwise in separate
tasks.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.operators.components import connected
from loanbook.sources.workspace import shared_root

SEED = 42
# Fingerprints of one bucket that meet in one task; larger buckets are cut into such pieces.
PIECE = 4096
FULL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint_of(text: bytes | None, shingle: int) -> int:
    """SimHash of the word shingles of a text, as a signed 64-bit number; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        hashes = [xxhash.xxh64_intdigest(joined, SEED)]
    else:
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        ends = np.cumsum(lengths) - 1
        starts = (ends + 1 - lengths)[: len(words) - shingle + 1].tolist()
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle - 1 :].tolist())]
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 15):
        part = np.array(hashes[at : at + (1 << 15)], np.uint64)
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.int64)[0])


def simhash(text: Column, shingle: int = 3) -> Column:
    """SimHash fingerprint of a text column as a long.

    A-Z are lower-cased and words are runs of non-space characters.  Texts with
    fewer words than a shingle hash their whole word sequence; texts without
    words (null, empty, white space) have fingerprint 0.
    """

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle) for t in texts], dtype="int64")

    return fingerprints(text.cast("binary"))


def pairs_within(planes: np.ndarray, active: np.ndarray, step: int, radius: int) -> np.ndarray:
    """Positions i, among those set in ``active``, whose fingerprint is within ``radius`` bits of that at i + step.

    ``planes`` holds the 64 bit planes of all fingerprints, 64 of them a word, padded by step // 64 + 2 words.
    """
    words = np.flatnonzero(active)
    over = ~active[words]
    size = radius.bit_length()
    start = (1 << size) - 1 - radius
    counters = [np.full(len(words), FULL if start >> i & 1 else 0, np.uint64) for i in range(size)]
    skip, shift = divmod(step, 64)
    for plane in range(64):
        other = planes[plane, words + skip] >> np.uint64(shift)
        if shift:
            other = other | planes[plane, words + skip + 1] << np.uint64(64 - shift)
        carry = planes[plane, words] ^ other
        for i, counter in enumerate(counters):
            counters[i], carry = counter ^ carry, counter & carry
        over |= carry
        if plane % 8 == 7:
            keep = over != FULL
            if not keep.all():
                words, over, counters = words[keep], over[keep], [c[keep] for c in counters]
            if len(words) == 0:
                return words
    bits = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").reshape(len(words), 64)
    row, bit = np.nonzero(bits)
    return words[row] * 64 + bit


def link_buckets(buckets: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints within the radius in each bucket (rows sorted by bucket).

    Returns a spanning forest, not all pairs: each fingerprint and the one that stands for its group.
    """
    n = len(prints)
    root = np.arange(n)
    if n < 2:
        return prints[:0], prints[:0]
    starts = np.flatnonzero(np.concatenate(([True], buckets[1:] != buckets[:-1])))
    sizes = np.diff(np.concatenate((starts, [n])))
    left = np.repeat(starts + sizes, sizes) - np.arange(n) - 1
    largest = int(sizes.max())
    width = n // 64 + 1
    bits = np.zeros(((width + largest // 64 + 2) * 64, 64), np.uint8)
    bits[:n] = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for step in range(1, largest):
        lanes = np.zeros(width * 64, np.uint8)
        lanes[:n] = left >= step
        active = np.packbits(lanes, bitorder="little").view(np.uint64)
        first = pairs_within(planes, active, step, radius)
        apart = first[root[first] != root[first + step]]
        for i in apart.tolist():
            a, b = find(i), find(i + step)
            root[max(a, b)] = min(a, b)
        if len(apart):
            while (root[root] != root).any():
                root = root[root]
    linked = np.flatnonzero(root != np.arange(n))
    return prints[linked], prints[root[linked]]


def close_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints of column ``print`` within ``radius`` bits."""
    blocks = radius + 2
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(cuts, cuts[1:])]
    keys = [x | y for x, y in combinations(masks, 2)]
    signed = [k - (1 << 64) if k >> 63 else k for k in keys]
    spread = F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(k)) for k in signed])).alias("band", "bits")
    rows = prints.select("print", spread)
    large = rows.groupBy("band", "bits").count().where(F.col("count") > PIECE)
    pieces = F.coalesce(F.ceil(F.col("count") / PIECE), F.lit(1)).cast("int")
    mine = F.pmod(F.xxhash64("print"), F.col("pieces")).cast("int")
    met = F.explode(F.transform(F.sequence(F.lit(0), F.col("pieces") - 1), lambda other: F.struct(
        F.least(F.col("mine"), other).alias("low"), F.greatest(F.col("mine"), other).alias("high"))))
    rows = (rows.join(large, ["band", "bits"], "left").withColumn("pieces", pieces).withColumn("mine", mine)
            .select("band", "bits", "print", met.alias("met"))
            .select(F.xxhash64("band", "bits", "met.low", "met.high").alias("bucket"), "print"))

    def link(batches):
        held = pd.DataFrame({"bucket": np.zeros(0, np.int64), "print": np.zeros(0, np.int64)})
        for batch in batches:
            held = pd.concat([held, batch], ignore_index=True)
            last = held["bucket"].iloc[-1] if len(held) else 0
            cut = int(np.searchsorted(held["bucket"].to_numpy(), last))
            a, b = link_buckets(held["bucket"].to_numpy()[:cut], held["print"].to_numpy()[:cut].copy(), radius)
            yield pd.DataFrame({"a": a, "b": b})
            held = held.iloc[cut:]
        a, b = link_buckets(held["bucket"].to_numpy(), held["print"].to_numpy().copy(), radius)
        yield pd.DataFrame({"a": a, "b": b})

    return (rows.repartition("bucket").sortWithinPartitions("bucket")
            .mapInPandas(link, "a long, b long").distinct())


def grouped(prints: DataFrame, radius: int) -> DataFrame:
    """Distinct fingerprints of ``prints`` (doc_id, print): print, first_id (its smallest doc_id) and root, equal within a group."""
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected(close_links(distinct.select("print"), radius))
    return distinct.join(roots, F.col("print") == F.col("node"), "left").select("print", "first_id", F.coalesce("root", "print").alias("root"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, fingerprint (long) and component_id.

    component_id is the smallest doc_id that is reachable over links of at
    most ``radius`` differing bits.  Rows without an id are grouped too, but
    never name a group: a group of such rows only has component_id null.
    """
    shared_root(docs.sparkSession)
    prints = docs.select("doc_id", simhash(F.col("text"), shingle).alias("print")).checkpoint()
    named = grouped(prints, radius)
    groups = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = named.select("print", "root").join(groups, "root").select("print", "component_id")
    return prints.join(members, "print").select("doc_id", F.col("print").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: the one with the smallest doc_id.

    Texts decide, not ids: a row without an id goes if its text has a near copy with one, and of two different texts
    under one id both stay.
    """
    shared_root(docs.sparkSession)
    rows = docs.select(F.struct(*docs.columns).alias("doc"), simhash(F.col("text"), shingle).alias("print"))
    named = grouped(rows.select("doc.doc_id", "print").checkpoint(), radius)
    first = F.min(F.struct(F.col("first_id").isNull().alias("unnamed"), "first_id", "print")).alias("first")
    kept = named.groupBy("root").agg(first).select(F.col("first.first_id").alias("kept_id"), F.col("first.print").alias("kept_print"))
    same = (F.col("print") == F.col("kept_print")) & F.col("doc.doc_id").eqNullSafe(F.col("kept_id"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["print"]).select("doc.*")
