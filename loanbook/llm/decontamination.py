"""Find documents that contain passages of benchmark items, with some words exchanged.

Spaced seeds are fixed masks over consecutive words that ignore some
positions, so an exchanged word at an ignored position leaves the hash as it
is.  Seed hashes of documents and benchmark are joined, and around every hit
the two texts are compared word by word.

A document is scanned once, without a shuffle.  A bit filter of fixed size,
built from all benchmark hashes, drops the seeds that cannot match, and only
the passages around the rest go on to the join.

Phrases such as "which of the following" stand in many items and documents.
The seeds on them would pair all of these, so a seed that is frequent in the
benchmark is widened: it only matches together with further words beside it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.subwords import SPACE, letters
from loanbook.sources.workspace import new_work_dir

# Positions that each mask looks at.  In any passage of WINDOW words or more of which SIMILARITY are equal, at least one
# mask avoids the exchanged words: from 2 * WINDOW words on, one half of the passage is such a passage itself.
MASKS = ((0, 1, 3, 5, 6), (0, 4, 6, 7, 8), (0, 1, 3, 6, 7))
WINDOW = 13
SIMILARITY = 0.8
# A seed that the benchmark has more often only counts together with one of these groups of words beside it.  Seed and group
# reach over 11 words or more, so shorter phrases never match alone, and again no allowed exchange touches all of them.
FREQUENT = 32
BESIDE = {
    MASKS[0]: ((-6, -5, 2), (-6, -3, -1), (-4, -3, 8), (-3, -2, 7), (-1, 10, 11), (2, 4, 11), (2, 4, 12), (2, 7, 10)),
    MASKS[1]: ((-4, -2, -1), (-4, 3, 5), (-2, 5, 9), (-1, 9, 11)),
    MASKS[2]: ((-5, -4, -1), (-4, -3, 4), (-1, 8, 9), (8, 10, 11)),
}
# Bits of the filter; its size (8 MB) does not depend on the benchmark.
FILTER_BITS = 26
ODD = np.uint64(0x9E3779B97F4A7C15)


class Powers:
    """Powers of an odd number modulo 2**64, extended as longer texts come."""

    def __init__(self, base: int):
        self.base, self.known = np.uint64(base), np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.known) < n:
            self.known = np.cumprod(np.concatenate(([np.uint64(1)], np.full(2 * n, self.base, np.uint64))), dtype=np.uint64)
        return self.known[:n]


POWERS, INVERSES = Powers(int(ODD)), Powers(pow(int(ODD), -1, 1 << 64))


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of the lower-case words of a text, punctuation ignored."""
    data = letters(text)
    inside = data != SPACE
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    # Sums over the whole text give every word's polynomial hash once the power at its end is divided out.
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(data * POWERS.upto(len(data))[::-1], dtype=np.uint64)))
    words = (sums[ends] - sums[starts]) * INVERSES.upto(len(data))[len(data) - ends]
    return (words ^ (words >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def seed_hashes(words: np.ndarray, masks: tuple = MASKS):
    """Every mask that fits the text, with the hashes of the masked words at each position."""
    for mask in masks:
        n = len(words) - mask[-1]
        if n <= 0:
            continue
        mixed = np.full(n, np.uint64(sum(1 << position for position in mask)), np.uint64)
        for position in mask:
            mixed = (mixed ^ words[position : position + n]) * ODD
            mixed ^= mixed >> np.uint64(32)
        yield mask, mixed


def marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether a filter has the bit of each hash."""
    bit = (hashes & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
    return (bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)


def widened(words: np.ndarray, mask: tuple, places: np.ndarray, hashes: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of seeds, each frequent one replaced by one seed per group of words beside it.

    Seeds of whole short items stay as they are: such an item has no other words.
    """
    often = marked(frequent, hashes) if mask in BESIDE else np.zeros(len(hashes), bool)
    all_places, all_hashes = [places[~often]], [hashes[~often]]
    places, hashes = places[often], hashes[often]
    for number, group in enumerate(BESIDE[mask] if len(places) else (), 1):
        inside = (places + group[0] >= 0) & (places + group[-1] < len(words))
        at, mixed = places[inside], (hashes[inside] ^ np.uint64(number)) * ODD
        for position in group:
            mixed = (mixed ^ (mixed >> np.uint64(32)) ^ words[at + position]) * ODD
        all_places.append(at)
        all_hashes.append(mixed ^ (mixed >> np.uint64(32)))
    return np.concatenate(all_places), np.concatenate(all_hashes)


def best_overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Words of the longest stretch of two aligned texts of which at least SIMILARITY are equal, ends included."""
    same = a == b
    places = np.flatnonzero(same)
    if len(places) == 0:
        return 0
    # A stretch from i to j qualifies if the balance after j is at least the balance before i.
    balance = np.concatenate(([0.0], np.cumsum(np.where(same, 1 - SIMILARITY, -SIMILARITY))))
    lowest = np.minimum.accumulate(balance[places])
    first = places[np.searchsorted(-lowest, -(balance[places + 1] + 1e-9))]
    return int((places + 1 - first).max())


def item_masks(n: int) -> tuple:
    """The masks for an item of n words; all words of a short item together make one seed."""
    return MASKS if n >= WINDOW else (tuple(range(n)),) if n else ()


def benchmark_seeds(benchmark: DataFrame, frequent: np.ndarray | None = None) -> DataFrame:
    """Columns hash, item_id, at, n_words: every seed of every item, its place in the item and the item's length.

    With a filter of ``frequent`` seeds, these are widened.
    """

    def seeds(batches):
        for batch in batches:
            found = []
            for item, text in zip(batch["item_id"], batch["text"]):
                words = word_hashes(text)
                for mask, hashes in seed_hashes(words, item_masks(len(words))):
                    at = np.arange(len(hashes))
                    if frequent is not None:
                        at, hashes = widened(words, mask, at, hashes, frequent)
                    found.append(pd.DataFrame({"hash": hashes.view(np.int64), "item_id": item, "at": at.astype(np.int32), "n_words": len(words)}))
            if found:
                yield pd.concat(found)

    return (benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
            .mapInPandas(seeds, "hash long, item_id long, at int, n_words int"))


def filter_of(seeds: DataFrame) -> np.ndarray:
    """All seed hashes as set bits in a filter of fixed size."""
    bit = F.col("hash").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)) + 1
    rows = seeds.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    filled = np.zeros(((1 << FILTER_BITS) // 32768 + 1, 4096), np.uint8)
    for row in rows:
        filled[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return filled.reshape(-1)


def suspicious_passages(docs: DataFrame, known: np.ndarray, frequent: np.ndarray, masks: tuple = MASKS, longest: int = 0) -> DataFrame:
    """Passages around seeds in the filter of ``known`` ones: doc_id, words (hashes), seeds and their places in the passage.

    The filter holds ``frequent`` seeds both as they are and widened; they count if a widened one is known.

    Passages reach as far beyond their seeds as the ``longest`` benchmark item, so that they hold every overlap whole.
    """
    reach = max(longest, 2 * WINDOW + max(mask[-1] for mask in MASKS))

    def scan(batches):
        for batch in batches:
            found = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = word_hashes(text)
                places, values = [], []
                for mask, hashes in seed_hashes(words, masks):
                    hit = np.flatnonzero(marked(known, hashes))
                    at, wide = widened(words, mask, hit, hashes[hit], frequent)
                    hit = marked(known, wide)
                    places.append(at[hit])
                    values.append(wide[hit])
                if not places or not sum(map(len, places)):
                    continue
                places, values = np.concatenate(places), np.concatenate(values)
                order = np.argsort(places, kind="stable")
                places, values = places[order], values[order]
                for part in np.split(np.arange(len(places)), np.flatnonzero(np.diff(places) > reach) + 1):
                    start = max(0, int(places[part[0]]) - reach)
                    passage = words[start : int(places[part[-1]]) + reach]
                    found.append((doc_id, passage.view(np.int64), values[part].view(np.int64), (places[part] - start).astype(np.int32)))
            yield pd.DataFrame(found, columns=["doc_id", "words", "hashes", "places"])

    return (docs.where("text IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "text")
            .mapInPandas(scan, "doc_id long, words array<long>, hashes array<long>, places array<int>"))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that contain benchmark passages: doc_id, n_items, item_id and n_words of the longest overlap.

    An overlap is a stretch of at least WINDOW words of which SIMILARITY are
    equal at equal distance; of an item with fewer words, the whole item with
    every word equal.  Ties go to the smallest item_id.  Rows without text or
    id are never reported.
    """
    spark = docs.sparkSession
    plain = benchmark_seeds(benchmark)
    frequent = filter_of(plain.groupBy("hash").count().where(F.col("count") > FREQUENT))
    seeds = benchmark_seeds(benchmark, frequent)
    folder = new_work_dir(spark, "suspicious-passages")
    short = [row["n_words"] for row in plain.where(F.col("n_words") < WINDOW).select("n_words").distinct().collect()]
    masks = MASKS + tuple(mask for n in sorted(short) for mask in item_masks(n))
    longest = plain.agg(F.max("n_words")).first()[0] or 0
    known = filter_of(plain.select("hash").union(seeds.select("hash")))
    suspicious_passages(docs, known, frequent, masks, longest).withColumn("passage", F.xxhash64("words")).write.parquet(folder)
    passages = spark.read.parquet(folder)
    hits = passages.select("passage", F.explode(F.arrays_zip("hashes", "places")).alias("hit")).select("passage", F.col("hit.hashes").alias("hash"), F.col("hit.places").alias("place")).distinct()
    pairs = hits.join(seeds, "hash").select("passage", "item_id", (F.col("place") - F.col("at")).alias("shift")).distinct()

    @F.pandas_udf("array<long>")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([word_hashes(t).view(np.int64) for t in texts])

    @F.pandas_udf("int")
    def overlap(words: pd.Series, item: pd.Series, shift: pd.Series) -> pd.Series:
        found = []
        for a, b, by in zip(words, item, shift):
            if len(b) < WINDOW:
                found.append(len(b) if by >= 0 and np.array_equal(a[by : by + len(b)], b) else 0)
                continue
            a, b = (a[by:], b) if by >= 0 else (a, b[-by:])
            n = min(len(a), len(b))
            longest = best_overlap(a[:n], b[:n])
            found.append(longest if longest >= WINDOW else 0)
        return pd.Series(found, dtype="int32")

    items = benchmark.where("text IS NOT NULL").select("item_id", hashed("text").alias("item"))
    texts = passages.select("passage", "words").dropDuplicates(["passage"])
    matches = (pairs.join(texts, "passage").join(items, "item_id").select("passage", "item_id", overlap("words", "item", "shift").alias("n_words"))
               .where("n_words > 0").groupBy("passage", "item_id").agg(F.max("n_words").alias("n_words")))
    best = F.max(F.struct("n_words", (-F.col("item_id")).alias("item"))).alias("best")
    return (passages.select("doc_id", "passage").join(matches, "passage").groupBy("doc_id").agg(F.countDistinct("item_id").alias("n_items"), best)
            .select("doc_id", "n_items", (-F.col("best.item")).alias("item_id"), F.col("best.n_words").alias("n_words")))
