"""Language-model scores by stupid backoff, with counts over the whole corpus.

The model has no fitted parameters: a word scores the relative frequency of
the longest n-gram, up to ORDER words, that ends with it and occurs in another
document, times ALPHA for every word by which that n-gram is shorter.  Each
document is scored by what all other documents contain, so its own counts are
taken off first.

Every document gives one row per distinct n-gram.  These are added up over the
corpus, and each document gathers the counts of those that it shares.  One
range of n-gram hashes is counted at a time and its shuffle files are dropped
before the next, since together they take several times the room of the texts.
N-grams that very many documents have are few; their totals are broadcast
instead of being sent to every document.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.decontamination import ODD, word_hashes
from loanbook.sources.sinks import session_conf
from loanbook.sources.workspace import new_work_dir

ALPHA = 0.4
ORDER = 3
# Keys that count texts and words; START + k also stands before the first word of n-grams of k words.
TOTAL, START = np.uint64(1), np.uint64(2)
RANGES, SHARES = 5, 2
# An n-gram is broadcast if this many of about SAMPLE documents have it. Either way it is counted over all documents.
SAMPLE, FREQUENT = 4096, 4
MOST_BROADCAST = 1 << 19
TEXTS_PER_BATCH = 256


def ngrams(words: np.ndarray) -> np.ndarray:
    """For 1 to ORDER words, one row with the hash of the n-gram that ends at each word."""
    levels = [words]
    for k in range(2, ORDER + 1):
        before = np.concatenate(([START + np.uint64(k)], levels[-1][:-1]))[: len(words)]
        mixed = (before * ODD ^ words) * np.uint64(0xD6E8FEB86659FD93)
        levels.append(mixed ^ (mixed >> np.uint64(32)))
    return np.stack(levels)


def place_in(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` are among the sorted ``keys``, and where these stand there."""
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    found = keys[place] == wanted
    return found, place[found]


def ngram_rows(docs: DataFrame, frequent: np.ndarray, part: int = 0, parts: int = 1) -> DataFrame:
    """Distinct n-grams of each row's text that are not ``frequent``, from one of ``parts`` ranges of hashes.

    Columns row, own (how often the text has the n-gram), ngram and place: its
    place among the sorted n-grams of the text, which names it in few bytes.
    """
    bounds = [np.uint64((2**64 - 1) * i // parts) for i in (part, part + 1)]

    def count(batches):
        for batch in batches:
            for at in range(0, len(batch), TEXTS_PER_BATCH):
                some, found = batch.iloc[at : at + TEXTS_PER_BATCH], []
                for text in some["text"]:
                    keys, own = np.unique(ngrams(word_hashes(text)), return_counts=True)
                    first, last = np.searchsorted(keys, bounds)
                    found.append((own[first:last], keys[first:last], np.arange(first, last)))
                own, keys, places = map(np.concatenate, zip(*found))
                rest = ~place_in(frequent, keys)[0]
                rows = np.repeat(some["row"].to_numpy(), [len(f[0]) for f in found])
                yield pd.DataFrame({"row": rows[rest], "own": own[rest], "ngram": keys[rest].view(np.int64), "place": places[rest]})

    return docs.select("row", "text").mapInPandas(count, "row long, own long, ngram long, place int")


def frequent_ngrams(docs: DataFrame) -> np.ndarray:
    """Sorted hashes of n-grams that many documents have, with START and TOTAL."""
    some = docs.where(F.pmod(F.xxhash64("row"), F.lit(docs.count() // SAMPLE + 1)) == 0)
    counts = ngram_rows(some, np.array([TOTAL, START])).groupBy("ngram").count().where(F.col("count") >= FREQUENT)
    keys = counts.orderBy(F.desc("count"), "ngram").limit(MOST_BROADCAST).select("ngram").toPandas()["ngram"]
    return np.sort(np.concatenate(([TOTAL, START], keys.to_numpy(np.int64).view(np.uint64))))


def totals_of(docs: DataFrame, keys: np.ndarray) -> np.ndarray:
    """How often all texts together have each of the sorted ``keys``; START counts texts and TOTAL counts words."""

    def count(batches):
        totals = np.zeros(len(keys), np.int64)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_PER_BATCH):
                words = [word_hashes(text) for text in batch["text"].iloc[at : at + TEXTS_PER_BATCH]]
                found, counts = np.unique(np.concatenate([ngrams(w).reshape(-1) for w in words]), return_counts=True)
                known, place = place_in(keys, found)
                totals[place] += counts[known]
                totals[np.searchsorted(keys, [TOTAL, START])] += sum(map(len, words)), sum(len(w) > 0 for w in words)
        yield pd.DataFrame({"at": np.flatnonzero(totals), "total": totals[totals > 0]})

    added = docs.select("text").mapInPandas(count, "at int, total long").groupBy("at").agg(F.sum("total").alias("total")).toPandas()
    totals = np.zeros(len(keys), np.int64)
    totals[added["at"].to_numpy(int)] = added["total"]
    return totals


def mean_log_score(words: np.ndarray, places: np.ndarray, counts: np.ndarray, frequent: np.ndarray, totals: np.ndarray) -> float:
    """Mean log10 of the word scores, given how often other documents have the n-grams at ``places`` and all have the frequent ones."""
    hashes = ngrams(words)
    keys, inverse, own = np.unique(hashes, return_inverse=True, return_counts=True)
    others = np.zeros(len(keys), np.int64)
    others[places] = counts
    known, at = place_in(frequent, keys)
    others[known] = totals[at] - own[known]
    n_words, n_texts = totals[np.searchsorted(frequent, [TOTAL, START])] - (len(words), 1)

    levels = others[inverse.reshape(hashes.shape)]
    # A word that no other document has counts as half a word.
    value = ALPHA ** (ORDER - 1) * np.maximum(levels[0], 0.5) / max(n_words, 1)
    for k in range(2, ORDER + 1):
        context, found = np.concatenate(([n_texts], levels[k - 2][:-1])), levels[k - 1]
        value = np.where(found > 0, ALPHA ** (ORDER - k) * found / np.maximum(context, 1), value)
    return float(np.log10(value).mean())


def ngram_scores(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_words and score, the mean log10 of the word scores.

    Texts without words (null, empty, punctuation only) have score null.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "ngram-scores")
    # Ids may be null or repeated; row numbers hold still once they are written.
    docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").write.option("compression", "zstd").parquet(f"{folder}/docs")
    docs = spark.read.parquet(f"{folder}/docs")
    with session_conf(spark, spark__sql__classic__shuffleDependency__fileCleanup__enabled="true"):
        frequent = frequent_ngrams(docs)
        totals = totals_of(docs, frequent)
        for part in range(RANGES):
            others = F.sum("own").over(Window.partitionBy("ngram")) - F.col("own")
            shared = ngram_rows(docs, frequent, part, RANGES).select("row", "place", others.alias("others")).where("others > 0")
            known = shared.repartition("row").groupBy("row").agg(F.collect_list(F.struct("place", "others")).alias("known"))
            known.select("row", "known.place", "known.others").write.mode("append").option("compression", "zstd").parquet(f"{folder}/shared")

        @F.pandas_udf("n_words long, score double")
        def score(texts: pd.Series, places: pd.Series, counts: pd.Series) -> pd.DataFrame:
            found = []
            for text, p, c in zip(texts, places, counts):
                words = word_hashes(text)
                p, c = (np.zeros(0, np.int64),) * 2 if p is None else (p, c)
                found.append((len(words), mean_log_score(words, p, c, frequent, totals) if len(words) else None))
            return pd.DataFrame(found, columns=["n_words", "score"])

        # The texts are shuffled to their counts in shares too, for the same reason.
        for share in range(SHARES):
            of_share = F.pmod("row", F.lit(SHARES)) == share
            known = spark.read.parquet(f"{folder}/shared").where(of_share).groupBy("row").agg(F.collect_list(F.struct("place", "others")).alias("known"))
            known = known.select("row", F.flatten("known.place").alias("places"), F.flatten("known.others").alias("others"))
            scored = docs.where(of_share).join(known, "row", "left").select("doc_id", score("text", "places", "others").alias("s"))
            scored = scored.select("doc_id", "s.n_words", F.nanvl("s.score", F.lit(None).cast("double")).alias("score"))
            scored.write.mode("append").parquet(f"{folder}/scores")
    return spark.read.schema(scored.schema).parquet(f"{folder}/scores")
