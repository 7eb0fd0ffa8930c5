"""How the word use of each source differs from the other sources of its language.

Every source gives each common term of its language a smoothed share of its
words.  Two sources are as far apart as their shares differ, summed over all
common terms.  The comparison is cut into a cube of cells: one block of
sources, another block of sources and one block of terms.  A cell gets copies
of the shares that it needs, adds up the differences of its terms for every
pair of its sources, and the cells' sums are added along the terms.  So
neither a large source nor a large vocabulary has to fit into one task.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.sources.workspace import new_work_dir

# Terms are runs of ASCII letters and non-ASCII characters; of capitals only A to Z are lowered.
TERM_BYTES = bytes(b | 0x20 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x61 <= b <= 0x7A else 0x20 for b in range(256))
MIN_DOCS = 30
SMOOTHING = 5
SCALE = 1_000_000_000
# Counts that a task holds before it passes them on.
COUNTS_HELD = 200_000
# Sides of a cell of the cube: it holds at most two blocks of sources.
SOURCES_PER_BLOCK = 32
TERMS_PER_BLOCK = 2048


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences (n) and documents (docs) of every term: lang, source, term, n, docs."""

    def frame(found: dict) -> pd.DataFrame:
        rows = [(lang, source, term, n, docs[term]) for (lang, source), (counts, docs) in found.items() for term, n in counts.items()]
        return pd.DataFrame(rows, columns=["lang", "source", "term", "n", "docs"])

    def count(batches):
        found, held = {}, 0
        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                words = text.translate(TERM_BYTES).split()
                counts, docs = found.setdefault((lang, source), (Counter(), Counter()))
                held -= len(counts)
                counts.update(words)
                docs.update(set(words))
                held += len(counts)
                if held >= COUNTS_HELD:
                    yield frame(found)
                    found, held = {}, 0
        yield frame(found)

    # Texts travel as bytes, so that none is decoded and encoded again.
    parts = docs.select("lang", "source", F.col("text").cast("binary").alias("text")).mapInPandas(count, "lang string, source string, term binary, n long, docs long")
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: Column | str) -> Column:
    """Smoothed share of n in ``total`` words and ``terms`` terms, in units of 1 / SCALE; decimals keep it exact for any count."""
    n = F.col(n) if isinstance(n, str) else n
    over = F.lit(SCALE).cast("decimal(10,0)") * (n + SMOOTHING)
    return F.call_function("div", over, F.col("total") + SMOOTHING * F.col("terms")) + 1


def pair_differences(shares: DataFrame, groups: DataFrame, blocks: DataFrame) -> DataFrame:
    """Summed differences of every two sources of a language: lang, source, item (the other source), value.

    ``shares`` holds lang, source, term and p; ``groups`` every source with its
    share of an absent term (p), n_blocks and term_blocks; ``blocks`` the
    number of terms (in_block) of each term_block.
    """
    source_block = F.pmod(F.xxhash64("source"), F.col("n_blocks"))
    sizes = groups.select("lang", "source", "n_blocks", "term_blocks", F.lit(None).cast("string").alias("term"), "p")
    absent = (sizes.withColumn("term_block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("term_blocks") - 1)))
              .join(blocks, ["lang", "term_block"], "left").withColumn("in_block", F.coalesce("in_block", F.lit(0).cast("long"))))
    present = (shares.join(groups.drop("p"), ["lang", "source"])
               .withColumn("term_block", F.pmod(F.xxhash64("term"), F.col("term_blocks"))).withColumn("in_block", F.lit(0).cast("long")))
    columns = ["lang", "source", "n_blocks", "term_block", "term", "p", "in_block"]
    rows = present.select(*columns).unionAll(absent.select(*columns)).withColumn("own", source_block)
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
    rows = rows.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))

    def differences(key, cell):
        lang, low, high, _ = key
        base = cell[cell["term"].isna()].sort_values(["own", "source"])
        found = cell[cell["term"].notna()]
        names, default = base["source"].to_numpy(), base["p"].to_numpy(np.int64)
        terms, column = np.unique(found["term"].to_numpy(str), return_inverse=True)
        row = found["source"].map({name: i for i, name in enumerate(names)}).to_numpy(np.int64)
        table = np.repeat(default[:, None], len(terms), axis=1)
        table[row, column] = found["p"].to_numpy(np.int64)
        # Terms that no source of this cell uses differ as much as the shares of absent terms.
        unused = int(base["in_block"].iloc[0]) - len(terms)
        first_of_high = int((base["own"] == low).sum())
        out = []
        for i in range(len(names) if low == high else first_of_high):
            start = i + 1 if low == high else first_of_high
            value = np.abs(table[start:] - table[i]).sum(axis=1) + unused * np.abs(default[start:] - default[i])
            out.append(pd.DataFrame({"lang": lang, "source": names[i], "item": names[start:], "value": value}))
        return pd.concat(out) if out else pd.DataFrame({"lang": [], "source": [], "item": [], "value": []})

    cells = rows.select("lang", "low", "high", "term_block", "source", "own", "term", "p", "in_block").groupBy("lang", "low", "high", "term_block")
    parts = cells.applyInPandas(differences, "lang string, source string, item string, value long")
    pairs = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    return pairs.select("lang", both.alias("pair"), "value").select("lang", "pair.source", "pair.item", "value")


def divergences(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = 50) -> DataFrame:
    """Compare all sources (columns lang, source and text) within their languages.

    Returns lang, source, part, item, value and rank (from 1, largest value
    first, equal values by item).  Part ``pair`` lists every other source of
    the language with the summed difference of all shares; part ``term`` lists
    the ``top_terms`` terms that the source uses more than its language does.
    Terms found in fewer than ``min_docs`` documents of the language are left
    out.  Nulls count as empty texts; a language without terms has differences
    of 0, a source alone in its language has no pairs, and no rows give none.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    over_term = Window.partitionBy("lang", "term")
    folder = new_work_dir(spark, "common-terms")
    counted = term_counts(docs).select(
        "lang", "source", F.col("term").cast("string").alias("term"), "n", F.sum("n").over(over_term).alias("lang_n"),
        F.sum("docs").over(over_term).alias("lang_docs"), (F.min("source").over(over_term) == F.col("source")).alias("first"))
    counted.where(F.col("lang_docs") >= min_docs).drop("lang_docs").write.parquet(folder)
    common = spark.read.parquet(folder)

    langs = common.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_if("first").alias("terms"))
    totals = common.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    named = docs.select("lang", "source").distinct()
    sizes = named.groupBy("lang").agg(F.count("*").alias("sources"))
    groups = named.join(sizes, "lang").join(langs, "lang", "left").join(totals, ["lang", "source"], "left").na.fill(0, ["lang_total", "terms", "total"])
    groups = groups.select(
        "lang", "source", "lang_total", "terms", "total", F.ceil(F.col("sources") / SOURCES_PER_BLOCK).alias("n_blocks"),
        F.greatest(F.ceil(F.col("terms") / TERMS_PER_BLOCK), F.lit(1).cast("long")).alias("term_blocks"),
        F.when(F.col("terms") > 0, share(F.lit(0).cast("long"))).otherwise(0).alias("p"))

    used = common.join(groups.select("lang", "source", "lang_total", "terms", "total"), ["lang", "source"])
    used = used.select("lang", "source", "term", "lang_n", "lang_total", "terms", "first", share("n").alias("p"))
    above = used.withColumnRenamed("lang_total", "total").select("lang", "source", F.col("term").alias("item"), (F.col("p") - share("lang_n")).alias("value")).where("value > 0")

    term_block = F.pmod(F.xxhash64("term"), F.ceil(F.col("terms") / TERMS_PER_BLOCK))
    blocks = used.where("first").groupBy("lang", term_block.alias("term_block")).agg(F.count("*").alias("in_block"))
    pairs = pair_differences(used.select("lang", "source", "term", "p"), groups.select("lang", "source", "n_blocks", "term_blocks", "p"), blocks)

    order = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    pairs = pairs.select("*", F.lit("pair").alias("part"), order.alias("rank"))
    tops = above.select("*", F.lit("term").alias("part"), order.alias("rank")).where(F.col("rank") <= top_terms)
    return pairs.select(*columns).unionAll(tops.select(*columns))
