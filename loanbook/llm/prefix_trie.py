"""Shared beginnings of conversations, as a trie of turns.

Conversations that begin alike can share the work of reading their common
turns.  Equal conversations are first collapsed into one weighted sequence.
Sequences that no other one continues are the leaves.  Every node of the trie
is a prefix of some sequences, and its figures are sums over these, so the
trie is built by two aggregations however deep it is, and no task holds more
than one conversation or a fixed number of its copies.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.sources.workspace import new_work_dir

WORD = r"[^\x20\x09-\x0D]+"
KEY_BYTES = 16
ROOT = bytes(KEY_BYTES)
ENDS_PER_ROW = 10_000


def ordered_turns(rows: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and turns, each turn as a digest of its role and text and its number of words.

    Takes conv_id, turn, role and text.  Turns are ordered by number, null
    first, equal numbers by role and text; null roles and texts are empty.
    Rows without a conv_id belong to no conversation and are left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    whole = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", role, text))).alias("turns"))

    def turn(t):
        said = F.concat(F.length(t["role"]).cast("string"), F.lit(" "), t["role"], t["text"])
        return F.struct(F.substring(F.unhex(F.sha2(said.cast("binary"), 256)), 1, KEY_BYTES).alias("digest"), F.regexp_count(t["text"], F.lit(WORD)).cast("long").alias("words"))

    return whole.select("conv_id", F.transform("turns", turn).alias("turns"))


def prefixes(digests: pd.Series, words: pd.Series) -> pd.DataFrame:
    """A key for the first 0, 1, 2 ... turns, and the words before the last turn of each."""
    paths, before = [], []
    for turns, counts in zip(digests, words):
        path = [ROOT]
        for digest in turns:
            path.append(hashlib.blake2b(path[-1] + digest, digest_size=KEY_BYTES).digest())
        paths.append(path)
        before.append(np.concatenate(([0, 0], np.cumsum(counts)))[: len(path)].astype(np.int64))
    return pd.DataFrame({"path": paths, "before": before})


def build(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trie of conversations (conv_id and turns, as from ``ordered_turns``): its nodes and where conversations end.

    Nodes have node (a key), depth, conv_id (the smallest of the conversations
    that begin with it), parent_conv_id (null for the root), n_convs,
    n_children, n_leaves and saved_words: the words that need no second
    reading if every node of the subtree is read once.  The second table lists
    the conversations that end at a node, ascending, in rows of at most
    ENDS_PER_ROW: node and conv_ids; rows of one node do not overlap.

    Conversations without turns end at the root.  Without any conversation
    both tables are empty.
    """
    spark = conversations.sparkSession
    folder = new_work_dir(spark, "prefix-trie")
    keys = F.pandas_udf(prefixes, "path array<binary>, before array<long>")
    found = keys(F.transform("turns", lambda t: t["digest"]), F.transform("turns", lambda t: t["words"]))
    total = F.aggregate("turns", F.lit(0).cast("long"), lambda s, t: s + t["words"])
    (conversations.select("conv_id", total.alias("total"), found.alias("found"))
     .select("conv_id", "total", F.element_at("found.path", -1).alias("end"), "found.*").write.parquet(f"{folder}/conversations"))
    paths = spark.read.parquet(f"{folder}/conversations")

    # Equal conversations become one sequence with a weight.
    (paths.groupBy("end").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"), F.first("total").alias("total"),
                              F.first("path").alias("path"), F.first("before").alias("before")).write.parquet(f"{folder}/sequences"))
    sequences = spark.read.parquet(f"{folder}/sequences")

    # A sequence is a leaf unless another one continues it.
    continued = sequences.select(F.explode(F.slice("path", 1, F.size("path") - 1)).alias("end")).distinct()
    leaves = sequences.join(continued, "end", "left_anti").select("end", F.lit(1).alias("leaf"))

    # A node belongs to the sequence that has its smallest conv_id.  Deeper nodes of that sequence then belong to it too, so
    # counting each node once takes only the depth from which a sequence has its own nodes.
    steps = sequences.select("conv_id", F.posexplode(F.arrays_zip("path", "before")).alias("depth", "step"))
    owned = (steps.groupBy("step.path").agg(F.min(F.struct("conv_id", "depth", "step.before")).alias("first"))
             .groupBy("first.conv_id").agg(F.min(F.struct("first.depth", "first.before")).alias("own")))
    weighted = sequences.join(leaves, "end", "left").join(owned, "conv_id", "left")

    parents = F.concat(F.array(F.lit(None).cast("binary")), "path")
    step = F.posexplode(F.arrays_zip("path", "before", F.slice(parents, 1, F.size("path")).alias("parent"))).alias("depth", "step")
    each = weighted.select("conv_id", "weight", "total", "leaf", "own", (F.size("path") - 1).alias("length"), step)
    left = F.col("total") - F.col("step.before")
    own_left = F.coalesce(F.col("total") - F.greatest("step.before", "own.before"), F.lit(0))
    own_child = (F.col("length") > F.col("depth")) & (F.col("own.depth") <= F.col("depth") + 1)
    (each.groupBy(F.col("step.path").alias("node")).agg(
        F.first("depth").cast("long").alias("depth"), F.first("step.parent").alias("parent"), F.min("conv_id").alias("conv_id"),
        F.sum("weight").alias("n_convs"), F.count_if(own_child).alias("n_children"), F.count("leaf").alias("n_leaves"),
        F.sum(F.col("weight") * left - F.when(F.col("own").isNull(), 0).otherwise(own_left)).alias("saved_words"),
    ).write.parquet(f"{folder}/nodes"))
    nodes = spark.read.parquet(f"{folder}/nodes")

    # Many nodes can share a parent; adaptive execution splits such a key, since nothing is grouped after the join.
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(above, "parent", "left").drop("parent"), ends(paths)


def ends(paths: DataFrame) -> DataFrame:
    """Conversations (conv_id) by the node (end) at which they end, cut into sorted rows."""

    def pack(batches):
        node, ids = None, []
        for batch in batches:
            full = []
            for end, conv_id in zip(batch["end"], batch["conv_id"]):
                if ids and (end != node or len(ids) == ENDS_PER_ROW):
                    full.append((node, ids))
                    ids = []
                node = end
                ids.append(conv_id)
            yield pd.DataFrame(full, columns=["node", "conv_ids"])
        if ids:
            yield pd.DataFrame([(node, ids)], columns=["node", "conv_ids"])

    # Ranges over both columns spread even a node at which very many conversations end.
    ranged = paths.select("end", "conv_id").repartitionByRange("end", "conv_id").sortWithinPartitions("end", "conv_id")
    return ranged.mapInPandas(pack, "node binary, conv_ids array<long>")


def ends_digest(ended: DataFrame) -> DataFrame:
    """SHA-256 of the conv_ids that end at each node, comma-joined in ascending order: node and ends_sha256.

    Such a digest reads its input in order, so one task reads a node's rows,
    one at a time and already joined into texts.
    """

    def digest(batches):
        node, state = None, None
        for batch in batches:
            done = []
            for name, text in zip(batch["node"], batch["text"]):
                if name != node:
                    if state is not None:
                        done.append((node, state.hexdigest()))
                    node, state = name, hashlib.sha256(text.encode())
                else:
                    state.update(b"," + text.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if state is not None:
            yield pd.DataFrame([(node, state.hexdigest())], columns=["node", "ends_sha256"])

    texts = ended.select("node", F.element_at("conv_ids", 1).alias("first"), F.array_join("conv_ids", ",").alias("text"))
    return texts.repartition("node").sortWithinPartitions("node", "first").select("node", "text").mapInPandas(digest, "node binary, ends_sha256 string")
