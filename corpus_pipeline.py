"""A training corpus from raw documents: five filters and encoders in a row.

Every stage takes (spark, docs, folder), where ``docs`` has the columns of the
documents table and ``folder`` holds the tables that models and benchmark come
from.  Each result is written as Parquet and read again for the next stage, so
a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm import byte_pairs, decontamination, language_id, near_duplicates, queries, toxicity
from loanbook.sources.workspace import new_work_dir

# With four languages learned, texts in others score little more than 1/4; held-out documents, mixed ones too, score more.
LEAST_LANGUAGE_SCORE = 0.35


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxicity score below 0.5."""
    return docs.where(toxicity.toxicity(F.col("text"), queries.toxicity_model(spark, folder)) < 0.5)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents written in the languages that the model has learned; texts without a letter and in other languages go."""
    found = language_id.language(F.col("text"), queries.language_model(spark, folder))
    return docs.where(found["score"] >= LEAST_LANGUAGE_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest doc_id."""
    return near_duplicates.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a benchmark passage; texts decide, since ids may be null or repeated."""
    hashed = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    found = decontamination.contaminated(hashed, queries.table(spark, folder, "benchmark"))
    return docs.join(found, F.xxhash64(docs["text"]) == found["doc_id"], "left_anti")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the remaining documents: doc_id, lang, source, tokens and n_tokens."""
    encoded = docs.select("doc_id", "lang", "source", byte_pairs.encode(F.col("text"), byte_pairs.read_ranks()).alias("tokens"))
    return encoded.withColumn("n_tokens", F.size("tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language identification", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder`` and return the encoded corpus."""
    docs = queries.table(spark, folder, "documents")
    root = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
