"""Bounded, repeatable training samples for the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_column: Column, folds: int) -> Column:
    """The cross-validation fold of a row: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(id_column.cast("string").cast("binary")) % folds


def sampled_rows(rows: DataFrame, texts: DataFrame, id_column: str, text_column: str, label: str, per_label: int) -> DataFrame | None:
    """Up to ``per_label`` rows (id, label, text) of every label; None if nothing is labelled.

    ``rows`` holds ids and labels, ``texts`` ids and texts.  The rows with the
    smallest id hashes are taken, so that the sample is repeatable and
    independent of the partitioning.  Only ids are ranked; the texts of the
    chosen rows are fetched afterwards.
    """
    ids = rows.select(F.col(id_column).alias("id"), F.col(label).alias("label")).where("id IS NOT NULL AND label IS NOT NULL")
    labels = sorted(r[0] for r in ids.select("label").distinct().collect())
    chosen = None
    for value in labels:
        part = ids.where(F.col("label") == F.lit(value)).orderBy(F.xxhash64("id"), "id").limit(per_label)
        chosen = part if chosen is None else chosen.unionAll(part)
    if chosen is None:
        return None
    wanted = texts.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text IS NOT NULL")
    return wanted.join(F.broadcast(chosen.distinct()), "id").select("id", "label", "text")


def sampled_texts(rows: DataFrame, texts: DataFrame, id_column: str, text_column: str, label: str, per_label: int):
    """The rows of ``sampled_rows`` as a list of labels and a list of texts on the driver."""
    sample = sampled_rows(rows, texts, id_column, text_column, label, per_label)
    found = [] if sample is None else sample.collect()
    found.sort(key=lambda r: (r["id"], r["label"], r["text"]))
    return [r["label"] for r in found], [r["text"] for r in found]
