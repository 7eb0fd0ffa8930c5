"""Snapshot hygiene: repeated deliveries, restatements and latest versions.

Exact repeated rows are collapsed with an aggregation over all columns
before anything is shuffled by account, so a row delivered many times is
reduced map-side instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCOUNT = "acnod121"
SNAPSHOT = "enceladus_info_date"
VERSION = "enceladus_info_version"

# Rows of one task in steps by account; sorting and aggregating them takes far more memory than shuffling them takes bytes.
ROWS_PER_TASK = 100_000


def _name(df: DataFrame, name: str) -> str:
    for c in df.columns:
        if c.lower() == name:
            return c
    raise ValueError(f"column {name} not found")


def distinct_rows_with_copies(raw: DataFrame, name: str = "__copies") -> DataFrame:
    """Each distinct raw row once (NULLs equal), with how often it occurs."""
    return raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias(name))


def by_account(rows: DataFrame, account: str = ACCOUNT) -> DataFrame:
    """``rows`` partitioned by account, in as many tasks as their number asks for.

    Adaptive execution sizes tasks by compressed bytes, which says little about
    the memory that narrow, repetitive rows take; it leaves a given number as is.
    """
    return rows.repartition(rows.count() // ROWS_PER_TASK + 1, F.col(_name(rows, account.lower())))


def latest_version_rows(raw: DataFrame) -> DataFrame:
    """Rows at the highest published version of their account and snapshot date.

    NULL account numbers are dropped, NULL versions rank lowest, exact
    repeats are kept once and differing rows sharing the top version all
    stay.  Arrival order plays no part.

    Rows are hash-partitioned by account once: the de-duplication, the
    version window and every per-account step downstream (status history,
    transitions, closures) reuse that partitioning.
    """
    account, snapshot, version = _name(raw, ACCOUNT), _name(raw, SNAPSHOT), _name(raw, VERSION)
    cols = raw.columns
    distinct = by_account(raw.filter(F.col(account).isNotNull())).dropDuplicates()
    w = Window.partitionBy(account, snapshot)
    top = distinct.withColumn("__top", F.max(version).over(w))
    keep = F.col(version).eqNullSafe(F.col("__top"))
    return top.filter(keep).select(*cols)


def duplicate_groups(raw: DataFrame) -> DataFrame:
    """Account-and-date groups delivered more than once, with their makeup."""
    account, snapshot, version = _name(raw, ACCOUNT), _name(raw, SNAPSHOT), _name(raw, VERSION)
    rows = distinct_rows_with_copies(raw.filter(F.col(account).isNotNull()))
    grouped = rows.groupBy(account, snapshot).agg(
        F.sum("__copies").alias("row_count"),
        F.count_distinct(version).alias("version_count"),
        F.count(F.lit(1)).alias("__distinct"),
    )
    return grouped.filter(F.col("row_count") >= 2).select(
        F.col(account).alias("acnod121"), F.col(snapshot).alias("enceladus_info_date"),
        F.col("row_count").cast("bigint"), F.col("version_count").cast("bigint"),
        (F.col("row_count") - F.col("__distinct")).cast("bigint").alias("exact_copies"),
    )


def restatement_summary(raw: DataFrame) -> DataFrame:
    """Per snapshot date: restated accounts, superseded and latest distinct rows."""
    account, snapshot, version = _name(raw, ACCOUNT), _name(raw, SNAPSHOT), _name(raw, VERSION)
    distinct = raw.filter(F.col(account).isNotNull()).dropDuplicates()
    per_version = distinct.groupBy(account, snapshot, version).agg(F.count(F.lit(1)).alias("__rows"))
    # NULL versions rank lowest: they are latest only when no version is known.
    per_key = per_version.groupBy(account, snapshot).agg(
        F.count(F.lit(1)).alias("__versions"),
        F.sum("__rows").alias("__all"),
        F.max_by("__rows", F.coalesce(F.col(version).cast("bigint"), F.lit(-(2 ** 62)))).alias("__latest"),
    )
    return per_key.groupBy(snapshot).agg(
        F.count_if(F.col("__versions") >= 2).cast("bigint").alias("restated_accounts"),
        F.sum(F.col("__all") - F.col("__latest")).cast("bigint").alias("superseded_rows"),
        F.sum("__latest").cast("bigint").alias("latest_rows"),
    ).withColumnRenamed(snapshot, "enceladus_info_date")
