"""Aggregation building blocks that stay correct and balanced under skew.

A single customer, dealer or site can hold a large share of all rows.  The
exposure summaries therefore aggregate in two levels: first per group *and
account* (which spreads a hot group over many tasks and collapses repeated
rows map-side), then per group over the much smaller per-account partials.
Top-k per date is computed in two phases for the same reason: a date's
customers are first ranked within hash buckets, and only the bucket winners
meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of hash buckets used by the first phase of a per-date top-k.
TOP_K_BUCKETS = 64


def per_account_summary(df: DataFrame, group_cols: list[str], account: str = "ACCOUNT_NUMBER",
                        sums: dict[str, str] | None = None, flags: dict[str, Column] | None = None,
                        count_rows: str | None = "row_count", count_accounts: str = "accounts") -> DataFrame:
    """Rows, distinct accounts, exact sums and flagged-account counts per group.

    ``sums`` maps an output name to the column summed (NULLs skipped, NULL if
    no value); ``flags`` maps an output name to a row condition, and counts
    distinct accounts having at least one row where it holds.
    """
    sums = sums or {}
    flags = flags or {}
    level1 = [F.count(F.lit(1)).alias("__rows")]
    level1 += [F.sum(src).alias(f"__sum_{name}") for name, src in sums.items()]
    level1 += [F.max(F.coalesce(cond, F.lit(False))).alias(f"__flag_{name}") for name, cond in flags.items()]
    per_account = df.groupBy(*group_cols, account).agg(*level1)

    level2 = [F.count(account).alias(count_accounts)]
    if count_rows:
        level2.append(F.sum("__rows").alias(count_rows))
    level2 += [F.count_if(F.col(f"__flag_{name}") & F.col(account).isNotNull()).alias(name) for name in flags]
    level2 += [F.sum(f"__sum_{name}").alias(name) for name in sums]
    out = per_account.groupBy(*group_cols).agg(*level2)
    return out


def top_k_per_group(df: DataFrame, group: str, order: list[Column], k: int, rank_name: str,
                    bucket_key: str, buckets: int = TOP_K_BUCKETS) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with their rank.

    Phase one keeps the top ``k`` of each (group, hash bucket of
    ``bucket_key``); phase two ranks the at most ``k * buckets`` survivors of
    each group.  The result is exact because every group winner is a winner
    of its own bucket.
    """
    bucket = F.pmod(F.xxhash64(F.col(bucket_key)), F.lit(buckets))
    w1 = Window.partitionBy(F.col(group), bucket).orderBy(*order)
    candidates = df.withColumn("__r", F.row_number().over(w1)).filter(F.col("__r") <= k).drop("__r")
    w2 = Window.partitionBy(group).orderBy(*order)
    return candidates.withColumn(rank_name, F.row_number().over(w2)).filter(F.col(rank_name) <= k)


def count_by(df: DataFrame, cols: list[str], name: str = "row_count") -> DataFrame:
    """Rows per group (partial aggregation map-side)."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def side_by_side(*single_rows: DataFrame) -> DataFrame:
    """Combine one-row aggregates with distinct column names into one row.

    Each input contributes its columns; the rows are stacked and folded with
    ``first(ignorenulls)``, so no join (and no cross join) is needed.
    """
    stacked = single_rows[0]
    for r in single_rows[1:]:
        stacked = stacked.unionByName(r, allowMissingColumns=True)
    names = [c for r in single_rows for c in r.columns]
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in names])
