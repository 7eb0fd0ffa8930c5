"""Cheap estimates over the full history: sketches, quantiles and samples.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna summary behind ``percentile_approx``; both aggregate
partially on every executor and merge small sketches, so their cost does not
depend on how large or skewed a group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.plans.reporting import v2_plan
from loanbook.sources.readers import TableFolder

DATE = "INFORMATION_DATE"

# Relative standard deviation asked of the distinct-count sketches.
DISTINCT_RSD = 0.01

# Accuracy of percentile_approx: rank error at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10_000

# Share of all reportable rows that makes a customer heavy.
HEAVY_SHARE = 0.01


def approx_distinct_customers_by_site_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customer keys per site and snapshot date."""
    clean = v2_plan(spark, folder).clean
    return clean.groupBy("SITE_CODE", DATE).agg(
        F.approx_count_distinct("CIF_CUSTOMER_KEY", DISTINCT_RSD).cast("double").alias("customers_estimate")
    )


def approx_distinct_accounts_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct account numbers delivered per snapshot date."""
    raw = TableFolder(folder).raw_accounts(spark)
    return raw.groupBy("enceladus_info_date").agg(
        F.approx_count_distinct("acnod121", DISTINCT_RSD).cast("double").alias("accounts_estimate")
    )


def approx_balance_quantiles_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of reportable balances per date."""
    clean = v2_plan(spark, folder).clean.filter(F.col("ACCOUNT_BALANCE").isNotNull())
    q = F.percentile_approx("ACCOUNT_BALANCE", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per_date = clean.groupBy(DATE).agg(F.count(F.lit(1)).alias("n_rows"), q.alias("__q"))
    return per_date.select(
        DATE, F.col("n_rows").cast("bigint"),
        F.col("__q")[0].cast("double").alias("p50"),
        F.col("__q")[1].cast("double").alias("p90"),
        F.col("__q")[2].cast("double").alias("p99"),
    )


def heavy_customers_v2(spark: SparkSession, folder: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Customers holding at least ``share`` of all reportable rows.

    Row counts per customer are exact: the aggregation combines map-side, so
    even a customer holding a third of all rows costs one partial count per
    task.  The total is a scalar subquery over the same rows.
    """
    clean = v2_plan(spark, folder).clean
    return spark.sql(
        """
        SELECT CIF_CUSTOMER_KEY, CAST(count(*) AS DOUBLE) AS row_estimate
        FROM {rows}
        WHERE CIF_CUSTOMER_KEY IS NOT NULL
        GROUP BY CIF_CUSTOMER_KEY
        HAVING count(*) >= {share} * (SELECT count(*) FROM {rows})
        """,
        rows=clean,
        share=float(share),
    )


def audit_sample_v2(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Repeatable Bernoulli sample of report rows for manual audit.

    Each report row is kept independently with probability ``fraction``.
    The coin of a row is a hash of its audited values, the seed and its index
    among rows with the same audited values, so the sample does not depend on
    partitioning or task order and the same seed always returns the same
    rows.  Rows are first counted per audited values (map-side), so a value
    repeated many times is never gathered row by row into one task, and only
    the audited columns are shuffled: the kept copies of a value follow the
    same binomial law whether or not the rows differ in other columns.
    """
    cols = ["ACCOUNT_NUMBER", DATE, "ACCOUNT_STATUS_CODE", "SUB_PRODUCT_CODE", "ACCOUNT_BALANCE"]
    report = v2_plan(spark, folder).report
    copies = report.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    row_hash = F.xxhash64(*[F.col(c) for c in cols], F.lit(seed))

    def coin(i):
        return (F.pmod(F.xxhash64(row_hash, i), F.lit(1 << 40)) / F.lit(float(1 << 40))) < F.lit(fraction)

    kept = copies.withColumn(
        "__kept",
        F.aggregate(F.sequence(F.lit(0), F.col("__copies") - 1), F.lit(0), lambda acc, i: acc + coin(i).cast("int")),
    ).filter(F.col("__kept") > 0)
    return kept.select(*cols, F.explode(F.array_repeat(F.lit(1), F.col("__kept").cast("int"))).alias("__one")).drop("__one")
