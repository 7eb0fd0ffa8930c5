"""One record per customer, and segments of similar customers.

Figures come from the v2 report over the latest published versions.  A fleet
customer can hold a large share of its rows, so rows are first reduced per
customer and account, per customer and date, or per customer and sub-product.
"""

from __future__ import annotations

import math
import os

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions import columns as C
from loanbook.operators import snapshots as SN
from loanbook.plans import jobs
from loanbook.sources.readers import V2_CODE_TABLES, TableFolder
from loanbook.sources.workspace import new_work_dir

CUSTOMER = "CIF_CUSTOMER_KEY"
SOURCE_COLUMNS = (CUSTOMER, "ACCOUNT_NUMBER", "INFORMATION_DATE", "OPEN_DATE", "SOURCE_ACCOUNT_STATUS_CODE", "ACCOUNT_BALANCE",
                  "DM9_DAYS_PAST_DUE", "SUB_PRODUCT_CODE")
ARREARS_STATUS = "9"
CLOSED_STATUSES = tuple(str(code) for code in C.V2_CLOSED_STATUS_CODES)

FEATURES = ("balance", "accounts", "months", "arrears")
# Clusterings tried with different starts; the closest one is taken.
STARTS = 8
# Customers per partition while clustering: the partitions, and with them the result, depend on the data alone.
CUSTOMERS_PER_PARTITION = 250_000


def current_report(spark: SparkSession, folder: str) -> DataFrame:
    """The v2 report over the latest published version of every account and date."""
    tables = TableFolder(folder)
    latest = SN.latest_version_rows(tables.raw_accounts(spark))
    return jobs.build_v2(latest, tables.supplement(spark), tables.code_tables(spark, V2_CODE_TABLES)).report


def single_view(report: DataFrame, root: str) -> DataFrame:
    """One row per customer key of a v2 report, written as Parquet under ``root``.

    Accounts, balance, days past due and sub-products describe the accounts
    that are open on the report's latest date.  Repeated report rows change
    nothing, since every figure is a minimum, a maximum or a distinct count
    before anything is added up.
    """
    spark = report.sparkSession
    report.filter(F.col(CUSTOMER).isNotNull()).select(*SOURCE_COLUMNS).write.mode("overwrite").parquet(os.path.join(root, "rows"))
    rows = spark.read.parquet(os.path.join(root, "rows"))
    last = rows.agg(F.max("INFORMATION_DATE")).first()[0]
    status = F.col("SOURCE_ACCOUNT_STATUS_CODE")
    is_open = F.coalesce((F.col("INFORMATION_DATE") == F.lit(last).cast("date")) & ~status.isin(*CLOSED_STATUSES), F.lit(False))
    accounts = rows.groupBy(CUSTOMER, "ACCOUNT_NUMBER").agg(
        F.min("OPEN_DATE").alias("since"), F.max(is_open).alias("is_open"), F.max(F.when(is_open, F.col("ACCOUNT_BALANCE"))).alias("balance"),
        F.max(F.when(is_open, F.col("DM9_DAYS_PAST_DUE"))).alias("days"))
    customers = accounts.groupBy(CUSTOMER).agg(
        F.min("since").alias("customer_since"), F.count("ACCOUNT_NUMBER").alias("accounts_ever"), F.count_if("is_open").alias("accounts_open"),
        F.sum("balance").cast("decimal(29,2)").alias("balance_open"), F.max("days").alias("worst_days_past_due"))
    arrears = rows.filter((status == ARREARS_STATUS) & F.col("INFORMATION_DATE").isNotNull()).select(CUSTOMER, "INFORMATION_DATE").distinct()
    products = rows.filter(is_open & F.col("SUB_PRODUCT_CODE").isNotNull()).select(CUSTOMER, "SUB_PRODUCT_CODE").distinct()
    view = (customers.join(arrears.groupBy(CUSTOMER).agg(F.count("*").alias("arrears_dates")), CUSTOMER, "left")
            .join(products.groupBy(CUSTOMER).agg(F.sort_array(F.collect_set("SUB_PRODUCT_CODE")).alias("sub_products")), CUSTOMER, "left"))
    view.select(
        CUSTOMER, "customer_since", "accounts_ever", F.coalesce("arrears_dates", F.lit(0)).alias("arrears_dates"), "accounts_open", "balance_open",
        "worst_days_past_due", F.coalesce("sub_products", F.array().cast("array<string>")).alias("sub_products"),
    ).write.mode("overwrite").parquet(os.path.join(root, "customers"))
    return spark.read.parquet(os.path.join(root, "customers"))


def customer_single_view_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Relationship length, accounts, products, balance and arrears of every customer."""
    return single_view(current_report(spark, folder), new_work_dir(spark, "customer-view"))


def standardised(customers: DataFrame) -> DataFrame:
    """Customers with four features, each with mean 0 and deviation 1 (0 throughout if constant)."""
    raw = {
        "balance": F.log1p(F.greatest(F.coalesce("balance_open", F.lit(0)), F.lit(0)).cast("double")),
        "accounts": F.log1p(F.col("accounts_open").cast("double")),
        # Months up to any common date: the date itself drops out with the mean.
        "months": -(F.year("customer_since") * 12 + F.month("customer_since")).cast("double"),
        "arrears": F.col("arrears_dates").cast("double"),
    }
    rows = customers.select("*", *[column.alias(name) for name, column in raw.items()])
    found = rows.agg(*[f(name).alias(f"{name}_{f.__name__}") for name in FEATURES for f in (F.avg, F.stddev_pop)]).first()

    def scaled(name: str) -> Column:
        mean, deviation = found[f"{name}_avg"], found[f"{name}_stddev_pop"]
        return (F.col(name) - mean) / deviation if deviation else F.lit(0.0)

    return rows.withColumns({name: scaled(name) for name in FEATURES})


def nearest(centres: list) -> Column:
    """Squared distance to, and number of, the nearest centre."""
    return F.array_min(F.array(*[
        F.struct(sum(((F.col(name) - float(value)) ** 2 for name, value in zip(FEATURES, centre)), F.lit(0.0)).alias("distance"), F.lit(i).alias("segment"))
        for i, centre in enumerate(centres)]))


def segments(customers: DataFrame, k: int = 5, seed: int = 1) -> DataFrame:
    """Put customers with open accounts (rows of ``single_view``) into ``k`` segments by value and behaviour.

    k-means over balance, open accounts, relationship length and dates in
    arrears, the best of several starts.  Segments are numbered by ascending
    mean balance.  There are fewer only if fewer than ``k`` customers differ.
    """
    current = customers.filter("accounts_open > 0")
    number = current.count()
    if number == 0:
        return current.select(CUSTOMER, F.lit(0).alias("segment"), "balance_open", "accounts_open")
    parts = math.ceil(number / CUSTOMERS_PER_PARTITION)
    rows = standardised(current).repartition(parts, CUSTOMER).sortWithinPartitions(CUSTOMER).persist()
    try:
        points = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows).select("features")
        fitted = [KMeans(k=k, seed=seed * STARTS + i, maxIter=50).fit(points) for i in range(STARTS)] if k > 1 else []
        best = min(fitted, key=lambda model: model.summary.trainingCost).clusterCenters() if fitted else [[0.0] * len(FEATURES)]
        centres = [tuple(round(float(v), 9) for v in centre) for centre in best]
        while True:
            placed = rows.select("*", nearest(centres).alias("nearest"))
            found = placed.groupBy("nearest.segment").agg(F.avg("balance").alias("mean"), F.max(F.struct("nearest.distance", *FEATURES)).alias("far")).collect()
            farthest = max(r["far"] for r in found)
            centres = [centres[r["segment"]] for r in sorted(found, key=lambda r: (r["mean"], centres[r["segment"]]))]
            if len(centres) == k or farthest[0] < 1e-12:
                break
            # A segment stayed empty: the customer farthest from the others' centres begins it.
            centres.append(tuple(farthest[1:]))
    finally:
        rows.unpersist()
    return rows.select(CUSTOMER, nearest(centres)["segment"].alias("segment"), "balance_open", "accounts_open")


def customer_segments_v2(spark: SparkSession, folder: str, k: int = 5, seed: int = 1) -> DataFrame:
    """Segment of every customer with open accounts."""
    return segments(customer_single_view_v2(spark, folder), k, seed)
