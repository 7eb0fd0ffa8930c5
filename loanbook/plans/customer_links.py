"""Groups of customers that are linked through accounts, for joint credit limits."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators import snapshots as SN
from loanbook.operators.components import connected
from loanbook.operators.standardize import standardize_v2
from loanbook.sources.readers import TableFolder
from loanbook.sources.workspace import new_work_dir

CUSTOMER = "CIF_CUSTOMER_KEY"


def customer_groups(staging: DataFrame, root: str) -> DataFrame:
    """Group of every customer key in v2 staging rows, with the group's size and exposure.

    Customers are linked if one account has rows under both; a group holds all
    that any chain of links connects.  An account's customers are all linked to
    the smallest of them, so an account that passed through many hands adds
    one link for each, not one for each pair.  Balances are those of the
    latest date in ``staging``, each account's largest one counted once.
    Interim results are written as Parquet under ``root``.
    """
    spark = staging.sparkSession
    # NULL is the smallest value of a struct's field, so the greatest one has the latest date and its largest known balance.
    latest = F.max(F.struct(F.col("INFORMATION_DATE").alias("day"), F.col("ACCOUNT_BALANCE").alias("balance"))).alias("latest")
    staging.filter(F.col(CUSTOMER).isNotNull()).groupBy("ACCOUNT_NUMBER", CUSTOMER).agg(latest).write.parquet(os.path.join(root, "holdings"))
    holdings = spark.read.parquet(os.path.join(root, "holdings"))
    last = F.lit(holdings.agg(F.max("latest.day")).first()[0]).cast("date")
    accounts = holdings.groupBy("ACCOUNT_NUMBER").agg(F.min(CUSTOMER).alias("first_customer"), F.max("latest").alias("latest"))
    roots = connected(holdings.join(accounts, "ACCOUNT_NUMBER").select(F.col(CUSTOMER).alias("a"), F.col("first_customer").alias("b")))
    # One row per customer from here on, however many accounts a fleet has.
    exposure = accounts.groupBy(F.col("first_customer").alias(CUSTOMER)).agg(
        F.count("*").alias("accounts"), F.sum(F.when(F.col("latest.day") == last, F.col("latest.balance"))).alias("balance"))
    customers = (holdings.select(CUSTOMER).distinct().join(exposure, CUSTOMER, "left").join(roots, F.col(CUSTOMER) == F.col("node"), "left")
                 .select(CUSTOMER, F.coalesce("root", CUSTOMER).alias("group_key"), "accounts", "balance"))
    groups = customers.groupBy("group_key").agg(
        F.count("*").alias("group_customers"), F.sum("accounts").alias("group_accounts"), F.sum("balance").cast("decimal(29,2)").alias("group_balance"))
    return customers.select(CUSTOMER, "group_key").join(groups, "group_key").select(CUSTOMER, *groups.columns)


def linked_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer groups over the latest published version of every account and date."""
    staging = standardize_v2(SN.latest_version_rows(TableFolder(folder).raw_accounts(spark)))
    return customer_groups(staging, new_work_dir(spark, "customer-links"))
