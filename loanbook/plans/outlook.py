"""What lies ahead of the portfolio: instalments due, contracts to renew, and credit losses to provide for.

Every view looks ahead from the latest snapshot date.  Rows are reduced per
account first, and what is spread over coming months or read by the program
itself has one row per month, payment method or status.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions import columns as C
from loanbook.operators import snapshots as SN
from loanbook.operators.cleaning import clean_supplement
from loanbook.plans.customer_view import ARREARS_STATUS, CLOSED_STATUSES, CUSTOMER
from loanbook.plans.history import ACCOUNT, snapshot_day, status_transitions_of
from loanbook.plans.reporting import v2_plan
from loanbook.sources.readers import TableFolder
from loanbook.sources.workspace import new_work_dir

NUMBER = "ACCOUNT_NUMBER"
WRITTEN_OFF = 99


def latest_date(rows: DataFrame, column: str = "INFORMATION_DATE") -> dt.date | None:
    return rows.agg(F.max(column)).first()[0]


def is_open_on(last: dt.date | None) -> Column:
    """Whether a row is of the date ``last`` and has a status that is known and not closed."""
    return (F.col("INFORMATION_DATE") == F.lit(last).cast("date")) & ~F.col("SOURCE_ACCOUNT_STATUS_CODE").isin(*CLOSED_STATUSES)


def instalments_due(clean: DataFrame, supplement: DataFrame, months: int = 12) -> DataFrame:
    """Instalments due in each of the coming ``months`` by payment method, until contracts expire.

    ``clean`` holds reportable rows and ``supplement`` one row per account.
    Accounts without an expiry date, a supplement row or an instalment are left out.
    """
    today = latest_date(clean)
    last = F.lit(today).cast("date")
    ends = clean.filter(is_open_on(today)).groupBy(NUMBER).agg(F.max("EXPIRY_DATE").alias("ends"))
    first_month, last_month = (F.trunc(F.add_months(last, m), "month") for m in (1, months))
    owing = (ends.join(supplement, F.col(NUMBER) == F.col("DM9_ACCOUNT_NUMBER")).filter("DM9_INSTALMENT_AMOUNT IS NOT NULL")
             .select("DM9_PAYMENT_METHOD", "DM9_INSTALMENT_AMOUNT", F.trunc(F.least("ends", last_month), "month").alias("until"), "ends")
             .filter(F.col("ends").isNotNull() & (F.col("until") >= first_month)))
    # One row per method and last month, then one for each month up to it.
    by_end = owing.groupBy("DM9_PAYMENT_METHOD", "until").agg(F.count("*").alias("accounts"), F.sum("DM9_INSTALMENT_AMOUNT").alias("due"))
    by_month = by_end.select("*", F.explode(F.sequence(first_month, "until", F.expr("INTERVAL 1 MONTH"))).alias("due_month"))
    return by_month.groupBy("due_month", "DM9_PAYMENT_METHOD").agg(
        F.sum("accounts").alias("accounts"), F.sum("due").cast("decimal(25,2)").alias("instalments_due"))


def instalment_cash_forecast(spark: SparkSession, folder: str, months: int = 12) -> DataFrame:
    """Forecast of instalments from the latest published versions and the cleaned supplement."""
    tables = TableFolder(folder)
    clean = v2_plan(spark, folder, SN.latest_version_rows(tables.raw_accounts(spark))).clean
    return instalments_due(clean, clean_supplement(tables.supplement(spark))[0], months)


def renewals(open_rows: DataFrame, last: dt.date | None, months: int = 3) -> DataFrame:
    """Customers without arrears who have a contract that ends within ``months`` after ``last``.

    ``open_rows`` are the report rows of open accounts on that date.  Repeated
    rows change nothing.
    """
    day = F.lit(last).cast("date")
    accounts = open_rows.groupBy(CUSTOMER, NUMBER).agg(
        F.max("EXPIRY_DATE").alias("ends"), F.max("DM9_INSTALMENT_AMOUNT").alias("instalment"),
        F.max(F.col("SOURCE_ACCOUNT_STATUS_CODE") == ARREARS_STATUS).alias("in_arrears"), F.sort_array(F.collect_set("ACCOUNT_TYPE_DESC")).alias("types"))
    ahead = (F.year("ends") - F.year(day)) * 12 + F.month("ends") - F.month(day)
    ending = F.coalesce((F.col("ends") > day) & (ahead <= months), F.lit(False))
    customers = accounts.withColumn("ending", ending).groupBy(CUSTOMER).agg(
        F.count_if("ending").alias("accounts_ending"), F.min(F.when(F.col("ending"), F.col("ends"))).alias("next_end"),
        F.sum(F.when(F.col("ending"), F.col("instalment"))).cast("decimal(25,2)").alias("instalments_ending"),
        # Few sets of types differ, however many accounts a customer has.
        F.sort_array(F.array_distinct(F.flatten(F.collect_set(F.when(F.col("ending"), F.col("types")))))).alias("asset_types"),
        F.max("in_arrears").alias("in_arrears"))
    return customers.filter("accounts_ending > 0 AND NOT in_arrears").drop("in_arrears")


def renewal_leads_v2(spark: SparkSession, folder: str, months: int = 3) -> DataFrame:
    """Renewal leads from the latest published versions; only rows of the latest date are enriched."""
    latest = SN.latest_version_rows(TableFolder(folder).raw_accounts(spark))
    plan = v2_plan(spark, folder, latest)
    last = latest_date(plan.clean.filter(F.col(CUSTOMER).isNotNull()))
    return renewals(plan.report.filter(F.col(CUSTOMER).isNotNull() & is_open_on(last)), last, months)


def write_off_probabilities(rates: dict[tuple[int, int], float], months: int) -> dict[int, float]:
    """Share of the accounts in each status that are written off after ``months``, given monthly rates between statuses.

    Written-off accounts stay so.  A status without rates keeps its accounts.
    """
    statuses = {s for pair in rates for s in pair} | {WRITTEN_OFF}
    onward = {s: {b: rate for (a, b), rate in rates.items() if a == s} if s != WRITTEN_OFF else {} for s in statuses}
    share = {s: float(s == WRITTEN_OFF) for s in statuses}
    for _ in range(months):
        share = {s: sum(rate * share[b] for b, rate in onward[s].items()) if onward[s] else share[s] for s in statuses}
    return {s: min(p, 1.0) for s, p in share.items()}


def loss_provision(raw: DataFrame, root: str, months: int = 12, loss_share: float = 1.0) -> DataFrame:
    """Expected credit loss of every open account on the latest snapshot date.

    It is the account's capital times the probability that its status leads
    to a write-off within ``months``, times the share of capital then lost.
    Account positions are written as Parquet under ``root``.
    """
    spark = raw.sparkSession
    latest = SN.latest_version_rows(raw.select(ACCOUNT, SN.SNAPSHOT, SN.VERSION, "acstd121", "capod121"))
    latest.groupBy(ACCOUNT, snapshot_day(latest).alias("info_date")).agg(
        F.min("acstd121").alias("acstd121"), F.coalesce(F.max("capod121"), F.lit(0)).cast("decimal(15,2)").alias("capital"),
    ).write.parquet(os.path.join(root, "positions"))
    positions = spark.read.parquet(os.path.join(root, "positions"))
    moves = status_transitions_of(positions).filter("from_status IS NOT NULL AND to_status IS NOT NULL")
    # One row per pair of status codes.
    counts = {(r[0], r[1]): r[2] for r in moves.groupBy("from_status", "to_status").agg(F.sum("transition_count")).collect()}
    leaving = {a: sum(n for (s, _), n in counts.items() if s == a) for a, _ in counts}
    found = write_off_probabilities({(a, b): n / leaving[a] for (a, b), n in counts.items()}, months)
    chances = spark.createDataFrame(list(found.items()), "status int, chance double")
    current = positions.filter((F.col("info_date") == F.lit(latest_date(positions, "info_date")).cast("date")) & ~F.col("acstd121").isin(*C.V2_CLOSED_STATUS_CODES))
    chance = F.coalesce("chance", F.lit(0.0))
    return current.join(F.broadcast(chances), F.col("acstd121") == F.col("status"), "left").select(
        ACCOUNT, F.col("acstd121").alias("status"), "capital", chance.alias("write_off_probability"),
        (F.col("capital").cast("double") * chance * loss_share).alias("expected_loss"))


def credit_loss_provision(spark: SparkSession, folder: str, months: int = 12, loss_share: float = 1.0) -> DataFrame:
    """Provision for credit losses over all open accounts."""
    return loss_provision(TableFolder(folder).raw_accounts(spark), new_work_dir(spark, "loss-provision"), months, loss_share)
