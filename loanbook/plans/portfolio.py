"""Portfolio summaries over the reportable and reporting rows of the v2 job.

These read the lazy v2 plan rather than the written report, so a summary
costs one scan of the snapshot (plus the supplement and code tables when it
needs the report) and no write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators.aggregates import per_account_summary, top_k_per_group
from loanbook.operators.enrich import join_supplement
from loanbook.operators.snapshots import by_account
from loanbook.plans.customer_view import current_report
from loanbook.plans.reporting import v2_plan
from loanbook.sources.readers import TableFolder

DATE = "INFORMATION_DATE"
BALANCE = "ACCOUNT_BALANCE"
CAPITAL = "CAPITAL_OUSTANDING"

# Days-past-due buckets of the arrears ageing, as (name, lowest day, highest day).
DPD_BUCKETS = (("current", None, 0), ("1-30", 1, 30), ("31-60", 31, 60), ("61-90", 61, 90), ("91+", 91, None))


def portfolio_by_status_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows, accounts and balance per snapshot date and looked-up status."""
    report = v2_plan(spark, folder).report
    out = per_account_summary(report, [DATE, "ACCOUNT_STATUS_CODE"], sums={"balance_total": BALANCE},
                              count_rows="report_rows")
    return out.select(DATE, "ACCOUNT_STATUS_CODE", "report_rows", "accounts",
                      F.col("balance_total").cast("decimal(29,2)").alias("balance_total"))


def portfolio_by_product_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts, capital and balance per snapshot date and sub-product."""
    report = v2_plan(spark, folder).report
    out = per_account_summary(report, [DATE, "SUB_PRODUCT_CODE"],
                              sums={"capital_total": CAPITAL, "balance_total": BALANCE}, count_rows=None)
    return out.select(DATE, "SUB_PRODUCT_CODE", "accounts",
                      F.col("capital_total").cast("decimal(38,10)").alias("capital_total"),
                      F.col("balance_total").cast("decimal(29,2)").alias("balance_total"))


def customer_exposure(clean: DataFrame) -> DataFrame:
    out = per_account_summary(clean, ["CIF_CUSTOMER_KEY", DATE], sums={"balance_total": BALANCE})
    return out.select("CIF_CUSTOMER_KEY", DATE, "accounts", "row_count",
                      F.col("balance_total").cast("decimal(29,2)").alias("balance_total"))


def customer_exposure_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Reportable accounts, rows and balance per customer key and snapshot date."""
    return customer_exposure(v2_plan(spark, folder).clean)


def site_exposure_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts, accounts in arrears (status 9) and balance per site and date."""
    clean = v2_plan(spark, folder).clean
    out = per_account_summary(
        clean, ["SITE_CODE", DATE], sums={"balance_total": BALANCE},
        flags={"arrears_accounts": F.col("SOURCE_ACCOUNT_STATUS_CODE") == F.lit("9")}, count_rows=None,
    )
    return out.select("SITE_CODE", DATE, "accounts", "arrears_accounts",
                      F.col("balance_total").cast("decimal(29,2)").alias("balance_total"))


def top_customers_by_balance_v2(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest total balance on each snapshot date."""
    exposure = customer_exposure(v2_plan(spark, folder).clean).filter(
        F.col("CIF_CUSTOMER_KEY").isNotNull() & F.col("balance_total").isNotNull()
    )
    order = [F.col("balance_total").desc(), F.col("CIF_CUSTOMER_KEY").asc()]
    top = top_k_per_group(exposure, DATE, order, k, "customer_rank", "CIF_CUSTOMER_KEY")
    return top.select(DATE, F.col("customer_rank").cast("int"), "CIF_CUSTOMER_KEY", "balance_total", "accounts")


def dpd_bucket(days: str = "DM9_DAYS_PAST_DUE"):
    """Days-past-due bucket name; NULL days (no supplement) are ``unknown``."""
    d = F.col(days)
    expr = F.when(d.isNull(), F.lit("unknown"))
    for name, low, high in DPD_BUCKETS:
        cond = (d <= high) if low is None else (d >= low) if high is None else ((d >= low) & (d <= high))
        expr = expr.when(cond, F.lit(name))
    return expr


def supplemented_by_account(clean: DataFrame, supplement: DataFrame) -> DataFrame:
    """Reportable rows with the supplement, dealt out by account for summaries per account.

    The join and the summary both keep a task's rows in memory, and few columns
    of a row are left here, so tasks sized by bytes would hold millions of rows.
    """
    return join_supplement(by_account(clean, "ACCOUNT_NUMBER"), supplement)


def arrears_ageing_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, accounts and arrears amount per snapshot date and days-past-due bucket."""
    rows = supplemented_by_account(v2_plan(spark, folder).clean, TableFolder(folder).supplement(spark))
    rows = rows.withColumn("dpd_bucket", dpd_bucket())
    out = per_account_summary(rows, [DATE, "dpd_bucket"], sums={"arrears_total": "DM9_ARREARS_AMOUNT"})
    return out.select(DATE, "dpd_bucket", "row_count", "accounts",
                      F.col("arrears_total").cast("decimal(25,2)").alias("arrears_total"))


def vintage_capital_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts and capital per opening month and snapshot date (cohort run-off)."""
    clean = v2_plan(spark, folder).clean.withColumn("open_month", F.trunc("OPEN_DATE", "month"))
    out = per_account_summary(clean, ["open_month", DATE], sums={"capital_total": CAPITAL}, count_rows=None)
    return out.select("open_month", DATE, "accounts", F.col("capital_total").cast("decimal(38,10)").alias("capital_total"))


def maturity_profile_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts and capital per snapshot date and contract expiry year."""
    clean = v2_plan(spark, folder).clean.withColumn("expiry_year", F.year("EXPIRY_DATE"))
    out = per_account_summary(clean, [DATE, "expiry_year"], sums={"capital_total": CAPITAL}, count_rows=None)
    return out.select(DATE, F.col("expiry_year").cast("int"), "accounts",
                      F.col("capital_total").cast("decimal(38,10)").alias("capital_total"))


def dealer_exposure_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts, rows and balance per selling dealer and snapshot date."""
    rows = supplemented_by_account(v2_plan(spark, folder).clean, TableFolder(folder).supplement(spark))
    out = per_account_summary(rows, ["DM9_DEALER_CODE", DATE], sums={"balance_total": BALANCE})
    return out.select("DM9_DEALER_CODE", DATE, "accounts", "row_count",
                      F.col("balance_total").cast("decimal(29,2)").alias("balance_total"))


def closed_accounts_extract_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct closed report rows with the days from closure to reporting."""
    report = v2_plan(spark, folder).report
    cols = ["ACCOUNT_NUMBER", DATE, "SOURCE_ACCOUNT_STATUS_CODE", "ACCOUNT_STATUS_CODE", "CLOSED_DATE", BALANCE]
    closed = report.filter(F.col("CLOSED_DATE").isNotNull()).select(*cols).distinct()
    return closed.withColumn("days_to_report", F.datediff(F.col(DATE), F.col("CLOSED_DATE")).cast("int"))


def subtotals(report: DataFrame) -> DataFrame:
    """Accounts and balance per snapshot date by site and sub-product, with subtotals and a grand total.

    Every level counts an account once with its largest balance, so an account
    with two sub-products is in both of them but once in the levels above.
    """
    groups = [DATE, "SITE_CODE", "SUB_PRODUCT_CODE", "ACCOUNT_NUMBER"]
    account, site, product = F.col("ACCOUNT_NUMBER"), F.col("SITE_CODE"), F.col("SUB_PRODUCT_CODE")
    levels = [[F.col(DATE), account], [F.col(DATE), site, account], [F.col(DATE), product, account], [F.col(DATE), site, product, account]]
    level = (F.when(F.grouping("SITE_CODE") + F.grouping("SUB_PRODUCT_CODE") == 2, "total").when(F.grouping("SUB_PRODUCT_CODE") == 1, "site")
             .when(F.grouping("SITE_CODE") == 1, "product").otherwise("site_product"))
    accounts = report.groupingSets(levels, *groups).agg(level.alias("level"), F.max(BALANCE).alias("balance"))
    return accounts.groupBy(DATE, "level", "SITE_CODE", "SUB_PRODUCT_CODE").agg(
        F.count("ACCOUNT_NUMBER").alias("accounts"), F.sum("balance").cast("decimal(29,2)").alias("balance_total"))


def portfolio_subtotals_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Board report over the latest published version of every account and date."""
    return subtotals(current_report(spark, folder))
