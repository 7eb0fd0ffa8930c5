"""How capital and contracts move from one month end to the next.

Both views follow accounts through the latest published snapshots.  Rows are
partitioned by account once; what remains after that is one row per snapshot
date or per month of age.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.functions import columns as C
from loanbook.operators import snapshots as SN
from loanbook.plans.history import ACCOUNT, snapshot_day
from loanbook.sources.readers import TableFolder


def roll_forward(raw: DataFrame) -> DataFrame:
    """What changed the outstanding capital (capod121) between each snapshot date and the nearest earlier one.

    Returns info_date, opening_capital, new_capital (accounts absent before),
    increases, decreases, gone_capital (accounts absent now) and
    closing_capital.  An account without a known capital counts with 0.
    """
    latest = SN.latest_version_rows(raw.select(ACCOUNT, SN.SNAPSHOT, SN.VERSION, "capod121")).withColumn("day", snapshot_day(raw))
    capital = latest.filter("day IS NOT NULL").groupBy(ACCOUNT, "day").agg(F.coalesce(F.max("capod121"), F.lit(0)).cast("decimal(15,2)").alias("capital"))
    by_day = Window.orderBy("day")
    days = raw.filter(F.col(ACCOUNT).isNotNull()).select(snapshot_day(raw).alias("day")).distinct().filter("day IS NOT NULL")
    # At most one row per calendar day, so this table is small however many accounts there are.
    days = days.select("day", F.lag("day").over(by_day).alias("day_before"), F.lead("day").over(by_day).alias("day_after"))
    of_account = Window.partitionBy(ACCOUNT).orderBy("day")
    moves = capital.join(F.broadcast(days), "day").select(
        "day", "capital", F.when(F.lag("day").over(of_account) == F.col("day_before"), F.lag("capital").over(of_account)).alias("before"),
        (F.col("day_after").isNotNull() & ~F.lead("day").over(of_account).eqNullSafe(F.col("day_after"))).alias("leaves"))
    change = F.col("capital") - F.col("before")
    totals = moves.groupBy("day").agg(
        F.sum(F.when(F.col("before").isNull(), F.col("capital"))).alias("new_capital"), F.sum(F.when(change > 0, change)).alias("increases"),
        F.sum(F.when(change < 0, -change)).alias("decreases"), F.sum(F.when(F.col("leaves"), F.col("capital"))).alias("leaving"),
        F.sum("capital").alias("closing_capital"))
    columns = {
        "opening_capital": F.lag("closing_capital").over(by_day), "new_capital": F.col("new_capital"), "increases": F.col("increases"),
        "decreases": F.col("decreases"), "gone_capital": F.lag("leaving").over(by_day), "closing_capital": F.col("closing_capital"),
    }
    return totals.select(F.col("day").alias("info_date"), *[F.coalesce(c, F.lit(0)).cast("decimal(25,2)").alias(name) for name, c in columns.items()])


def capital_roll_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Roll-forward of outstanding capital over all snapshot dates."""
    return roll_forward(TableFolder(folder).raw_accounts(spark))


def survival_curve(raw: DataFrame) -> DataFrame:
    """Share of contracts still open after each month on book (product-limit estimate).

    An account's age counts calendar months from the month in which it
    opened.  It is at risk at every age at which it has a snapshot, up to its
    first closed one, so accounts that still run count for as long as they
    have been seen.  Returns months_on_book, at_risk, closed, hazard and
    survival.
    """
    latest = SN.latest_version_rows(raw.select(ACCOUNT, SN.SNAPSHOT, SN.VERSION, "acstd121", "efdcd121"))
    opened = C.calendar_date(F.col("efdcd121"), raw.schema["efdcd121"].dataType)
    of_account = Window.partitionBy(ACCOUNT)
    seen = latest.select(ACCOUNT, snapshot_day(raw).alias("day"), F.when(C.is_real_open_date(opened), opened).alias("opened"),
                         F.col("acstd121").isin(*C.V2_CLOSED_STATUS_CODES).alias("is_closed")).filter("day IS NOT NULL")
    seen = seen.withColumns({"opened": F.min("opened").over(of_account), "closed_on": F.min(F.when(F.col("is_closed"), F.col("day"))).over(of_account)})

    def month(c: str):
        return F.year(c) * 12 + F.month(c)

    ages = (seen.filter("opened IS NOT NULL AND (closed_on IS NULL OR day <= closed_on)")
            .groupBy(ACCOUNT, (month("day") - month("opened")).alias("months_on_book"))
            .agg(F.coalesce(F.max(F.col("day") == F.col("closed_on")), F.lit(False)).alias("closes")))
    table = ages.filter("months_on_book >= 0").groupBy("months_on_book").agg(F.count("*").alias("at_risk"), F.count_if("closes").alias("closed"))
    table = table.withColumn("hazard", F.col("closed") / F.col("at_risk"))
    # One row per month of age.
    return table.withColumn("survival", F.product(1 - F.col("hazard")).over(Window.orderBy("months_on_book")))


def contract_survival_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Survival curve of all contracts."""
    return survival_curve(TableFolder(folder).raw_accounts(spark))
