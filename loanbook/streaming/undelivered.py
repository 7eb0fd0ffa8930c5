"""Alerts for running accounts that a snapshot date should have brought but did not.

An account delivered on one date is expected on the next date of any account,
unless it was closed.  Alerts concern accounts that are *not* in the arriving
rows, so each micro-batch compares whole dates: those it touches and their
neighbours, read from a log of who was delivered when.  The history of other
dates is not read, and no logged row is ever rewritten.

Both logs keep one folder per micro-batch, written with overwrite.  A batch
that is replayed after a failure reads only what earlier batches wrote, so it
replaces its own output with the same rows: no alert is lost or raised twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanbook.functions import columns as C
from loanbook.operators.snapshots import ACCOUNT, SNAPSHOT
from loanbook.plans.history import snapshot_day

# Statuses after which an account need not be delivered again: settled, closed or written off.
ENDED_STATUS_CODES = (2, *C.V2_CLOSED_STATUS_CODES)
RAISED, MOVED, WITHDRAWN = "raised", "moved", "withdrawn"
DELIVERED = f"{ACCOUNT} long, ended boolean, batch long, day date"
ALERTS = f"{ACCOUNT} long, missing_date date, last_seen date, change string, batch long"


class UndeliveredAlerts:
    """The delivery log and the alert log of one stream, under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.delivered_path, self.alerts_path = os.path.join(root, "delivered"), os.path.join(root, "alerts")

    def delivered(self) -> DataFrame:
        """Accounts by the date on which they were delivered, repeats included."""
        return self.spark.read.schema(DELIVERED).parquet(self.delivered_path)

    def alert_log(self, before: int | None = None) -> DataFrame:
        """Every alert as it was raised, moved to another last date, or withdrawn, with the batch that did so.

        ``before`` leaves out the batches from that number on.
        """
        if before == 0:
            return self.spark.createDataFrame([], ALERTS)
        log = self.spark.read.schema(ALERTS).parquet(self.alerts_path)
        return log if before is None else log.filter(F.col("batch") < before)

    def apply(self, rows: DataFrame, batch: int) -> None:
        """Log the raw ``rows`` of one micro-batch and the alerts that they change."""
        ended = F.coalesce(F.col("acstd121").isin(*ENDED_STATUS_CODES), F.lit(False))
        new = rows.select(ACCOUNT, ended.alias("ended"), snapshot_day(rows).alias("day")).filter(F.col(ACCOUNT).isNotNull() & F.col("day").isNotNull())
        (new.groupBy(ACCOUNT, "day").agg(F.max("ended").alias("ended"))
         .write.mode("overwrite").partitionBy("day").parquet(os.path.join(self.delivered_path, f"batch={batch}")))
        known = self.delivered().filter(F.col("batch") <= batch)
        # One row per snapshot date.
        dates = known.groupBy("day").agg(F.max(F.col("batch") == batch).alias("touched")).orderBy("day").collect()
        follows = {a["day"]: b["day"] for a, b in zip(dates, dates[1:]) if a["touched"] or b["touched"]}
        before = self.open_alerts(batch).filter(F.col("missing_date").isin(*follows.values()))
        changes = self.changes(self.expected_but_missing(known, follows), before)
        changes.write.mode("overwrite").parquet(os.path.join(self.alerts_path, f"batch={batch}"))

    def expected_but_missing(self, known: DataFrame, follows: dict) -> DataFrame:
        """Accounts seen and running on a date of ``follows`` but not delivered on the date that follows it."""
        following = F.lit(None).cast("date")
        for day, next_day in follows.items():
            following = F.when(F.col("day") == F.lit(day), F.lit(next_day)).otherwise(following)
        running = known.filter(F.col("day").isin(*follows)).groupBy(ACCOUNT, "day").agg(F.max("ended").alias("ended")).filter("NOT ended")
        present = known.filter(F.col("day").isin(*follows.values())).select(ACCOUNT, F.col("day").alias("missing_date"))
        return running.select(ACCOUNT, following.alias("missing_date"), F.col("day").alias("last_seen")).join(present, [ACCOUNT, "missing_date"], "left_anti")

    @staticmethod
    def changes(wanted: DataFrame, before: DataFrame) -> DataFrame:
        """What turns the open alerts ``before`` into those ``wanted``."""
        both = wanted.join(before.withColumnRenamed("last_seen", "was_last_seen"), [ACCOUNT, "missing_date"], "full_outer")
        change = (F.when(F.col("was_last_seen").isNull(), RAISED).when(F.col("last_seen").isNull(), WITHDRAWN)
                  .when(F.col("last_seen") != F.col("was_last_seen"), MOVED))
        return both.select(ACCOUNT, "missing_date", F.coalesce("last_seen", "was_last_seen").alias("last_seen"), change.alias("change")).filter("change IS NOT NULL")

    def open_alerts(self, before: int | None = None) -> DataFrame:
        """Alerts not withdrawn (account, missing_date, last_seen), after all batches or those before a number."""
        latest = self.alert_log(before).groupBy(ACCOUNT, "missing_date").agg(F.max_by(F.struct("last_seen", "change"), "batch").alias("now"))
        return latest.filter(F.col("now.change") != WITHDRAWN).select(ACCOUNT, "missing_date", "now.last_seen")

    def report(self) -> DataFrame:
        """Open alerts with returned_on, the account's first date after the missing one (NULL if it never came back)."""
        alerts = self.open_alerts()
        later = self.delivered().select(ACCOUNT, "day").join(alerts.select(ACCOUNT, "missing_date"), ACCOUNT).filter("day > missing_date")
        returned = later.groupBy(ACCOUNT, "missing_date").agg(F.min("day").alias("returned_on"))
        return alerts.join(returned, [ACCOUNT, "missing_date"], "left").select(ACCOUNT, "missing_date", "last_seen", "returned_on")


def undelivered_stream(raw: DataFrame, alerts: UndeliveredAlerts, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``alerts`` current as raw snapshot rows stream in.

    While a date is still arriving, its accounts that are yet to come have an
    alert, which the batch that brings them withdraws.
    """
    writer = raw.select(ACCOUNT, SNAPSHOT, "acstd121").writeStream.foreachBatch(alerts.apply).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
