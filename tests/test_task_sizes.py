"""Steps by account deal rows out by their number, so no task grows with the portfolio."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loanbook.operators import snapshots as SN
from loanbook.plans import movements, portfolio
from loanbook.sources import sinks


@pytest.fixture
def raw(spark):
    # Made-up deliveries: 500 accounts on three month ends, some restated.
    rows = [(a, d, v, 1 + a % 9, "2024-03-20", Decimal(a * 10), "2023-05-10") for a in range(500)
            for d in ("2024-01-31", "2024-02-29", "2024-03-31") for v in ((1, 2) if a % 7 == 0 else (1,))]
    return spark.createDataFrame(rows, "acnod121 long, enceladus_info_date string, enceladus_info_version int, acstd121 int, "
                                       "dtscd121 string, capod121 decimal(15,2), efdcd121 string")


def test_latest_versions_are_found_in_tasks_of_bounded_size(spark, raw, monkeypatch):
    monkeypatch.setattr(SN, "ROWS_PER_TASK", 100, raising=False)
    tasks = Counter(r.task for r in SN.latest_version_rows(raw).select(F.spark_partition_id().alias("task")).collect())
    assert sum(tasks.values()) == 1500 and max(tasks.values()) < 300


QUERIES = {
    "capital_roll_forward": movements.roll_forward,
    "contract_survival_curve": movements.survival_curve,
}


@pytest.mark.parametrize("name", QUERIES)
def test_results_do_not_depend_on_the_size_of_tasks(raw, monkeypatch, name):
    whole = Counter(QUERIES[name](raw).collect())
    monkeypatch.setattr(SN, "ROWS_PER_TASK", 100)
    assert whole and Counter(QUERIES[name](raw).collect()) == whole


def test_rows_with_their_supplement_come_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(SN, "ROWS_PER_TASK", 100)
    # Made-up accounts, three rows each; every second one is in the supplement.
    clean = spark.range(1500).select((F.col("id") % 500).cast("string").alias("ACCOUNT_NUMBER"), "id")
    supplement = spark.range(0, 500, 2).select(F.col("id").cast("string").alias("DM9_ACCOUNT_NUMBER"), F.lit(1).alias("DM9_X"))
    with sinks.session_conf(spark, spark__sql__autoBroadcastJoinThreshold="-1", spark__sql__adaptive__autoBroadcastJoinThreshold="-1"):
        rows = portfolio.supplemented_by_account(clean, supplement).select("id", "DM9_X", F.spark_partition_id().alias("task")).collect()
    assert sorted(r.id for r in rows if r.DM9_X) == [i for i in range(1500) if i % 2 == 0] and len(rows) == 1500
    assert max(Counter(r.task for r in rows).values()) < 300
