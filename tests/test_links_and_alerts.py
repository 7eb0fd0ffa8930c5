"""Linked customers against a brute-force search, and alerts over a stream that stops and starts again."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

from pyspark.sql import functions as F

from loanbook.operators.components import connected
from loanbook.plans.customer_links import customer_groups
from loanbook.sources.workspace import new_work_dir
from loanbook.streaming import jobs
from loanbook.streaming.undelivered import UndeliveredAlerts, undelivered_stream


def test_components_equal_a_search(spark):
    chosen = random.Random(5)
    # A long chain, a star, random links, and links that count for nothing.
    links = [(f"c{i:03}", f"c{i + 1:03}") for i in range(60)] + [("star", f"s{i}") for i in range(40)]
    links += [(f"r{chosen.randrange(80)}", f"r{chosen.randrange(80)}") for _ in range(50)] + [("alone", "alone"), (None, "c001"), ("x", None)]
    near = {}
    for a, b in links:
        if a and b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    want = {}
    for node in sorted(near):
        todo = [] if node in want else [node]
        while todo:
            at = todo.pop()
            if at not in want:
                want[at] = node
                todo += near[at]
    found = {r["node"]: r["root"] for r in connected(spark.createDataFrame(links, "a string, b string")).collect()}
    assert found == {node: root for node, root in want.items() if node != root}


def test_customer_groups_worked_by_hand(spark):
    # Made-up holdings: account 1 passes from B to C, account 2 is shared by A and C, D is alone and absent on the last date.
    old, new = dt.date(2024, 1, 31), dt.date(2024, 2, 29)
    rows = [("1", "B", old, 5), ("1", "C", new, 7), ("1", "C", new, None), ("2", "C", new, 3), ("2", "A", new, 4), ("3", "D", old, 9), ("4", None, dt.date(2024, 3, 31), 1)]
    staging = spark.createDataFrame([(a, c, d, None if b is None else Decimal(b)) for a, c, d, b in rows],
                                    "ACCOUNT_NUMBER string, CIF_CUSTOMER_KEY string, INFORMATION_DATE date, ACCOUNT_BALANCE decimal(19,2)")
    found = {r[0]: tuple(r[1:]) for r in customer_groups(staging.unionAll(staging), new_work_dir(spark, "groups")).collect()}
    linked = ("A", 3, 2, Decimal(11))
    assert found == {"A": linked, "B": linked, "C": linked, "D": ("D", 1, 1, None)}
    assert customer_groups(staging.limit(0), new_work_dir(spark, "groups")).count() == 0


def test_alerts_over_a_stopped_stream(spark):
    root = new_work_dir(spark, "alerts").removeprefix("file:")
    schema = "acnod121 long, enceladus_info_date string, acstd121 int"
    source = os.path.join(root, "source")
    os.makedirs(source)
    alerts = UndeliveredAlerts(spark, root)

    def deliver(*rows):
        """One arriving file, read by a stream that starts anew from its checkpoint."""
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        raw = jobs.raw_stream(spark, source, spark.createDataFrame([], schema).schema)
        undelivered_stream(raw, alerts, os.path.join(root, "checkpoint")).awaitTermination()
        return {tuple(str(v) for v in r) for r in alerts.report().collect()}

    january, february, march, april = "2024-01-31", "2024-02-29", "2024-03-31", "2024-04-30"
    # Made-up accounts: 2 was settled; nothing is expected before a second date is known.
    assert deliver((1, january, 1), (2, january, 2), (3, january, 9), (None, january, 1), (5, "junk", 1)) == set()
    assert deliver((4, march, 1)) == {("1", march, january, "None"), ("3", march, january, "None")}
    # February arrives late: account 1 was there, so only its last date changes; 3 has been missing since February.
    assert deliver((1, february, 1)) == {("1", march, february, "None"), ("3", february, january, "None")}
    assert deliver((3, april, 1), (4, april, 1)) == {("1", march, february, "None"), ("3", february, january, april)}
    # A late row withdraws its alert; now account 3 is missing in March.
    done = deliver((3, february, 1), (1, march, 98))
    assert done == {("3", march, february, april)}

    def history(account, date):
        return [r["change"] for r in alerts.alert_log().filter((F.col("acnod121") == account) & (F.col("missing_date") == date)).orderBy("batch").collect()]

    assert history(1, march) == ["raised", "moved", "withdrawn"]
    assert history(3, february) == ["raised", "withdrawn"] and history(3, march) == ["raised", "withdrawn", "raised"]
    # A replayed batch replaces its own alerts.
    before = sorted(map(str, alerts.alert_log().collect()))
    last = alerts.alert_log().agg(F.max("batch")).first()[0]
    alerts.apply(spark.createDataFrame([(3, february, 1), (1, march, 98)], schema), last)
    assert sorted(map(str, alerts.alert_log().collect())) == before
