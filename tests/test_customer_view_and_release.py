"""Customer segments, pseudonymous reports, statuses on dates, and hand-worked month-end movements."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
from conftest import data_dir
from pyspark.sql import functions as F

from loanbook.plans import customer_view, movements, release, reporting

RAW = "acnod121 long, enceladus_info_date string, enceladus_info_version int, capod121 decimal(15,2), acstd121 int, efdcd121 string"


def lowest_total(points: np.ndarray, k: int, starts: int = 60) -> float:
    """Least summed squared distance to the means over many starts."""
    random, best = np.random.default_rng(3), np.inf
    for _ in range(starts):
        centres = points[random.choice(len(points), k, replace=False)]
        for _ in range(40):
            nearest = ((points[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([points[nearest == i].mean(axis=0) if (nearest == i).any() else centres[i] for i in range(k)])
        best = min(best, ((points - centres[nearest]) ** 2).sum())
    return best


def test_segments_are_close_to_the_best_and_repeatable(spark):
    view = customer_view.customer_single_view_v2(spark, data_dir("sf0.001"))
    found = {r[0]: r[1] for r in customer_view.segments(view, 4, 2).collect()}
    assert found == {r[0]: r[1] for r in customer_view.segments(view.repartition(3), 4, 2).collect()}
    rows = customer_view.standardised(view.filter("accounts_open > 0")).collect()
    assert len(rows) == len(found)
    points, segment = np.array([[r[f] for f in customer_view.FEATURES] for r in rows]), np.array([found[r[0]] for r in rows])
    total = sum(((points[segment == i] - points[segment == i].mean(axis=0)) ** 2).sum() for i in range(4))
    assert total <= 1.25 * lowest_total(points, 4)
    means = [points[segment == i, 0].mean() for i in range(4)]
    assert means == sorted(means)


def test_no_segment_is_empty_if_enough_customers_differ(spark):
    # Made-up customers: three kinds, one of them very common.
    rows = [(f"c{i}", dt.date(2020, 1, 1), 0, 1, Decimal(100)) for i in range(50)] + [("x", dt.date(2020, 1, 1), 0, 1, None), ("y", dt.date(2001, 1, 1), 3, 9, Decimal(5))]
    view = spark.createDataFrame(rows, "CIF_CUSTOMER_KEY string, customer_since date, arrears_dates long, accounts_open long, balance_open decimal(29,2)")
    assert {r[0] for r in customer_view.segments(view, 3).select("segment").distinct().collect()} == {0, 1, 2}
    assert {r[0] for r in customer_view.segments(view, 5).select("segment").distinct().collect()} == {0, 1, 2}
    assert customer_view.segments(view.limit(0)).count() == 0


def test_repeated_supplement_rows_do_not_change_the_customer_view(spark, sf001):
    report = customer_view.current_report(spark, sf001)
    root = customer_view.new_work_dir(spark, "view")
    once = {tuple(map(str, r)) for r in customer_view.single_view(report, f"{root}/once").collect()}
    assert once == {tuple(map(str, r)) for r in customer_view.single_view(report.unionAll(report), f"{root}/twice").collect()}


def test_tokens_match_the_published_vector(spark):
    # Key and text of test case 2 in RFC 4231.
    row = spark.createDataFrame([("what do ya want for nothing?",), (None,)], "text string")
    found = [r[0] for r in row.select(release.token(F.col("text"), "Jefe")).collect()]
    assert found == ["5bdcc146bf60754e6a042426089575c75a003f089d2739839dec58b964ec3843", None]


def test_pseudonymised_report_stays_linkable_and_hides_the_secret(spark, sf001):
    secret = "made up for this test"
    released = release.pseudonymised_report_v2(spark, sf001, secret)
    report = reporting.v2_plan(spark, sf001).report
    assert [release.TOKENS.get(c, c) for c in report.columns] == released.columns
    for plain, token in release.TOKENS.items():
        sizes = [sorted(r[0] for r in df.filter(F.col(c).isNotNull()).groupBy(c).count().select("count").collect()) for df, c in ((report, plain), (released, token))]
        assert sizes[0] == sizes[1]
    plan = release.pseudonymised(report, secret)._jdf.queryExecution().toString()
    assert secret not in plan
    other = release.pseudonymised_report_v2(spark, sf001)
    assert not {r[0] for r in other.select("ACCOUNT_TOKEN").collect()} & {r[0] for r in released.select("ACCOUNT_TOKEN").collect()}


def test_capital_movements_worked_by_hand(spark):
    # Made-up accounts: 1 falls and rises, 2 leaves and returns, 3 has a superseded version, one date cannot be read.
    rows = [(1, "2024-01-31", 1, 100), (2, "2024-01-31", 1, 50), (1, "2024-02-29", 1, 70), (3, "2024-02-29", 1, 999), (3, "2024-02-29", 2, None),
            (1, "2024-04-30", 1, 90), (2, "2024-04-30", 1, 40), (3, "2024-04-30", 1, 5), (4, "junk", 1, 7), (None, "2024-03-31", 1, 7)]
    raw = spark.createDataFrame([(a, d, v, None if c is None else Decimal(c), 1, None) for a, d, v, c in rows], RAW)
    found = {str(r[0]): tuple(int(v) for v in r[1:]) for r in movements.roll_forward(raw).collect()}
    assert found == {"2024-01-31": (0, 150, 0, 0, 0, 150), "2024-02-29": (150, 0, 0, 30, 50, 70), "2024-04-30": (70, 40, 25, 0, 0, 135)}


def test_survival_worked_by_hand(spark):
    # Made-up contracts: 1 closes after two months and is delivered once more, 2 still runs, 3 never opened, 4 opens later than its snapshot.
    rows = [(1, "2024-01-31", 1, "2024-01-15"), (1, "2024-02-29", 1, "2024-01-15"), (1, "2024-03-31", 10, "2024-01-15"), (1, "2024-04-30", 10, "2024-01-15"),
            (2, "2024-02-29", 1, "2024-02-01"), (2, "2024-03-31", 9, None), (2, "2024-04-30", 1, "2024-02-10"), (2, "2024-05-31", 1, "2024-02-10"),
            (3, "2024-03-31", 1, "9999-01-01"), (4, "2024-01-31", 99, "2024-06-01")]
    raw = spark.createDataFrame([(a, d, 1, Decimal(1), s, o) for a, d, s, o in rows], RAW)
    found = [tuple(r) for r in movements.survival_curve(raw.unionAll(raw)).orderBy("months_on_book").collect()]
    assert found == [(0, 2, 0, 0.0, 1.0), (1, 2, 0, 0.0, 1.0), (2, 2, 1, 0.5, 0.5), (3, 1, 0, 0.0, 0.5)]
