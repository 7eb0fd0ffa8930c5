"""Views ahead of the portfolio on rows worked by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from loanbook.plans import outlook
from loanbook.sources.workspace import new_work_dir

TODAY = dt.date(2024, 1, 31)


def test_write_off_probabilities():
    # Made-up rates: arrears are cured or written off, written-off accounts are sometimes delivered as active again.
    rates = {(1, 1): 0.9, (1, 9): 0.1, (9, 1): 0.5, (9, 99): 0.5, (99, 1): 1.0, (1, 2): 0.0}
    found = outlook.write_off_probabilities(rates, 2)
    assert found == pytest.approx({1: 0.05, 9: 0.5, 99: 1.0, 2: 0.0})
    longer = [outlook.write_off_probabilities(rates, m)[1] for m in range(0, 200, 20)]
    assert longer == sorted(longer) and longer[0] == 0 and longer[-1] <= 1
    assert outlook.write_off_probabilities({}, 3) == {99: 1.0}


def test_instalments_end_with_the_contract(spark):
    # Made-up accounts: 1 ends in March, 2 runs on, 3 was closed, 4 has no instalment, 5 no expiry date, 6 has already ended.
    rows = [("1", "1", dt.date(2024, 3, 1)), ("2", "9", dt.date(9999, 12, 31)), ("3", "10", dt.date(2025, 1, 1)), ("4", "1", dt.date(2025, 1, 1)), ("5", "1", None),
            ("6", "1", dt.date(2024, 1, 31))]
    clean = spark.createDataFrame([(*r, TODAY) for r in rows], "ACCOUNT_NUMBER string, SOURCE_ACCOUNT_STATUS_CODE string, EXPIRY_DATE date, INFORMATION_DATE date")
    supplement = spark.createDataFrame([(n, None if n == "4" else Decimal(10), None if n == "2" else "EFT") for n in "123456"],
                                       "DM9_ACCOUNT_NUMBER string, DM9_INSTALMENT_AMOUNT decimal(15,2), DM9_PAYMENT_METHOD string")
    found = {tuple(r) for r in outlook.instalments_due(clean.unionAll(clean), supplement, 3).collect()}
    months = [dt.date(2024, m, 1) for m in (2, 3, 4)]
    assert found == {(m, None, 1, Decimal(10)) for m in months} | {(m, "EFT", 1, Decimal(10)) for m in months[:2]}
    assert outlook.instalments_due(clean.limit(0), supplement).count() == 0


def test_renewals_leave_out_customers_in_arrears(spark):
    # Made-up contracts: a has one that ends in time and one that ends later, b is in arrears, c ends on the day itself.
    rows = [("a", "1", "1", dt.date(2024, 4, 30), 5, "VAN"), ("a", "1", "1", dt.date(2024, 2, 1), 7, "CAR"), ("a", "2", "1", dt.date(2024, 5, 1), 9, "BUS"),
            ("b", "3", "1", dt.date(2024, 2, 1), 1, None), ("b", "4", "9", None, 1, None), ("c", "5", "1", TODAY, 1, None), ("d", "6", "1", dt.date(2024, 2, 9), None, None)]
    open_rows = spark.createDataFrame([(*r[:4], None if r[4] is None else Decimal(r[4]), r[5]) for r in rows],
                                      "CIF_CUSTOMER_KEY string, ACCOUNT_NUMBER string, SOURCE_ACCOUNT_STATUS_CODE string, EXPIRY_DATE date, "
                                      "DM9_INSTALMENT_AMOUNT decimal(15,2), ACCOUNT_TYPE_DESC string")
    found = {r[0]: tuple(r[1:]) for r in outlook.renewals(open_rows.unionAll(open_rows), TODAY).collect()}
    assert found == {"a": (1, dt.date(2024, 4, 30), Decimal(7), ["CAR", "VAN"]), "d": (1, dt.date(2024, 2, 9), None, [])}


def test_no_provision_for_an_empty_table(spark):
    raw = spark.createDataFrame([], "acnod121 long, enceladus_info_date string, enceladus_info_version int, acstd121 int, capod121 decimal(15,2)")
    assert outlook.loss_provision(raw, new_work_dir(spark, "provision")).count() == 0
