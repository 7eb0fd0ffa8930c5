"""Column rules, routing and code-table joins on small hand-made rows.

Every test runs twice, with ``spark.sql.ansi.enabled`` on and off, since the
jobs must give the same results under either setting.  The rows are made up
for the tests; each one isolates one rule.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loanbook.operators import enrich as E
from loanbook.operators import routing as R
from loanbook.operators.standardize import standardize_v1, standardize_v2
from loanbook.plans import jobs

RAW_TYPES = {
    "acnod121": "bigint", "acstd121": "int", "actpd121": "int", "fintd121": "int", "flind121": "string",
    "capod121": "decimal(15,2)", "scpod121": "decimal(15,2)", "baldd121": "decimal(15,2)",
    "intod121": "decimal(15,2)", "sinod121": "decimal(15,2)", "clcad121": "string", "clcnd121": "string",
    "siald121": "int", "efdcd121": "string", "dtscd121": "timestamp_ntz", "dtlid121": "timestamp_ntz",
    "rmkd121": "string", "enceladus_info_date": "string", "enceladus_info_version": "int",
}

RAW_DEFAULTS = {
    "acnod121": 1234567890123, "acstd121": 1, "actpd121": 10, "fintd121": 1, "flind121": "Y",
    "capod121": Decimal("100.00"), "scpod121": Decimal("10.00"), "baldd121": Decimal("1.00"),
    "intod121": Decimal("0.50"), "sinod121": Decimal("0.25"), "clcad121": "SMITH", "clcnd121": "1",
    "siald121": 7, "efdcd121": "2020-05-01", "dtscd121": dt.datetime(2024, 1, 15, 10, 0),
    "dtlid121": dt.datetime(2027, 5, 1), "rmkd121": None, "enceladus_info_date": "2024-01-31",
    "enceladus_info_version": 1,
}


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def session(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", old)


def raw_rows(spark, rows, **types):
    """A raw snapshot of ``rows`` (overrides of the defaults), with column types overridden by ``types``."""
    schema = {**RAW_TYPES, **types}
    data = [tuple({**RAW_DEFAULTS, **r}[c] for c in schema) for r in rows]
    return spark.createDataFrame(data, ", ".join(f"{c} {t}" for c, t in schema.items()))


def column_of(df, name):
    return [r[0] for r in df.select(name).collect()]


def text_table(spark, columns, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))


def test_balance_is_null_when_any_amount_is(session):
    raw = raw_rows(session, [{}, {"intod121": None}, {"capod121": None}])
    assert column_of(standardize_v2(raw), "ACCOUNT_BALANCE") == [Decimal("111.75"), None, None]
    assert dict(standardize_v2(raw).dtypes)["ACCOUNT_BALANCE"] == "decimal(19,2)"


def test_balance_of_wide_decimals_keeps_every_decimal(session):
    part = Decimal("1.0000000001")
    wide = {c: "decimal(38,10)" for c in ("capod121", "scpod121", "baldd121", "intod121", "sinod121")}
    raw = raw_rows(session, [{c: part for c in wide}], **wide)
    assert column_of(standardize_v2(raw), "ACCOUNT_BALANCE") == [Decimal("5.0000000005")]


def test_account_numbers_are_padded_or_cut(session):
    raw = raw_rows(session, [{"acnod121": 12345678901234567}, {"acnod121": 42}, {"acnod121": None}])
    assert column_of(standardize_v1(raw), "ACCOUNT_NUMBER") == ["1234567890123456", "0000000000000042", None]
    assert column_of(standardize_v2(raw), "ACCOUNT_NUMBER") == ["0" * 8 + "12345678901234567", "0" * 23 + "42", None]


def test_customer_keys(session):
    raw = raw_rows(session, [
        {"clcad121": "  LOW", "clcnd121": " 7"},
        {"clcad121": "NOT SPECIFIED", "clcnd121": "1234"},
        {"clcad121": "AB", "clcnd121": "5 "},
        {"clcad121": None, "clcnd121": "1"},
        {"clcad121": "ÄÖÜÉÈÇÑ", "clcnd121": "1"},
    ])
    assert column_of(standardize_v2(raw), "CIF_CUSTOMER_KEY") == [
        "LOW    007", "NOT SPE123", "AB     05 ", None, "ÄÖÜÉÈÇÑ001",
    ]


def test_open_dates_read_iso_text_only(session):
    texts = ["2019-02-28 23:59:59", "2019-02-30", "20190228", "not-a-date", "31/12/2020", "",
             "2019-02-28T23:30:00-05:00", "9999-01-01", None]
    raw = raw_rows(session, [{"efdcd121": t} for t in texts])
    assert column_of(standardize_v2(raw), "OPEN_DATE") == [
        dt.date(2019, 2, 28), None, None, None, None, None, dt.date(2019, 3, 1), dt.date(9999, 1, 1), None,
    ]


def test_closed_dates_by_version(session):
    change = dt.datetime(2024, 1, 15, 23, 59)
    numeric = raw_rows(session, [{"acstd121": s, "dtscd121": change} for s in (10, 97, 98, 99, 2, 1, None)])
    assert column_of(standardize_v2(numeric), "CLOSED_DATE") == [dt.date(2024, 1, 15)] * 4 + [None] * 3
    assert column_of(standardize_v1(numeric), "CLOSED_DATE") == [None] * 4 + [dt.date(2024, 1, 15), None, None]
    text = raw_rows(session, [{"acstd121": s, "dtscd121": change} for s in ("097", "97", "02")], acstd121="string")
    assert column_of(standardize_v2(text), "CLOSED_DATE") == [None, dt.date(2024, 1, 15), None]
    assert column_of(standardize_v1(text), "CLOSED_DATE") == [None, None, dt.date(2024, 1, 15)]


def test_v1_money_rounds_half_up_and_overflows_to_null(session):
    amounts = [Decimal("1.005"), Decimal("-1.005"), Decimal("10000000000000.000")]
    raw = raw_rows(session, [{"capod121": a} for a in amounts], capod121="decimal(20,3)")
    assert column_of(standardize_v1(raw), "INITIAL_INTEREST") == [Decimal("1.01"), Decimal("-1.01"), None]


def test_finance_type_text_is_read_leniently_and_null_becomes_zero(session):
    raw = raw_rows(session, [{"fintd121": v} for v in ("1.9", "junk", None, " 2")], fintd121="string")
    assert column_of(standardize_v2(raw), "FINANCE_TYPE") == [1, 0, 0, 2]


def test_null_account_type_stays_null(session):
    raw = raw_rows(session, [{"actpd121": None}])
    assert column_of(standardize_v2(raw), "SOURCE_ACCOUNT_TYPE_CODE") == [None]


def test_routing_compares_status_text_and_leaves_gaps(session):
    rows = [
        {"acstd121": "02", "efdcd121": "2020-01-01"},   # not an excluded code as text: clean
        {"acstd121": "X", "efdcd121": "2020-01-01"},    # clean
        {"acstd121": "2", "efdcd121": "9999-01-01"},    # exception
        {"acstd121": "2", "efdcd121": "2020-01-01"},    # neither
        {"acstd121": "1", "efdcd121": "9999-01-01"},    # neither
        {"acstd121": None, "efdcd121": "2020-01-01"},   # neither
        {"acstd121": "1", "efdcd121": "junk"},          # neither
    ]
    staged = standardize_v2(raw_rows(session, rows, acstd121="string"))
    tagged = staged.select(
        "SOURCE_ACCOUNT_STATUS_CODE",
        R.exception_condition().alias("exception"), R.clean_condition().alias("clean"),
        R.unrouted_reason().alias("reason"),
    ).collect()
    assert [(r.exception, r.clean) for r in tagged] == [
        (False, True), (False, True), (True, False), (False, False), (False, False), (False, False), (False, False),
    ]
    assert [r.reason for r in tagged] == [
        None, None, None, "excluded_status_real_date", "other_status_sentinel_date", "null_status", "null_open_date",
    ]


def v2_lookups(spark, product_rows=None, type_rows=None):
    return {
        "v2_account_status": text_table(
            spark, ["SOURCE_ACCOUNT_STATUS_CODE", "ACCOUNT_STATUS_CODE", "ACCOUNT_STATUS_DESC", "Source"],
            [("1", "ACT", "Active", "X"), ("9", "ARR", "Arrears", "X")]),
        "v2_account_type": text_table(
            spark, ["SOURCE_ACCOUNT_TYPE_CODE", "FINANCE_TYPE", "ACCOUNT_TYPE_DESC"],
            type_rows or [("10", "01", "Vehicle")]),
        "v2_source_status": text_table(
            spark, ["SOURCE_ACCOUNT_STATUS_CODE", "SOURCE_STATUS_DESC"], [("1", "Open"), ("9", "Late"), ("9", "Late again")]),
        "v2_product": text_table(
            spark, ["SOURCE_ACCOUNT_TYPE_CODE", "FINTD121", "PRODUCT_CODE", "SUB_PRODUCT_CODE", "PRODUCT_DESC", "Source"],
            product_rows or [("10", "01", "LOAN", "VAF", "Vehicle loan", "X"), ("10", "1", "Loan", "BAD", "Case", "X")]),
    }


def test_v2_enrichment_reads_finance_types_as_integers(session):
    raw = raw_rows(session, [{"acstd121": 1}, {"acstd121": 9}, {"actpd121": None}])
    report = jobs.build_v2(raw, session.createDataFrame([], "DM9_ACCOUNT_NUMBER string, DM9_X string"),
                           v2_lookups(session)).report
    rows = report.select("SOURCE_ACCOUNT_STATUS_CODE", "ACCOUNT_TYPE_DESC", "SOURCE_STATUS_DESC", "SUB_PRODUCT_CODE",
                         "SOURCE_CODE").collect()
    got = sorted((tuple("" if v is None else v for v in r) for r in rows))
    assert got == sorted([
        ("1", "Vehicle", "Open", "VAF", "INSF"),
        ("9", "Vehicle", "Late", "VAF", "INSF"),
        ("9", "Vehicle", "Late again", "VAF", "INSF"),
        ("1", "", "Open", "", "INSF"),
    ])
    assert not [c for c in report.columns if c.lower() == "source" or c.startswith("__")]


def test_v1_enrichment_compares_text_and_chains_status_groups(session):
    lookups = {
        "v1_account_status": text_table(session, ["IF_ACCOUNT_STATUS_CODE", "ACCOUNT_STATUS_CODE", "SOURCE"],
                                        [("1", "ACTIVE", "X")]),
        "v1_account_type": text_table(session, ["IF_ACCOUNT_TYPE_CODE_SOURCE", "ACCOUNT_TYPE_DESC"], [("10", "Vehicle")]),
        "v1_source_status": text_table(session, ["IF_ACCOUNT_STATUS_CODE", "STATUS_GROUP_DESC"],
                                       [("ACTIVE", "Running")]),
        "v1_product": text_table(session, ["ACTPD121", "FINTD121", "FLIND121", "SUB_PRODUCT_CODE", "Source"],
                                 [("10", "01", "Y", "ZERO-PADDED", "X"), ("10", "1", "Y", "PLAIN", "X")]),
    }
    raw = raw_rows(session, [{"acstd121": 1}, {"acstd121": 50}])
    rows = jobs.build_v1(raw, lookups).report.select(
        "SOURCE_ACCOUNT_STATUS_CODE", "ACCOUNT_STATUS_CODE", "STATUS_GROUP_DESC", "SUB_PRODUCT_CODE"
    ).collect()
    assert sorted(tuple(r) for r in rows) == [("1", "ACTIVE", "Running", "PLAIN"), ("50", None, None, "PLAIN")]


def test_exception_and_clean_rows_never_overlap_on_real_data(spark, sf01):
    from loanbook.plans import reporting

    staged = reporting.staging_v2(spark, sf01)
    both = staged.filter(R.exception_condition() & R.clean_condition()).count()
    assert both == 0
    cases = staged.groupBy(R.routing_case().alias("c")).count().collect()
    assert sum(r["count"] for r in cases) == staged.count()


def test_only_full_iso_dates_are_dates(spark):
    from pyspark.sql.types import StringType

    from loanbook.functions.columns import calendar_date

    texts = ["2019-02-03", " 2019-02-03T10:00:00", "2019-02-03 23:59:59", "12:30", "201902", "2019", "2019-02", "2019-02-30", "20190203", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(calendar_date(F.col("t"), StringType()).cast("string")).collect()
    assert [r[0] for r in rows] == ["2019-02-03"] * 3 + [None] * 7


def test_unique_lookup_keys_keep_the_row_count(spark, sf01):
    from loanbook.sources.readers import V2_CODE_TABLES, TableFolder

    t = TableFolder(sf01)
    raw = t.raw_accounts(spark)
    lookups = {spec.name: _unique_by_join_keys(t.code_table(spark, spec.name), spec) for spec in E.V2_LOOKUPS}
    supplement = t.supplement(spark).dropDuplicates(["DM9_ACCOUNT_NUMBER"])
    plan = jobs.build_v2(raw, supplement, lookups)
    assert sorted(lookups) == sorted(V2_CODE_TABLES)
    assert plan.report.count() == plan.clean.count()


def _unique_by_join_keys(table, spec):
    """One code row per join key, as the join compares keys."""
    normalised = [(k.right_rule(F.col(k.right_column)) if k.right_rule else F.col(k.right_column)).alias(f"__u{i}")
                  for i, k in enumerate(spec.keys)]
    keyed = table.select("*", *normalised)
    names = [f"__u{i}" for i in range(len(spec.keys))]
    return keyed.dropDuplicates(names).drop(*names)
