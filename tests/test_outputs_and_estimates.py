"""Written outputs, plan shape, and estimates checked against exact answers.

Sinks: a rerun over existing folders, empty input, count files, padded keys
through CSV, and the legacy Parquet decimal layout.  Plans: code tables are
broadcast, the snapshot scan reads only the columns used, and nothing is
evaluated in Python.  Estimates: each sketch-based query is compared with a
brute-force exact computation over the same rows, within its stated error.
"""

from __future__ import annotations

import contextlib
import glob
import io
import math
import os
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from loanbook.plans import estimates, jobs, reporting
from loanbook.sources import sinks
from loanbook.sources.readers import read_text_table
from loanbook.sources.workspace import new_work_dir


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_rerun_over_existing_outputs_leaves_one_copy(spark, sf001):
    root = new_work_dir(spark, "rerun")
    out = reporting.v2_output_folders(root)
    first = jobs.run_v2(spark, reporting.v2_plan(spark, sf001), out)
    second = jobs.run_v2(spark, reporting.v2_plan(spark, sf001), out)
    assert first == second
    assert read_text_table(spark, out.staging).count() == second.staging
    assert read_text_table(spark, out.exceptions).count() == second.exceptions
    assert spark.read.parquet(out.reporting).count() == second.reporting
    for folder, n in ((jobs.SOURCE_COUNT_FOLDER, second.staging), (jobs.EXCEPTION_COUNT_FOLDER, second.exceptions),
                      (jobs.REPORTING_COUNT_FOLDER, second.reporting)):
        lines = [r[0] for r in spark.read.text(out.count_folder(folder)).collect()]
        assert lines == [f"[{n}]"]


def test_empty_input_gives_zero_counts_and_null_total(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "raw_accounts.parquet")).limit(0)
    plan = reporting.v2_plan(spark, sf001, raw=raw)
    counts = jobs.run_v2(spark, plan, reporting.v2_output_folders(new_work_dir(spark, "empty")))
    assert (counts.staging, counts.exceptions, counts.reporting) == (0, 0, 0)
    totals = reporting.control_totals(plan.report).collect()
    assert [(r.row_count, r.balance_total) for r in totals] == [(0, None)]


def test_padded_customer_keys_survive_csv(spark):
    # The keys are made up for the test: a blank name part and a trailing space.
    df = spark.createDataFrame([("       001",), ("AB     05 ",)], "CIF_CUSTOMER_KEY string")
    path = os.path.join(new_work_dir(spark, "csv"), "keys")
    assert sinks.write_csv(df, path) == 2
    assert sorted(r[0] for r in read_text_table(spark, path).collect()) == ["       001", "AB     05 "]


def test_report_stores_decimals_in_the_legacy_layout(spark, sf001):
    out, _ = reporting.run_v2_into(spark, sf001, new_work_dir(spark, "legacy"))
    part = sorted(glob.glob(os.path.join(_local(out.reporting), "*.parquet")))[0]
    schema = pq.ParquetFile(part).schema
    physical = {schema.column(i).name: schema.column(i).physical_type for i in range(len(schema))}
    assert physical["DM9_INSTALMENT_AMOUNT"] == "FIXED_LEN_BYTE_ARRAY"
    assert physical["ACCOUNT_BALANCE"] == "FIXED_LEN_BYTE_ARRAY"
    assert spark.conf.get("spark.sql.parquet.writeLegacyFormat", "false") == "false"


def test_report_plan_broadcasts_code_tables_and_prunes_the_scan(spark, sf001):
    text = plan_text(reporting.v2_plan(spark, sf001).report)
    assert text.count("BroadcastHashJoin") >= 4
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema") and "acnod121" in line]
    assert scans and all("rmkd121" not in s and "flind121" not in s and "enceladus_info_version" not in s
                         for s in scans)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python_node not in text


def test_distinct_customer_estimates_are_within_ten_percent(spark, sf01):
    clean = reporting.clean_accounts_v2(spark, sf01)
    exact = clean.groupBy("SITE_CODE", "INFORMATION_DATE").agg(F.count_distinct("CIF_CUSTOMER_KEY").alias("exact"))
    est = estimates.approx_distinct_customers_by_site_v2(spark, sf01)
    both = est.join(exact, est["SITE_CODE"].eqNullSafe(exact["SITE_CODE"])
                    & (est["INFORMATION_DATE"] == exact["INFORMATION_DATE"]), "full_outer")
    rows = both.select("customers_estimate", "exact").collect()
    assert rows and all(r.customers_estimate is not None and r.exact is not None for r in rows)
    assert all(abs(r.customers_estimate - r.exact) <= 0.1 * r.exact for r in rows)


def test_distinct_account_estimates_are_within_five_percent(spark, sf01):
    raw = spark.read.parquet(os.path.join(sf01, "raw_accounts.parquet"))
    exact = {r[0]: r[1] for r in raw.groupBy("enceladus_info_date").agg(F.count_distinct("acnod121")).collect()}
    est = {r[0]: r[1] for r in estimates.approx_distinct_accounts_by_date(spark, sf01).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_balance_quantiles_are_within_one_percent_of_rank(spark, sf01):
    clean = reporting.clean_accounts_v2(spark, sf01).filter(F.col("ACCOUNT_BALANCE").isNotNull())
    values = {}
    for r in clean.select("INFORMATION_DATE", F.col("ACCOUNT_BALANCE").cast("double").alias("b")).collect():
        values.setdefault(r[0], []).append(r[1])
    for r in estimates.approx_balance_quantiles_v2(spark, sf01).collect():
        group = sorted(values[r.INFORMATION_DATE])
        n = len(group)
        assert r.n_rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            first = sum(1 for x in group if x < v) + 1
            last = sum(1 for x in group if x <= v)
            target, slack = math.ceil(q * n), max(1, 0.01 * n)
            assert last >= first, (q, v)
            assert first - slack <= target <= last + slack, (q, v, first, last, target)


def test_heavy_customers_meet_the_error_bounds(spark, sf01):
    clean = reporting.clean_accounts_v2(spark, sf01)
    n = clean.count()
    exact = {r[0]: r[1] for r in clean.filter(F.col("CIF_CUSTOMER_KEY").isNotNull())
             .groupBy("CIF_CUSTOMER_KEY").count().collect()}
    got = {r[0]: r[1] for r in estimates.heavy_customers_v2(spark, sf01).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= got.keys()
    assert all(exact.get(k, 0) >= 0.005 * n and abs(v - exact[k]) <= 0.0025 * n for k, v in got.items())


def test_audit_sample_is_a_repeatable_sub_multiset_of_the_report(spark, sf01):
    cols = ["ACCOUNT_NUMBER", "INFORMATION_DATE", "ACCOUNT_STATUS_CODE", "SUB_PRODUCT_CODE", "ACCOUNT_BALANCE"]
    report = Counter(tuple(r) for r in reporting.v2_plan(spark, sf01).report.select(*cols).collect())
    first = Counter(tuple(r) for r in estimates.audit_sample_v2(spark, sf01, 0.01, 5).collect())
    again = Counter(tuple(r) for r in estimates.audit_sample_v2(spark, sf01, 0.01, 5).collect())
    other = Counter(tuple(r) for r in estimates.audit_sample_v2(spark, sf01, 0.01, 6).collect())
    assert first == again and first != other
    assert not first - report
    n = sum(report.values())
    size = sum(first.values())
    assert abs(size - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)


def test_outputs_that_would_erase_another_folder_are_refused(spark, sf001):
    import pytest

    root = new_work_dir(spark, "paths")
    plan = reporting.v2_plan(spark, sf001)
    nested = jobs.V2Outputs(os.path.join(root, "out"), os.path.join(root, "exc"), os.path.join(root, "out", "rep"))
    with pytest.raises(ValueError):
        jobs.run_v2(spark, plan, nested)
    over_input = jobs.V2Outputs(os.path.join(root, "s"), os.path.join(root, "e"), os.path.dirname(sf001))
    with pytest.raises(ValueError):
        jobs.run_v2(spark, plan, over_input, inputs=reporting.v2_inputs(sf001))
    same = jobs.V2Outputs(os.path.join(root, "x"), os.path.join(root, "x"), os.path.join(root, "r"))
    with pytest.raises(ValueError):
        jobs.run_v2(spark, plan, same)


def test_null_account_numbers_in_the_supplement_join_are_split_as_skew(spark):
    from loanbook.operators.enrich import join_supplement

    # Made-up keys: a third of the rows have no account number, so they all hash to one partition.
    left = spark.range(60000).select(
        F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise(F.lpad(F.col("id").cast("string"), 25, "0"))
        .alias("ACCOUNT_NUMBER"), F.col("id").alias("v"))
    supplement = spark.range(0, 60000, 2).select(
        F.lpad(F.col("id").cast("string"), 25, "0").alias("DM9_ACCOUNT_NUMBER"), F.lit(1).alias("DM9_X"))
    small_thresholds = {
        "spark__sql__adaptive__enabled": "true",
        "spark__sql__autoBroadcastJoinThreshold": "-1",
        "spark__sql__adaptive__autoBroadcastJoinThreshold": "-1",
        "spark__sql__adaptive__skewJoin__skewedPartitionThresholdInBytes": "1k",
        "spark__sql__adaptive__skewJoin__skewedPartitionFactor": "2",
        "spark__sql__adaptive__advisoryPartitionSizeInBytes": "8k",
    }
    with sinks.session_conf(spark, **small_thresholds):
        joined = join_supplement(left, supplement)
        rows = joined.collect()
        # The final adaptive plan is only held by the query that ran.
        final = joined._jdf.queryExecution().executedPlan().toString()
    assert len(rows) == 60000 and sum(1 for r in rows if r.DM9_X is not None) == 20000
    assert "SortMergeJoin(skew=true)" in final


def test_column_profile_of_an_empty_snapshot_lists_every_column(spark, sf001):
    from loanbook.plans import quality

    folder = new_work_dir(spark, "empty-profile")
    raw = spark.read.parquet(os.path.join(sf001, "raw_accounts.parquet"))
    raw.limit(0).write.parquet(os.path.join(folder, "raw_accounts.parquet"))
    rows = quality.raw_column_profile(spark, folder).collect()
    assert sorted(r.column_name for r in rows) == sorted(raw.columns)
    assert all((r.row_count, r.null_count, r.distinct_count) == (0, 0, 0) for r in rows)
