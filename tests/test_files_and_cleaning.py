"""Even output files, cleaned inputs, code tables delivered as CSV, and read-back checks."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from conftest import data_dir
from pyspark.sql import functions as F
from loanbook.operators.standardize import standardize_v2
from loanbook.plans import jobs, quality, reporting
from loanbook.sources import sinks
from loanbook.sources.readers import V2_CODE_TABLES, TableFolder, read_code_table, read_text_table
from loanbook.sources.workspace import new_work_dir

SUPPLEMENT = ("DM9_ACCOUNT_NUMBER string, DM9_INSTALMENT_AMOUNT decimal(15,2), DM9_ARREARS_AMOUNT decimal(15,2), DM9_DAYS_PAST_DUE int, "
              "DM9_PAYMENT_METHOD string, DM9_ASSET_DESCRIPTION string, DM9_DEALER_CODE string, DM9_LAST_PAYMENT_DATE date")


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("count, tasks, files", [(1000, 1, 7), (1003, 300, 7), (5, 5, 7), (40, 200, 2), (0, 3, 4), (9, 2, 1)])
def test_files_are_even_whatever_the_layout(spark, count, tasks, files):
    path = os.path.join(new_work_dir(spark, "even"), "out")
    df = spark.range(0, count, 1, tasks).withColumn("text", F.format_string("row %d ", "id"))
    for _ in range(2):  # the second run replaces the files of the first
        assert sinks.write_csv(df, path, files) == count
    per_file = [r["count"] for r in read_text_table(spark, path).groupBy("_metadata.file_path").count().collect()]
    assert sum(per_file) == count and len(per_file) == min(files, count)
    assert not per_file or max(per_file) - min(per_file) <= 1


def test_another_number_of_files_changes_no_rows(spark, sf001):
    plan = reporting.v2_plan(spark, sf001)
    one, seven = (reporting.v2_output_folders(new_work_dir(spark, "files")) for _ in range(2))
    assert jobs.run_v2(spark, plan, one, output_partitions=1) == jobs.run_v2(spark, plan, seven, output_partitions=7)
    assert rows(spark.read.parquet(one.reporting)) == rows(spark.read.parquet(seven.reporting))
    assert rows(read_text_table(spark, one.exceptions)) == rows(read_text_table(spark, seven.exceptions))


def delivered(spark, tables: dict, root: str) -> dict[str, str]:
    """The code tables as headered CSV."""
    paths = {name: os.path.join(root, f"{name}.csv") for name in tables}
    for name, table in tables.items():
        sinks.write_csv(table, paths[name])
    return paths


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_report_from_csv_code_tables_equals_that_from_parquet(spark, which):
    t = TableFolder(data_dir(which))
    parquet = t.code_tables(spark, V2_CODE_TABLES)
    paths = delivered(spark, parquet, new_work_dir(spark, "csv-code-tables"))
    csv = {name: read_code_table(spark, path) for name, path in paths.items()}
    raw, supplement = t.raw_accounts(spark), t.supplement(spark)
    assert rows(jobs.build_v2(raw, supplement, csv).report) == rows(jobs.build_v2(raw, supplement, parquet).report)


def test_csv_code_tables_keep_padded_keys_and_read_empty_ones_as_null(spark):
    # Made-up codes: one with a trailing space, one NULL, one that looks like a number.
    table = spark.createDataFrame([("99 ", "a"), (None, "b"), ("007", " c")], "CODE string, DESC string")
    path = delivered(spark, {"codes": table}, new_work_dir(spark, "codes"))["codes"]
    assert rows(read_code_table(spark, path)) == rows(table)
    assert read_code_table(spark, path).dtypes == [("CODE", "string"), ("DESC", "string")]


def test_schema_check_and_error_name_a_missing_column(spark, sf001):
    folder = new_work_dir(spark, "missing-column")
    raw = TableFolder(sf001).raw_accounts(spark).drop("siald121")
    raw.limit(5).write.parquet(os.path.join(folder, "raw_accounts.parquet"))
    found = [r.asDict() for r in quality.raw_schema_check(spark, folder).collect()]
    assert [r for r in found if "siald121" in map(str, r.values())] and "siald121" not in raw.columns
    with pytest.raises(ValueError, match="siald121"):
        standardize_v2(raw)


def test_written_outputs_are_read_back_whole(spark, sf001):
    checks = {r.output_name: r for r in reporting.output_readback_check_v2(spark, sf001).collect()}
    assert set(checks) == {"staging", "exceptions", "reporting"} and all(r.matches for r in checks.values())
    assert reporting.read_staging_v2(spark, sf001).count() == checks["staging"].rows_read
