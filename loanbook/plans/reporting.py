"""Reporting queries over a folder of input tables.

Each function takes ``(spark, folder)`` where ``folder`` holds the inputs as
``<name>.parquet`` and returns a DataFrame.  Functions that must write
outputs do so into a fresh folder under the session's shared checkpoint
directory and return what they read back from the written files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators import routing as R
from loanbook.operators.aggregates import side_by_side
from loanbook.plans import jobs
from loanbook.sources import sinks
from loanbook.sources.readers import V1_CODE_TABLES, V2_CODE_TABLES, TableFolder, read_text_table
from loanbook.sources.workspace import new_work_dir


def v2_plan(spark: SparkSession, folder: str, raw: DataFrame | None = None) -> jobs.V2Plan:
    """The lazy v2 plan over the tables of ``folder`` (or over ``raw``)."""
    t = TableFolder(folder)
    raw = t.raw_accounts(spark) if raw is None else raw
    return jobs.build_v2(raw, t.supplement(spark), t.code_tables(spark, V2_CODE_TABLES))


def v1_plan(spark: SparkSession, folder: str, raw: DataFrame | None = None) -> jobs.V1Plan:
    t = TableFolder(folder)
    raw = t.raw_accounts(spark) if raw is None else raw
    return jobs.build_v1(raw, t.code_tables(spark, V1_CODE_TABLES))


def v2_inputs(folder: str) -> dict[str, str]:
    t = TableFolder(folder)
    return {n: t.path(n) for n in ("raw_accounts", "supplement", *V2_CODE_TABLES)}


def v2_output_folders(root: str) -> jobs.V2Outputs:
    return jobs.V2Outputs(os.path.join(root, "staging"), os.path.join(root, "exceptions"),
                          os.path.join(root, "reporting"))


def run_v2_into(spark: SparkSession, folder: str, root: str) -> tuple[jobs.V2Outputs, jobs.RunCounts]:
    out = v2_output_folders(root)
    counts = jobs.run_v2(spark, v2_plan(spark, folder), out, inputs=v2_inputs(folder))
    return out, counts


# ---------------------------------------------------------------- row sets


def staging_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row as the 19-column v2 staging record, also written as headered CSV."""
    staging = v2_plan(spark, folder).staging
    sinks.write_csv(staging, os.path.join(new_work_dir(spark, "staging-v2"), "staging"))
    return staging


def exceptions_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows with an excluded status and the sentinel open date, also written as headered CSV."""
    exceptions = v2_plan(spark, folder).exceptions
    sinks.write_csv(exceptions, os.path.join(new_work_dir(spark, "exceptions-v2"), "exceptions"))
    return exceptions


def clean_accounts_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Reportable rows: present non-excluded status and a real open date."""
    return v2_plan(spark, folder).clean


def accounts_with_supplement_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Reportable rows with the account supplement attached."""
    return v2_plan(spark, folder).with_supplement


def excluded_status_rows_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows whose status is an excluded code, whatever the open date."""
    return v2_plan(spark, folder).staging.filter(R.excluded_status_condition())


def included_status_rows_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows with a present, non-excluded status, whatever the open date."""
    return v2_plan(spark, folder).staging.filter(R.included_status_condition())


def real_open_date_rows_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows with a readable open date other than the sentinel."""
    return v2_plan(spark, folder).staging.filter(R.real_open_date_condition())


def staging_v1(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row as the 15-column v1 staging record."""
    return v1_plan(spark, folder).staging


# ---------------------------------------------------------------- whole jobs


def account_report_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole v2 job into a fresh folder; return the written report."""
    out, _ = run_v2_into(spark, folder, new_work_dir(spark, "report-v2"))
    return spark.read.parquet(out.reporting)


def account_report_v1(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole v1 job into a fresh folder; return the written report."""
    root = new_work_dir(spark, "report-v1")
    out = jobs.V1Outputs(os.path.join(root, "staging"), os.path.join(root, "reporting"))
    t = TableFolder(folder)
    inputs = {n: t.path(n) for n in ("raw_accounts", *V1_CODE_TABLES)}
    jobs.run_v1(spark, v1_plan(spark, folder), out, inputs=inputs)
    return spark.read.parquet(out.reporting)


def run_counts_v2(spark: SparkSession, folder: str) -> DataFrame:
    """The three audit counts of one v2 run, read from the written count files."""
    out, _ = run_v2_into(spark, folder, new_work_dir(spark, "counts-v2"))

    def count_of(name: str):
        return spark.read.text(out.count_folder(name)).select(
            F.regexp_extract("value", r"\[(\d+)\]", 1).cast("bigint").alias(name)
        )

    return side_by_side(
        count_of(jobs.SOURCE_COUNT_FOLDER).withColumnRenamed(jobs.SOURCE_COUNT_FOLDER, "stagingCount"),
        count_of(jobs.EXCEPTION_COUNT_FOLDER).withColumnRenamed(jobs.EXCEPTION_COUNT_FOLDER, "excepTionsCount"),
        count_of(jobs.REPORTING_COUNT_FOLDER).withColumnRenamed(jobs.REPORTING_COUNT_FOLDER, "parquetCount"),
    )


def control_totals_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and balance total of the v2 report, saved as a control file.

    The totals are computed from the written report, whose Parquet footers
    make the count cheap, and saved in ``_controlFile`` in the exceptions folder.
    """
    out, _ = run_v2_into(spark, folder, new_work_dir(spark, "control-v2"))
    totals = control_totals(spark.read.parquet(out.reporting))
    row = totals.first()
    sinks.write_count_file(spark, out.count_folder(jobs.CONTROL_FILE_FOLDER), row["row_count"], row["balance_total"])
    return totals


def control_totals(report: DataFrame) -> DataFrame:
    """One row: number of report rows and exact total of ACCOUNT_BALANCE."""
    return report.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("ACCOUNT_BALANCE").cast("decimal(29,2)").alias("balance_total"),
    )


def read_staging_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Write v2 staging, then read the written folder back as text."""
    root = new_work_dir(spark, "staging-v2")
    path = os.path.join(root, "staging")
    sinks.write_csv(v2_plan(spark, folder).staging, path)
    return read_text_table(spark, path)


def output_readback_check_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Run v2, read every written output back and compare with its count file."""
    out, _ = run_v2_into(spark, folder, new_work_dir(spark, "readback-v2"))
    checks = [
        ("staging", read_text_table(spark, out.staging), jobs.SOURCE_COUNT_FOLDER),
        ("exceptions", read_text_table(spark, out.exceptions), jobs.EXCEPTION_COUNT_FOLDER),
        ("reporting", spark.read.parquet(out.reporting), jobs.REPORTING_COUNT_FOLDER),
    ]
    rows = []
    for name, written, count_folder in checks:
        rows_read = written.count()
        value = int(sinks.read_count_file(spark, out.count_folder(count_folder))[0])
        rows.append((name, rows_read, value, rows_read == value))
    return spark.createDataFrame(rows, "output_name string, rows_read bigint, count_file_value bigint, matches boolean")


def fixed_file_outputs_v2(spark: SparkSession, folder: str, files: int = 2) -> DataFrame:
    """Run v2 with ``files`` evenly filled files per output and describe the files it wrote.

    Returns output_name, data_files (files with at least one row), row_count
    and fullest_file_rows.
    """
    out = v2_output_folders(new_work_dir(spark, "fixed-files-v2"))
    jobs.run_v2(spark, v2_plan(spark, folder), out, output_partitions=files, inputs=v2_inputs(folder))
    described = []
    for name, written in (("staging", read_text_table(spark, out.staging)), ("exceptions", read_text_table(spark, out.exceptions)),
                          ("reporting", spark.read.parquet(out.reporting))):
        per_file = written.groupBy(F.col("_metadata.file_path")).agg(F.count("*").alias("n"))
        described.append(per_file.agg(F.lit(name).alias("output_name"), F.count("*").alias("data_files"), F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
                                      F.coalesce(F.max("n"), F.lit(0)).alias("fullest_file_rows")))
    return described[0].unionByName(described[1]).unionByName(described[2])
