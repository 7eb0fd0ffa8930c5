"""Streaming queries over a folder of input tables.

Each function streams ``raw_accounts`` of the folder through one of the
streaming jobs until everything available is consumed (an available-now
trigger), then returns what the sink holds.  Sinks and checkpoints go to a
fresh folder under the session's shared checkpoint directory.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loanbook.plans import jobs
from loanbook.sources.readers import V1_CODE_TABLES, V2_CODE_TABLES, TableFolder
from loanbook.sources.workspace import new_work_dir
from loanbook.streaming import jobs as S
from loanbook.streaming.undelivered import UndeliveredAlerts, undelivered_stream


def _raw(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    schema = TableFolder(folder).raw_accounts(spark).schema
    return S.raw_stream(spark, S.table_glob(folder, "raw_accounts"), schema, max_files_per_trigger)


def streaming_staging_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Stream raw rows into the v2 staging sink; return the sink's rows."""
    root = new_work_dir(spark, "stream-staging-v2")
    sink = os.path.join(root, "staging")
    raw = _raw(spark, folder)
    S.staging_stream_v2(raw, sink, os.path.join(root, "checkpoint")).awaitTermination()
    schema = jobs.build_v2(TableFolder(folder).raw_accounts(spark), *_v2_static(spark, folder)).staging.schema
    return S.read_batches(spark, sink, schema)


def _v2_static(spark: SparkSession, folder: str):
    t = TableFolder(folder)
    return t.supplement(spark), t.code_tables(spark, V2_CODE_TABLES)


def streaming_report_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Stream raw rows through the v2 job; return the reporting sink's rows."""
    root = new_work_dir(spark, "stream-report-v2")
    supplement, lookups = _v2_static(spark, folder)
    out = {n: os.path.join(root, n) for n in ("staging", "exceptions", "reporting")}
    S.report_stream_v2(_raw(spark, folder), supplement, lookups, out["staging"], out["exceptions"],
                       out["reporting"], os.path.join(root, "checkpoint")).awaitTermination()
    schema = jobs.build_v2(TableFolder(folder).raw_accounts(spark), supplement, lookups).report.schema
    return S.read_batches(spark, out["reporting"], schema)


def streaming_report_v1(spark: SparkSession, folder: str) -> DataFrame:
    """Stream raw rows through the v1 job; return the reporting sink's rows."""
    root = new_work_dir(spark, "stream-report-v1")
    lookups = TableFolder(folder).code_tables(spark, V1_CODE_TABLES)
    staging, reporting = os.path.join(root, "staging"), os.path.join(root, "reporting")
    S.report_stream_v1(_raw(spark, folder), lookups, staging, reporting,
                       os.path.join(root, "checkpoint")).awaitTermination()
    schema = jobs.build_v1(TableFolder(folder).raw_accounts(spark), lookups).report.schema
    return S.read_batches(spark, reporting, schema)


def streaming_routing_counts_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Running routing counts per snapshot date and case; return the sink."""
    root = new_work_dir(spark, "stream-routing-v2")
    sink = os.path.join(root, "counts")
    S.routing_counts_stream_v2(_raw(spark, folder), sink, os.path.join(root, "checkpoint")).awaitTermination()
    return spark.read.parquet(sink).select("INFORMATION_DATE", "routing_case", "row_count")


def streaming_customer_exposure_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Customer exposure kept current from the stream; return the exposure table."""
    root = new_work_dir(spark, "stream-exposure-v2")
    table = S.CustomerExposureTable(spark, os.path.join(root, "table"))
    S.customer_exposure_stream_v2(_raw(spark, folder), table, os.path.join(root, "checkpoint")).awaitTermination()
    return table.exposure()


def streaming_exception_alerts_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Exception alerts emitted from the stream; return every emitted alert."""
    root = new_work_dir(spark, "stream-alerts-v2")
    sink = os.path.join(root, "alerts")
    S.exception_alerts_stream_v2(_raw(spark, folder), sink, os.path.join(root, "checkpoint")).awaitTermination()
    return spark.read.parquet(sink).select(*S.ALERT_COLUMNS)


def streaming_undelivered_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for running accounts missing on the next snapshot date, kept from the stream; return the open ones."""
    root = new_work_dir(spark, "stream-undelivered")
    alerts = UndeliveredAlerts(spark, root)
    undelivered_stream(_raw(spark, folder), alerts, os.path.join(root, "checkpoint")).awaitTermination()
    return alerts.report()
