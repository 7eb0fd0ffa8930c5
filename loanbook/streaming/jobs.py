"""Structured Streaming versions of the jobs.

The raw snapshot is read as a file stream (new files are new arrivals) with
the declared raw schema.  Progress lives in each query's checkpoint, so a
restarted query neither loses nor repeats input.  Outputs are made
exactly-once in one of three ways:

* append-only outputs use the Parquet file sink, whose commit log ignores
  the output of an interrupted batch;
* multi-output batches (staging, exceptions and report together) use
  ``foreachBatch`` and write each micro-batch into its own ``batch=<id>``
  folder with overwrite, so a batch replayed after a failure replaces its
  own output;
* keyed, updated-in-place outputs commit each micro-batch as a generation
  tagged with the batch id (``GenerationTable``), and skip a batch whose tag
  is already committed.

Late rows are ordinary rows here: nothing is aggregated by event time, so
no watermark exists that could drop them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loanbook.operators import routing as R
from loanbook.operators.standardize import standardize_v2
from loanbook.plans import jobs
from loanbook.sources.generations import GenerationTable, key_values

DATE = "INFORMATION_DATE"

# Columns of an exception alert.
ALERT_COLUMNS = ("ACCOUNT_NUMBER", "INFORMATION_DATE", "SOURCE_ACCOUNT_STATUS_CODE", "OPEN_DATE",
                 "CIF_CUSTOMER_KEY", "SITE_CODE")


def table_glob(folder: str, table: str) -> str:
    """A stream source path that matches exactly one table file of ``folder``."""
    return os.path.join(folder, "{" + f"{table}.parquet" + "}")


def raw_stream(spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None = None,
               ) -> DataFrame:
    """The raw snapshot as a stream of arriving files, with the declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _start(writer, checkpoint: str, available_now: bool = True, path: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path) if path else writer.start()


def staging_stream_v2(raw: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every arriving raw row, standardised, to a Parquet staging sink."""
    return _start(standardize_v2(raw).writeStream.format("parquet").outputMode("append"), checkpoint,
                  available_now, sink)


def exception_alerts_stream_v2(raw: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                               ) -> StreamingQuery:
    """Emit each arriving exception row once to an append-only alert sink."""
    alerts = R.filter_exceptions(standardize_v2(raw)).select(*ALERT_COLUMNS)
    return _start(alerts.writeStream.format("parquet").outputMode("append"), checkpoint, available_now, sink)


def batch_folder(sink: str, batch_id: int) -> str:
    return os.path.join(sink, f"batch={batch_id}")


def report_stream_v2(raw: DataFrame, supplement: DataFrame, lookups: dict[str, DataFrame], staging: str,
                     exceptions: str, reporting: str, checkpoint: str, available_now: bool = True,
                     ) -> StreamingQuery:
    """Standardise, route and enrich each micro-batch; write its three outputs.

    The supplement and the code tables are static for the run (stream-static
    left joins).  Each micro-batch is read once and reused for its outputs.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            plan = jobs.build_v2(batch, supplement, lookups)
            plan.staging.write.mode("overwrite").parquet(batch_folder(staging, batch_id))
            plan.exceptions.write.mode("overwrite").parquet(batch_folder(exceptions, batch_id))
            plan.report.write.mode("overwrite").parquet(batch_folder(reporting, batch_id))
        finally:
            batch.unpersist()

    return _start(raw.writeStream.foreachBatch(each), checkpoint, available_now)


def report_stream_v1(raw: DataFrame, lookups: dict[str, DataFrame], staging: str, reporting: str,
                     checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Standardise and enrich each micro-batch through the v1 code tables."""

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            plan = jobs.build_v1(batch, lookups)
            plan.staging.write.mode("overwrite").parquet(batch_folder(staging, batch_id))
            plan.report.write.mode("overwrite").parquet(batch_folder(reporting, batch_id))
        finally:
            batch.unpersist()

    return _start(raw.writeStream.foreachBatch(each), checkpoint, available_now)


def read_batches(spark: SparkSession, sink: str, schema: StructType) -> DataFrame:
    """Everything written to a per-batch sink, in ``schema`` column order."""
    return spark.read.schema(schema).parquet(sink).select(*schema.fieldNames())


def routing_counts_stream_v2(raw: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                             ) -> StreamingQuery:
    """Running row counts per snapshot date and routing case.

    The counts are a stateful streaming aggregation (state in the
    checkpoint).  Its groups are bounded by dates times five cases, so each
    trigger rewrites the whole small result in place.
    """
    staged = standardize_v2(raw)
    counts = staged.groupBy(DATE, R.routing_case().alias("routing_case")).agg(
        F.count(F.lit(1)).alias("row_count")
    )

    def each(result: DataFrame, batch_id: int) -> None:
        result.coalesce(1).write.mode("overwrite").parquet(sink)

    return _start(counts.writeStream.outputMode("complete").foreachBatch(each), checkpoint, available_now)


def latest_version_stream(raw: DataFrame, table, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain the latest published version per account and date as rows arrive.

    ``table`` is a ``RestatementTable``; each micro-batch is merged into it,
    and merging a replayed batch changes nothing.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch)

    return _start(raw.writeStream.foreachBatch(each), checkpoint, available_now)


class CustomerExposureTable:
    """Customer exposure per snapshot date, kept exact as clean rows arrive.

    Alongside the exposure it keeps per-account partials (rows and balance
    per customer, date and account).  A batch is folded into the partials of
    the dates it touches and the exposure of those dates is recomputed from
    them, so distinct accounts stay exact.  The hot fleet customer is spread
    over its accounts in the partials and aggregated map-side.
    """

    PARTIALS = "partials"
    EXPOSURE = "exposure"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = GenerationTable(spark, root, DATE)
        self.partials_schema = StructType.fromDDL(
            "CIF_CUSTOMER_KEY string, INFORMATION_DATE date, ACCOUNT_NUMBER string, rows bigint, "
            "balance decimal(38,2)"
        )
        self.exposure_schema = StructType.fromDDL(
            "CIF_CUSTOMER_KEY string, INFORMATION_DATE date, accounts bigint, row_count bigint, "
            "balance_total decimal(29,2)"
        )

    def apply(self, clean: DataFrame, tag: str) -> None:
        if tag in self.table.committed_tags():
            return
        keys = key_values(clean, DATE)
        if not keys:
            return
        new = clean.groupBy("CIF_CUSTOMER_KEY", DATE, "ACCOUNT_NUMBER").agg(
            F.count(F.lit(1)).alias("rows"), F.sum("ACCOUNT_BALANCE").cast("decimal(38,2)").alias("balance")
        )
        partials = self.table.read(self.PARTIALS, self.partials_schema, keys).unionByName(new)
        partials = partials.groupBy("CIF_CUSTOMER_KEY", DATE, "ACCOUNT_NUMBER").agg(
            F.sum("rows").cast("bigint").alias("rows"), F.sum("balance").cast("decimal(38,2)").alias("balance")
        )
        gen = self.table.new_generation()
        self.table.write(gen, self.PARTIALS, partials)
        written = self.spark.read.schema(self.partials_schema).parquet(self.table.part_path(gen, self.PARTIALS))
        exposure = written.groupBy("CIF_CUSTOMER_KEY", DATE).agg(
            F.count("ACCOUNT_NUMBER").alias("accounts"),
            F.sum("rows").cast("bigint").alias("row_count"),
            F.sum("balance").cast("decimal(29,2)").alias("balance_total"),
        )
        self.table.write(gen, self.EXPOSURE, exposure)
        self.table.commit(gen, keys, tag)

    def exposure(self) -> DataFrame:
        return self.table.read(self.EXPOSURE, self.exposure_schema)


def customer_exposure_stream_v2(raw: DataFrame, table: CustomerExposureTable, checkpoint: str,
                                available_now: bool = True) -> StreamingQuery:
    """Keep customer exposure per date current as raw rows stream in."""
    clean = R.filter_clean(standardize_v2(raw)).select("CIF_CUSTOMER_KEY", DATE, "ACCOUNT_NUMBER", "ACCOUNT_BALANCE")

    def each(batch: DataFrame, batch_id: int) -> None:
        table.apply(batch, f"batch-{batch_id}")

    return _start(clean.writeStream.foreachBatch(each), checkpoint, available_now)

