"""Readers for the snapshot, the supplement and the code tables.

Paths are always arguments.  ``TableFolder`` maps table names to the files of
one folder that holds every input as ``<name>.parquet``; the jobs themselves
take explicit paths or DataFrames.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Code tables of each version, in the order their joins are applied.
V2_CODE_TABLES = ("v2_account_status", "v2_account_type", "v2_source_status", "v2_product")
V1_CODE_TABLES = ("v1_account_status", "v1_account_type", "v1_source_status", "v1_product")

# Text options that keep padded keys with their spaces in both directions.
CSV_TEXT_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_raw_accounts(spark: SparkSession, path: str) -> DataFrame:
    """The published account snapshot (Parquet)."""
    return spark.read.parquet(path)


def read_supplement(spark: SparkSession, path: str) -> DataFrame:
    """The account supplement (Parquet), keyed by padded account-number text."""
    return spark.read.parquet(path)


def read_code_table(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """A code table as all-text columns.

    Headered CSV is read with no type inference, so every column is text as
    delivered.  A Parquet copy of a code table is read and every column cast
    to text, which gives the same values.  ``fmt`` defaults from the suffix.
    """
    fmt = fmt or ("parquet" if path.rstrip("/").endswith(".parquet") else "csv")
    if fmt == "csv":
        return spark.read.options(**CSV_TEXT_OPTIONS).option("inferSchema", "false").csv(path)
    df = spark.read.parquet(path)
    return df.select(*[F.col(c).cast(StringType()).alias(c) for c in df.columns])


def read_text_table(spark: SparkSession, path: str) -> DataFrame:
    """A headered CSV output read back as text, with no type inference."""
    return spark.read.options(**CSV_TEXT_OPTIONS).option("inferSchema", "false").csv(path)


@dataclass(frozen=True)
class TableFolder:
    """A folder holding the input tables as ``<name>.parquet``."""

    root: str

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def raw_accounts(self, spark: SparkSession) -> DataFrame:
        return read_raw_accounts(spark, self.path("raw_accounts"))

    def supplement(self, spark: SparkSession) -> DataFrame:
        return read_supplement(spark, self.path("supplement"))

    def code_table(self, spark: SparkSession, name: str) -> DataFrame:
        return read_code_table(spark, self.path(name))

    def code_tables(self, spark: SparkSession, names) -> dict[str, DataFrame]:
        return {n: self.code_table(spark, n) for n in names}
