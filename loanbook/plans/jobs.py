"""The two batch jobs: lazy plans and the runs that write them.

``build_v2``/``build_v1`` only declare DataFrames; ``run_v2``/``run_v1`` write
the outputs.  A v2 run scans the snapshot three times (exceptions, staging,
reporting) and runs the joins once: every audit count is observed on the
write that produces it instead of recomputed by a separate count.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from loanbook.functions.columns import DEFAULT_SOURCE_TAG
from loanbook.operators import enrich as E
from loanbook.operators import routing as R
from loanbook.operators.standardize import standardize_v1, standardize_v2
from loanbook.sources import sinks

# Count folders written inside the exceptions folder, one line ``[n]`` each.
SOURCE_COUNT_FOLDER = "_sourceCount"
EXCEPTION_COUNT_FOLDER = "_exceptionFileCount"
REPORTING_COUNT_FOLDER = "_ParquetCount"
CONTROL_FILE_FOLDER = "_controlFile"


class V2Plan:
    """The lazy v2 outputs over one set of inputs.

    The enriched report is declared on first use, so queries that need only
    staged or routed rows never look at the code tables.
    """

    def __init__(self, raw: DataFrame, supplement: DataFrame, lookups: dict[str, DataFrame],
                 source_tag: str = DEFAULT_SOURCE_TAG):
        self.staging = standardize_v2(raw)
        self.exceptions = R.filter_exceptions(self.staging)
        self.clean = R.filter_clean(self.staging)
        self.with_supplement = E.join_supplement(self.clean, supplement)
        self._lookups = lookups
        self._source_tag = source_tag

    @cached_property
    def report(self) -> DataFrame:
        return E.enrich(self.with_supplement, self._lookups, E.V2_LOOKUPS, self._source_tag)


class V1Plan:
    """The lazy v1 outputs: all rows staged, then enriched without filtering."""

    def __init__(self, raw: DataFrame, lookups: dict[str, DataFrame], source_tag: str = DEFAULT_SOURCE_TAG):
        self.staging = standardize_v1(raw)
        self._lookups = lookups
        self._source_tag = source_tag

    @cached_property
    def report(self) -> DataFrame:
        return E.enrich(self.staging, self._lookups, E.V1_LOOKUPS, self._source_tag)


@dataclass(frozen=True)
class RunCounts:
    staging: int
    exceptions: int | None
    reporting: int


def build_v2(raw: DataFrame, supplement: DataFrame, lookups: dict[str, DataFrame],
             source_tag: str = DEFAULT_SOURCE_TAG) -> V2Plan:
    """Declare every v2 output over the given inputs (nothing runs)."""
    return V2Plan(raw, supplement, lookups, source_tag)


def build_v1(raw: DataFrame, lookups: dict[str, DataFrame], source_tag: str = DEFAULT_SOURCE_TAG) -> V1Plan:
    """Declare the v1 outputs: all rows, enriched without filtering."""
    return V1Plan(raw, lookups, source_tag)


@dataclass(frozen=True)
class V2Outputs:
    staging: str
    exceptions: str
    reporting: str

    def count_folder(self, name: str) -> str:
        return os.path.join(self.exceptions, name)


def run_v2(spark: SparkSession, plan: V2Plan, out: V2Outputs, output_partitions: int | None = None,
           partition_by=None, inputs: dict[str, str] | None = None) -> RunCounts:
    """Write exceptions, staging and reporting, then the three count files.

    Exceptions are written first because replacing that folder removes the
    count folders inside it; counts are written last.  A rerun over the same
    folders replaces every output and leaves one copy of each count.
    """
    sinks.check_output_paths(
        {"staging": out.staging, "exceptions": out.exceptions, "reporting": out.reporting}, inputs
    )
    n_exc = sinks.write_csv(plan.exceptions, out.exceptions, output_partitions, partition_by)
    n_src = sinks.write_csv(plan.staging, out.staging, output_partitions, partition_by)
    n_rep = sinks.write_parquet(plan.report, out.reporting, output_partitions, partition_by)
    sinks.write_count_file(spark, out.count_folder(EXCEPTION_COUNT_FOLDER), n_exc)
    sinks.write_count_file(spark, out.count_folder(SOURCE_COUNT_FOLDER), n_src)
    sinks.write_count_file(spark, out.count_folder(REPORTING_COUNT_FOLDER), n_rep)
    return RunCounts(n_src, n_exc, n_rep)


@dataclass(frozen=True)
class V1Outputs:
    staging: str
    reporting: str


def run_v1(spark: SparkSession, plan: V1Plan, out: V1Outputs, output_partitions: int | None = None,
           partition_by=None, inputs: dict[str, str] | None = None) -> RunCounts:
    """Write v1 staging as CSV and the v1 report as Parquet."""
    sinks.check_output_paths({"staging": out.staging, "reporting": out.reporting}, inputs)
    n_src = sinks.write_csv(plan.staging, out.staging, output_partitions, partition_by)
    n_rep = sinks.write_parquet(plan.report, out.reporting, output_partitions, partition_by)
    return RunCounts(n_src, None, n_rep)
