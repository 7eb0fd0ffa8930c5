"""Routing of standardised v2 rows into exception, reporting and quarantine.

The exception and reporting rules are not complements: a row can reach
neither output (excluded status with a real date, other status with the
sentinel date, or a NULL status or open date).  The helpers here name every
case so that the gap can be counted and quarantined instead of silently lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions import columns as C

STATUS = "SOURCE_ACCOUNT_STATUS_CODE"
OPEN_DATE = "OPEN_DATE"

# Routing cases, in the order in which they are tested.
ROUTING_CASES = ("null_status_or_date", "exception", "clean", "excluded_real_date", "other_sentinel")

# Reasons a row is quarantined, in the order in which they are tested.
UNROUTED_REASONS = (
    "null_status", "null_open_date", "excluded_status_real_date", "other_status_sentinel_date",
)


def exception_condition(status: Column | None = None, open_date: Column | None = None) -> Column:
    """Excluded status and the sentinel open date."""
    status = F.col(STATUS) if status is None else status
    open_date = F.col(OPEN_DATE) if open_date is None else open_date
    return C.is_excluded_status(status) & C.is_sentinel_open_date(open_date)


def clean_condition(status: Column | None = None, open_date: Column | None = None) -> Column:
    """Present, non-excluded status and a real open date."""
    status = F.col(STATUS) if status is None else status
    open_date = F.col(OPEN_DATE) if open_date is None else open_date
    return status.isNotNull() & ~C.is_excluded_status(status) & C.is_real_open_date(open_date)


def excluded_status_condition() -> Column:
    return C.is_excluded_status(F.col(STATUS))


def included_status_condition() -> Column:
    return F.col(STATUS).isNotNull() & ~C.is_excluded_status(F.col(STATUS))


def real_open_date_condition() -> Column:
    return C.is_real_open_date(F.col(OPEN_DATE))


def filter_exceptions(staged: DataFrame) -> DataFrame:
    """Rows for the exception extract."""
    return staged.filter(exception_condition())


def filter_clean(staged: DataFrame) -> DataFrame:
    """Reportable rows."""
    return staged.filter(clean_condition())


def routing_case(status: Column | None = None, open_date: Column | None = None) -> Column:
    """Name of the routing case of a row; the first case that applies wins."""
    status = F.col(STATUS) if status is None else status
    open_date = F.col(OPEN_DATE) if open_date is None else open_date
    excluded = C.is_excluded_status(status)
    sentinel = C.is_sentinel_open_date(open_date)
    return (
        F.when(status.isNull() | open_date.isNull(), F.lit("null_status_or_date"))
        .when(excluded & sentinel, F.lit("exception"))
        .when(~excluded & ~sentinel, F.lit("clean"))
        .when(excluded, F.lit("excluded_real_date"))
        .otherwise(F.lit("other_sentinel"))
    )


def unrouted_reason() -> Column:
    """Why a row reaches neither output; NULL for routed rows."""
    status, open_date = F.col(STATUS), F.col(OPEN_DATE)
    excluded = C.is_excluded_status(status)
    sentinel = C.is_sentinel_open_date(open_date)
    return (
        F.when(status.isNull(), F.lit("null_status"))
        .when(open_date.isNull(), F.lit("null_open_date"))
        .when(excluded & ~sentinel, F.lit("excluded_status_real_date"))
        .when(~excluded & sentinel, F.lit("other_status_sentinel_date"))
    )


def unrouted_rows(staged: DataFrame) -> DataFrame:
    """Rows in neither output, each with UNROUTED_REASON."""
    return staged.withColumn("UNROUTED_REASON", unrouted_reason()).filter(F.col("UNROUTED_REASON").isNotNull())
