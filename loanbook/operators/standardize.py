"""Standardise raw account snapshot rows into the staging record.

Both versions are a single ``select`` over the raw snapshot, so Catalyst
prunes the Parquet scan to the columns used and keeps the projection in one
code-generated stage.  Raw column names are resolved ignoring case, as the
snapshot is delivered with mixed-case names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StringType

from loanbook.functions import columns as C

# Raw columns read by each standardisation version (lower case).
V2_RAW_COLUMNS = (
    "acnod121", "acstd121", "actpd121", "fintd121", "capod121", "scpod121",
    "baldd121", "intod121", "sinod121", "clcad121", "clcnd121", "siald121",
    "efdcd121", "dtscd121", "dtlid121", "enceladus_info_date",
)
V1_RAW_COLUMNS = (
    "acnod121", "acstd121", "actpd121", "fintd121", "flind121", "capod121",
    "scpod121", "baldd121", "clcad121", "clcnd121", "siald121", "efdcd121",
    "dtscd121", "dtlid121", "enceladus_info_date",
)

# Output columns of the 19-column v2 staging record, in order.
V2_STAGING_COLUMNS = (
    "FINANCE_TYPE", "ACCOUNT_BALANCE", "ACCOUNT_NUMBER", "SOURCE_ACCOUNT_STATUS_CODE",
    "SOURCE_ACCOUNT_TYPE_CODE", "CLOSED_DATE", "CIF_CUSTOMER_KEY", "INFORMATION_DATE",
    "OPEN_DATE", "SITE_CODE", "CAPITAL_OUSTANDING", "SUPPLEMENTRY_CAPITAL_OUTSTANDING",
    "BALANCE_DUE", "INTEREST_OUSTANDING", "SUPPLEMENTARY_INTEREST_OUTSTANDING",
    "EXPIRY_DATE", "PRE_PAYMENT_AMOUNT", "PRODUCT_CODE", "PRODUCT_SUB_STATUS",
)

# Output columns of the 15-column v1 staging record, in order.
V1_STAGING_COLUMNS = (
    "FINANCE_TYPE", "FLEXI_LOAN_FLAG", "ACCOUNT_BALANCE", "ACCOUNT_NUMBER",
    "SOURCE_ACCOUNT_STATUS_CODE", "SOURCE_ACCOUNT_TYPE_CODE", "CLOSED_DATE", "CUSTOMER_KEY",
    "INFORMATION_DATE", "OPEN_DATE", "SITE_CODE", "INITIAL_INTEREST",
    "SUPPL_CAPITAL_OUTSTANDING", "BALANCE_DUE", "CONTRACT_TERM_CLOSE_DATE",
)


class MissingColumnError(ValueError):
    """The raw snapshot lacks a column that the chosen version reads."""


class _Raw:
    """Case-insensitive access to raw columns and their types."""

    def __init__(self, df: DataFrame):
        self.df = df
        self.fields = {f.name.lower(): f for f in df.schema.fields}

    def col(self, name: str) -> Column:
        return self.df[self.fields[name].name]

    def dtype(self, name: str) -> DataType:
        return self.fields[name].dataType

    def require(self, names, version: str) -> None:
        missing = [n for n in names if n not in self.fields]
        if missing:
            raise MissingColumnError(
                f"raw snapshot lacks column(s) {', '.join(missing)} needed by the {version} standardisation"
            )


def _amount(raw: _Raw, name: str, parts: int = 1) -> Column:
    """A raw amount usable in a sum of ``parts`` amounts.

    Text is read as a double.  A decimal so wide that adding ``parts`` of
    them would exceed 38 digits is narrowed first (keeping its scale), since
    Spark would otherwise drop decimals from the sum to make room.
    """
    dtype = raw.dtype(name)
    if isinstance(dtype, StringType):
        return raw.col(name).try_cast("double")
    if isinstance(dtype, DecimalType) and dtype.precision + parts - 1 > 38:
        precision = 38 - (parts - 1)
        return raw.col(name).try_cast(DecimalType(precision, min(dtype.scale, precision)))
    return raw.col(name)


def _day(raw: _Raw, name: str) -> Column:
    return C.calendar_date(raw.col(name), raw.dtype(name))


def standardize_v2(df: DataFrame) -> DataFrame:
    """The 19-column v2 staging record, one row per raw row, unfiltered."""
    return df.select(*v2_columns(df))


def standardize_v1(df: DataFrame) -> DataFrame:
    """The 15-column v1 staging record: codes as text with no null fill."""
    return df.select(*v1_columns(df))


def v2_column(df: DataFrame, name: str) -> Column:
    """One named column of the v2 staging record, over the raw snapshot."""
    return dict(zip(V2_STAGING_COLUMNS, v2_columns(df)))[name]


def v1_column(df: DataFrame, name: str) -> Column:
    """One named column of the v1 staging record, over the raw snapshot."""
    return dict(zip(V1_STAGING_COLUMNS, v1_columns(df)))[name]


def v2_columns(df: DataFrame) -> list[Column]:
    """The v2 staging columns, in order, as expressions over the raw snapshot."""
    raw = _Raw(df)
    raw.require(V2_RAW_COLUMNS, "v2")
    status_type = raw.dtype("acstd121")
    type_text = C.as_text(raw.col("actpd121"))
    return [
        F.coalesce(C.lenient_int(raw.col("fintd121"), raw.dtype("fintd121")), F.lit(0)).alias("FINANCE_TYPE"),
        C.exact_sum(*[_amount(raw, n, 5) for n in ("capod121", "scpod121", "baldd121", "intod121", "sinod121")]).alias(
            "ACCOUNT_BALANCE"
        ),
        C.fixed_width_number(raw.col("acnod121"), C.V2_ACCOUNT_NUMBER_WIDTH).alias("ACCOUNT_NUMBER"),
        C.as_text(raw.col("acstd121")).alias("SOURCE_ACCOUNT_STATUS_CODE"),
        type_text.alias("SOURCE_ACCOUNT_TYPE_CODE"),
        C.closed_date(raw.col("acstd121"), status_type, C.V2_CLOSED_STATUS_CODES, _day(raw, "dtscd121")).alias(
            "CLOSED_DATE"
        ),
        C.customer_key(raw.col("clcad121"), raw.col("clcnd121")).alias("CIF_CUSTOMER_KEY"),
        _day(raw, "enceladus_info_date").alias("INFORMATION_DATE"),
        _day(raw, "efdcd121").alias("OPEN_DATE"),
        C.as_text(raw.col("siald121")).alias("SITE_CODE"),
        C.money(raw.col("capod121"), 38, 10).alias("CAPITAL_OUSTANDING"),
        C.money(raw.col("scpod121"), 38, 10).alias("SUPPLEMENTRY_CAPITAL_OUTSTANDING"),
        C.money(raw.col("baldd121"), 38, 10).alias("BALANCE_DUE"),
        C.money(raw.col("intod121"), 38, 10).alias("INTEREST_OUSTANDING"),
        C.money(raw.col("sinod121"), 38, 10).alias("SUPPLEMENTARY_INTEREST_OUTSTANDING"),
        _day(raw, "dtlid121").alias("EXPIRY_DATE"),
        F.lit(None).cast(DecimalType(38, 10)).alias("PRE_PAYMENT_AMOUNT"),
        F.lit(C.LOAN_PRODUCT_CODE).alias("PRODUCT_CODE"),
        F.lit(None).cast(StringType()).alias("PRODUCT_SUB_STATUS"),
    ]


def v1_columns(df: DataFrame) -> list[Column]:
    """The v1 staging columns, in order, as expressions over the raw snapshot."""
    raw = _Raw(df)
    raw.require(V1_RAW_COLUMNS, "v1")
    status_type = raw.dtype("acstd121")
    return [
        C.as_text(raw.col("fintd121")).alias("FINANCE_TYPE"),
        C.as_text(raw.col("flind121")).alias("FLEXI_LOAN_FLAG"),
        C.money(C.exact_sum(*[_amount(raw, n, 3) for n in ("capod121", "scpod121", "baldd121")]), 15, 2).alias(
            "ACCOUNT_BALANCE"
        ),
        C.fixed_width_number(raw.col("acnod121"), C.V1_ACCOUNT_NUMBER_WIDTH).alias("ACCOUNT_NUMBER"),
        C.as_text(raw.col("acstd121")).alias("SOURCE_ACCOUNT_STATUS_CODE"),
        C.as_text(raw.col("actpd121")).alias("SOURCE_ACCOUNT_TYPE_CODE"),
        F.when(
            C.numeric_equals(raw.col("acstd121"), status_type, C.V1_CLOSED_STATUS_CODE), _day(raw, "dtscd121")
        ).alias("CLOSED_DATE"),
        C.customer_key(raw.col("clcad121"), raw.col("clcnd121")).alias("CUSTOMER_KEY"),
        _day(raw, "enceladus_info_date").alias("INFORMATION_DATE"),
        _day(raw, "efdcd121").alias("OPEN_DATE"),
        C.as_text(raw.col("siald121")).alias("SITE_CODE"),
        C.money(raw.col("capod121"), 15, 2).alias("INITIAL_INTEREST"),
        C.money(raw.col("scpod121"), 15, 2).alias("SUPPL_CAPITAL_OUTSTANDING"),
        C.money(raw.col("baldd121"), 15, 2).alias("BALANCE_DUE"),
        _day(raw, "dtlid121").alias("CONTRACT_TERM_CLOSE_DATE"),
    ]
