"""Enrichment joins: the account supplement and the code tables.

Every join is a left outer equi-join: an unmatched row keeps NULL payload,
a NULL key never matches, and a repeated right-side key multiplies rows.

No join is hinted.  Spark broadcasts the code tables because their files are
small.  The supplement grows with the portfolio: adaptive query execution
broadcasts it only when it turns out to be small, and otherwise keeps the
sort-merge join, whose skewed partitions it can split.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions import columns as C

# Column name that code tables use for their system of origin; never reported.
SOURCE_COLUMN = "source"


@dataclass(frozen=True)
class KeyPart:
    """One equality of a join: a left column against a right column.

    ``right_rule`` turns the right column into a comparable value (for
    example reading text as an integer); ``None`` compares the text as is.
    """

    left_column: str
    right_column: str
    right_rule: Callable[[Column], Column] | None = None


@dataclass(frozen=True)
class LookupJoin:
    """A left join against one code table."""

    name: str
    keys: tuple[KeyPart, ...]
    payload: tuple[str, ...] | None = None  # None: every non-key, non-Source column


def _find(df: DataFrame, name: str) -> str:
    for f in df.columns:
        if f.lower() == name.lower():
            return f
    raise ValueError(f"column {name} not found among {df.columns}")


def payload_columns(lookup: DataFrame, spec: LookupJoin) -> list[str]:
    """Columns a code table adds to the report."""
    if spec.payload is not None:
        return [_find(lookup, c) for c in spec.payload]
    keys = {k.right_column.lower() for k in spec.keys}
    return [c for c in lookup.columns if c.lower() not in keys and c.lower() != SOURCE_COLUMN]


def prepared_lookup(lookup: DataFrame, spec: LookupJoin) -> tuple[DataFrame, list[str]]:
    """The code table reduced to normalised keys (``__k0``...) and payload."""
    key_cols = []
    for i, k in enumerate(spec.keys):
        c = F.col(_find(lookup, k.right_column))
        key_cols.append((k.right_rule(c) if k.right_rule else c).alias(f"__k{i}"))
    payload = payload_columns(lookup, spec)
    return lookup.select(*key_cols, *[F.col(p) for p in payload]), payload


def lookup_join(df: DataFrame, lookup: DataFrame, spec: LookupJoin) -> DataFrame:
    """Left-join ``df`` with one code table and keep its payload columns only."""
    right, payload = prepared_lookup(lookup, spec)
    clash = [p for p in payload if p.lower() in {c.lower() for c in df.columns}]
    if clash:
        raise ValueError(f"code table {spec.name} would add columns that already exist: {clash}")
    cond = None
    for i, k in enumerate(spec.keys):
        eq = df[k.left_column] == right[f"__k{i}"]
        cond = eq if cond is None else cond & eq
    joined = df.join(right, cond, "left")
    return joined.select(*[df[c] for c in df.columns], *[right[p] for p in payload])


def join_supplement(clean: DataFrame, supplement: DataFrame, key: str = "DM9_ACCOUNT_NUMBER") -> DataFrame:
    """Attach the supplement by exact account-number text; its key is dropped."""
    key = _find(supplement, key)
    payload = [c for c in supplement.columns if c != key]
    joined = clean.join(supplement, clean["ACCOUNT_NUMBER"] == supplement[key], "left")
    return joined.select(*[clean[c] for c in clean.columns], *[supplement[c] for c in payload])


def _int_rule(c: Column) -> Column:
    return C.lenient_int(c)


# The four v2 code-table joins, in the order applied.
V2_LOOKUPS = (
    LookupJoin(
        "v2_account_status",
        (KeyPart("SOURCE_ACCOUNT_STATUS_CODE", "SOURCE_ACCOUNT_STATUS_CODE"),),
    ),
    LookupJoin(
        "v2_account_type",
        (
            KeyPart("SOURCE_ACCOUNT_TYPE_CODE", "SOURCE_ACCOUNT_TYPE_CODE"),
            KeyPart("FINANCE_TYPE", "FINANCE_TYPE", _int_rule),
        ),
    ),
    LookupJoin(
        "v2_source_status",
        (KeyPart("SOURCE_ACCOUNT_STATUS_CODE", "SOURCE_ACCOUNT_STATUS_CODE"),),
    ),
    LookupJoin(
        "v2_product",
        (
            KeyPart("SOURCE_ACCOUNT_TYPE_CODE", "SOURCE_ACCOUNT_TYPE_CODE"),
            KeyPart("FINANCE_TYPE", "FINTD121", _int_rule),
            KeyPart("PRODUCT_CODE", "PRODUCT_CODE"),
        ),
    ),
)

# The four v1 code-table joins; the third is keyed by the status group the first adds.
V1_LOOKUPS = (
    LookupJoin(
        "v1_account_status",
        (KeyPart("SOURCE_ACCOUNT_STATUS_CODE", "IF_ACCOUNT_STATUS_CODE"),),
    ),
    LookupJoin(
        "v1_account_type",
        (KeyPart("SOURCE_ACCOUNT_TYPE_CODE", "IF_ACCOUNT_TYPE_CODE_SOURCE"),),
    ),
    LookupJoin(
        "v1_source_status",
        (KeyPart("ACCOUNT_STATUS_CODE", "IF_ACCOUNT_STATUS_CODE"),),
    ),
    LookupJoin(
        "v1_product",
        (
            KeyPart("SOURCE_ACCOUNT_TYPE_CODE", "ACTPD121"),
            KeyPart("FINANCE_TYPE", "FINTD121"),
            KeyPart("FLEXI_LOAN_FLAG", "FLIND121"),
        ),
    ),
)


def enrich(df: DataFrame, lookups: dict[str, DataFrame], specs, source_tag: str = C.DEFAULT_SOURCE_TAG) -> DataFrame:
    """Apply the code-table joins in order, then tag every row's SOURCE_CODE."""
    for spec in specs:
        df = lookup_join(df, lookups[spec.name], spec)
    return df.withColumn("SOURCE_CODE", F.lit(source_tag))
