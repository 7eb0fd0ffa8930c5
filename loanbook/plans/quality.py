"""Data-quality, audit and reconciliation queries over the inputs and the v2/v1 jobs.

They explain where rows go (routing gaps, unmatched lookups, fan-out from
repeated keys) and what is wrong with the inputs (schema drift, repeated
deliveries, unreadable dates, colliding fixed-width keys) before or after a
run.  Each takes ``(spark, folder)`` like the reporting queries.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from loanbook.functions import columns as C
from loanbook.operators import enrich as E
from loanbook.operators import routing as R
from loanbook.operators import snapshots as SN
from loanbook.operators.aggregates import side_by_side
from loanbook.operators.standardize import V1_RAW_COLUMNS, V2_RAW_COLUMNS, v1_column, v2_column
from loanbook.plans.reporting import v1_plan, v2_plan
from loanbook.sources import sinks
from loanbook.sources.readers import V1_CODE_TABLES, V2_CODE_TABLES, TableFolder
from loanbook.sources.workspace import new_work_dir

DATE = "INFORMATION_DATE"

# Raw columns checked before a run: those the jobs read, plus the version.
REQUIRED_RAW_COLUMNS = (
    "acnod121", "acstd121", "actpd121", "fintd121", "flind121", "capod121", "scpod121", "baldd121",
    "intod121", "sinod121", "clcad121", "clcnd121", "siald121", "efdcd121", "dtscd121", "dtlid121",
    "enceladus_info_date", "enceladus_info_version",
)

# The five amounts of the v2 balance, in the order used to name NULL causes.
BALANCE_PARTS = ("capod121", "scpod121", "baldd121", "intod121", "sinod121")

# Join keys of every code table; True marks a part compared as an integer.
CODE_TABLE_KEYS = {
    "v2_account_status": (("SOURCE_ACCOUNT_STATUS_CODE", False),),
    "v2_account_type": (("SOURCE_ACCOUNT_TYPE_CODE", False), ("FINANCE_TYPE", True)),
    "v2_source_status": (("SOURCE_ACCOUNT_STATUS_CODE", False),),
    "v2_product": (("SOURCE_ACCOUNT_TYPE_CODE", False), ("FINTD121", True), ("PRODUCT_CODE", False)),
    "v1_account_status": (("IF_ACCOUNT_STATUS_CODE", False),),
    "v1_account_type": (("IF_ACCOUNT_TYPE_CODE_SOURCE", False),),
    "v1_source_status": (("IF_ACCOUNT_STATUS_CODE", False),),
    "v1_product": (("ACTPD121", False), ("FINTD121", False), ("FLIND121", False)),
}


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return TableFolder(folder).raw_accounts(spark)


def _col(df: DataFrame, name: str) -> Column:
    for c in df.columns:
        if c.lower() == name.lower():
            return F.col(f"`{c}`")
    raise ValueError(f"column {name} not found")


# ---------------------------------------------------------------- raw snapshot checks


def raw_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw column the jobs need: present or not, with its Spark type."""
    fields = {f.name.lower(): f.dataType.simpleString() for f in _raw(spark, folder).schema.fields}
    rows = []
    for name in REQUIRED_RAW_COLUMNS:
        used = "neither" if name == "enceladus_info_version" else ("v1" if name not in V2_RAW_COLUMNS else "both")
        rows.append((name, name in fields, fields.get(name), used))
    return spark.createDataFrame(rows, "column_name string, found boolean, found_type string, used_by string")


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, NULLs and exact distinct values of every raw column, from one scan.

    The columns are unpivoted to (column, value text) pairs, and the pairs
    are counted per value (map-side, so a value repeated across many rows
    is one partial count per task).  Per column, the counts add up to the
    rows, the count of the NULL value is the NULL count, and the number of
    non-NULL values is the distinct count.  Text of one column's type orders
    by value, so decimals compare by value and timestamps to the
    microsecond.  Every column gets a row, even for an empty snapshot.
    """
    raw = _raw(spark, folder)
    names = raw.columns
    stack_args = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in names)
    pairs = raw.selectExpr(f"stack({len(names)}, {stack_args}) AS (column_name, value)")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("__n"))
    per_column = per_value.groupBy("column_name").agg(
        F.sum("__n").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("__n")).otherwise(F.lit(0))).alias("null_count"),
        F.count("value").alias("distinct_count"),
    )
    columns = spark.createDataFrame([(c,) for c in names], "column_name string")
    return columns.join(per_column, "column_name", "left").select(
        "column_name",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "null_count", "distinct_count")],
    )


def duplicate_snapshot_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts delivered more than once for a snapshot date."""
    return SN.duplicate_groups(_raw(spark, folder))


def latest_version_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Latest published version per account and date, written partitioned by date."""
    raw = _raw(spark, folder)
    latest = SN.latest_version_rows(raw)
    snapshot = [c for c in raw.columns if c.lower() == SN.SNAPSHOT][0]
    path = os.path.join(new_work_dir(spark, "latest-version"), "snapshot")
    sinks.write_parquet(latest, path, partition_by=[snapshot], legacy_format=False)
    return spark.read.schema(raw.schema).parquet(path).select(*raw.columns)


def late_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Restated accounts and superseded rows per snapshot date."""
    return SN.restatement_summary(_raw(spark, folder)).select(
        "enceladus_info_date", "restated_accounts", "superseded_rows", "latest_rows"
    )


def account_number_collisions_v1(spark: SparkSession, folder: str) -> DataFrame:
    """v1 account numbers shared by several source accounts after cutting to 16."""
    raw = _raw(spark, folder)
    acc = _col(raw, "acnod121")
    keyed = raw.filter(acc.isNotNull()).select(
        C.fixed_width_number(acc, C.V1_ACCOUNT_NUMBER_WIDTH).alias("ACCOUNT_NUMBER"), acc.alias("acnod121")
    )
    out = keyed.groupBy("ACCOUNT_NUMBER").agg(F.count_distinct("acnod121").alias("source_accounts"))
    return out.filter(F.col("source_accounts") >= 2).select("ACCOUNT_NUMBER", F.col("source_accounts").cast("bigint"))


def balance_null_causes_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the five amounts are missing behind each NULL v2 balance."""
    raw = _raw(spark, folder)
    missing = [F.when(_col(raw, n).isNull(), F.lit(n)) for n in BALANCE_PARTS]
    any_null = F.lit(False)
    for n in BALANCE_PARTS:
        any_null = any_null | _col(raw, n).isNull()
    rows = raw.filter(any_null).select(F.concat_ws(",", *missing).alias("null_components"))
    return rows.groupBy("null_components").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def invalid_open_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Open-date texts present but unreadable as dates, with their frequency."""
    raw = _raw(spark, folder)
    text = _col(raw, "efdcd121")
    bad = raw.filter(text.isNotNull() & v2_column(raw, "OPEN_DATE").isNull()).select(text.alias("efdcd121"))
    return bad.groupBy("efdcd121").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def profile_reconciliation_v1_v2(spark: SparkSession, folder: str) -> DataFrame:
    """v1 against v2 standardisation per snapshot date, from one scan."""
    raw = _raw(spark, folder)
    both = raw.select(
        v2_column(raw, DATE).alias(DATE),
        v1_column(raw, "ACCOUNT_BALANCE").alias("v1_balance"),
        v2_column(raw, "ACCOUNT_BALANCE").alias("v2_balance"),
        v1_column(raw, "CLOSED_DATE").alias("v1_closed"),
        v2_column(raw, "CLOSED_DATE").alias("v2_closed"),
    )
    return both.groupBy(DATE).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum("v1_balance").cast("decimal(25,2)").alias("v1_balance_total"),
        F.sum("v2_balance").cast("decimal(29,2)").alias("v2_balance_total"),
        F.count("v1_closed").cast("bigint").alias("v1_closed_rows"),
        F.count("v2_closed").cast("bigint").alias("v2_closed_rows"),
        F.count_if(F.col("v1_balance").isNull()).cast("bigint").alias("v1_null_balance_rows"),
        F.count_if(F.col("v2_balance").isNull()).cast("bigint").alias("v2_null_balance_rows"),
    )


def customer_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Customer keys built from more than one distinct raw customer code."""
    raw = _raw(spark, folder)
    key = v2_column(raw, "CIF_CUSTOMER_KEY")
    rows = raw.select(
        key.alias("CIF_CUSTOMER_KEY"),
        F.ltrim(_col(raw, "clcad121")).alias("__name"),
        F.ltrim(_col(raw, "clcnd121")).alias("__number"),
        _col(raw, "acnod121").alias("__account"),
    ).filter(F.col("CIF_CUSTOMER_KEY").isNotNull())
    variants = rows.groupBy("CIF_CUSTOMER_KEY").agg(
        F.count_distinct("__name", "__number").alias("raw_variants"),
        F.count_distinct("__account").alias("account_count"),
    )
    return variants.filter(F.col("raw_variants") >= 2).select(
        "CIF_CUSTOMER_KEY", F.col("raw_variants").cast("bigint"), F.col("account_count").cast("bigint")
    )


# ---------------------------------------------------------------- routing


def routing_case_counts_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows per routing case; all five cases always appear."""
    staged = v2_plan(spark, folder).staging
    counts = staged.groupBy(R.routing_case().alias("routing_case")).agg(F.count(F.lit(1)).alias("__n"))
    cases = spark.createDataFrame([(c,) for c in R.ROUTING_CASES], "routing_case string")
    return cases.join(F.broadcast(counts), "routing_case", "left").select(
        "routing_case", F.coalesce("__n", F.lit(0)).cast("bigint").alias("row_count")
    )


def unrouted_rows_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rows reaching neither output, written with their reason."""
    rows = R.unrouted_rows(v2_plan(spark, folder).staging)
    path = os.path.join(new_work_dir(spark, "unrouted-v2"), "quarantine")
    sinks.write_parquet(rows, path, legacy_format=False)
    return spark.read.parquet(path)


def snapshot_reconciliation_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Staged, exception, clean, unrouted and report rows per snapshot date."""
    plan = v2_plan(spark, folder)
    routed = plan.staging.groupBy(DATE).agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.count_if(R.exception_condition()).alias("exception_rows"),
        F.count_if(R.clean_condition()).alias("clean_rows"),
    )
    reported = plan.report.groupBy(F.col(DATE).alias("__d")).agg(F.count(F.lit(1)).alias("report_rows"))
    joined = routed.join(reported, routed[DATE].eqNullSafe(reported["__d"]), "left")
    return joined.select(
        DATE,
        F.col("staged_rows").cast("bigint"),
        F.col("exception_rows").cast("bigint"),
        F.col("clean_rows").cast("bigint"),
        (F.col("staged_rows") - F.col("exception_rows") - F.col("clean_rows")).cast("bigint").alias("unrouted_rows"),
        F.coalesce("report_rows", F.lit(0)).cast("bigint").alias("report_rows"),
    )


# ---------------------------------------------------------------- code tables


def _code_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return TableFolder(folder).code_tables(spark, (*V2_CODE_TABLES, *V1_CODE_TABLES))


def lookup_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Code-table keys, as the joins compare them, held by two or more rows."""
    parts = []
    for name, table in _code_tables(spark, folder).items():
        keys = [C.lenient_int(_col(table, k)).cast(StringType()) if as_int else _col(table, k)
                for k, as_int in CODE_TABLE_KEYS[name]]
        complete = F.lit(True)
        for k in keys:
            complete = complete & k.isNotNull()
        parts.append(table.filter(complete).select(F.lit(name).alias("lookup_table"),
                                                   F.concat_ws("|", *keys).alias("key_value")))
    keys = parts[0]
    for p in parts[1:]:
        keys = keys.unionByName(p)
    counted = keys.groupBy("lookup_table", "key_value").agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.filter(F.col("occurrences") >= 2).select(
        "lookup_table", "key_value", F.col("occurrences").cast("bigint")
    )


def code_table_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Null, padded and repeated keys and exact repeated rows of each code table."""
    audits = []
    for name, table in _code_tables(spark, folder).items():
        keys = [_col(table, k) for k, _ in CODE_TABLE_KEYS[name]]
        null_key = F.lit(False)
        spaced = F.lit(False)
        for k in keys:
            null_key = null_key | k.isNull() | (k == F.lit(""))
            spaced = spaced | F.coalesce(k.rlike(r"^\s|\s$"), F.lit(False))
        key_names = [f"__k{i}" for i in range(len(keys))]
        per_key = table.select(*[k.alias(n) for k, n in zip(keys, key_names)]).groupBy(*key_names).agg(
            F.count(F.lit(1)).alias("__n")
        )
        repeated = per_key.agg(F.coalesce(F.sum(F.when(F.col("__n") >= 2, F.col("__n"))), F.lit(0)).alias("repeated"))
        totals = table.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(null_key).alias("null_key_rows"),
            F.count_if(spaced).alias("spaced_key_rows"),
        )
        distinct = table.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
        audits.append(
            side_by_side(totals, repeated, distinct).select(
                F.lit(name).alias("lookup_table"),
                F.col("row_count").cast("bigint"),
                F.col("null_key_rows").cast("bigint"),
                F.col("spaced_key_rows").cast("bigint"),
                F.col("repeated").cast("bigint").alias("repeated_key_rows"),
                (F.col("row_count") - F.col("distinct_rows")).cast("bigint").alias("exact_repeat_rows"),
            )
        )
    out = audits[0]
    for a in audits[1:]:
        out = out.unionByName(a)
    return out


def with_match_flag(df: DataFrame, lookup: DataFrame, spec: E.LookupJoin, flag: str) -> DataFrame:
    """``df`` with ``flag`` true when a row finds at least one code row.

    The code table is reduced to its distinct normalised keys first, so the
    join never multiplies rows.
    """
    right, _ = E.prepared_lookup(lookup, spec)
    key_names = [f"__k{i}" for i in range(len(spec.keys))]
    right = right.select(*key_names).dropna().distinct().withColumn(flag, F.lit(True))
    cond = None
    for i, k in enumerate(spec.keys):
        eq = df[k.left_column] == right[f"__k{i}"]
        cond = eq if cond is None else cond & eq
    joined = df.join(right, cond, "left")
    return joined.select(*[df[c] for c in df.columns], F.coalesce(right[flag], F.lit(False)).alias(flag))


def _misses(rows: DataFrame, lookups: dict[str, DataFrame], specs) -> DataFrame:
    """(lookup_table, key_value, rows) of the keys that miss each of ``specs``.

    Rows are counted per combination of keys first, so only the few distinct
    combinations go through the joins.
    """
    keys = dict.fromkeys(k.left_column for spec in specs for k in spec.keys)
    flagged = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"))
    for i, spec in enumerate(specs):
        flagged = with_match_flag(flagged, lookups[spec.name], spec, f"__hit{i}")
    entries = []
    for i, spec in enumerate(specs):
        text = [F.coalesce(F.col(k.left_column).cast(StringType()), F.lit("")) for k in spec.keys]
        entries.append(F.when(~F.col(f"__hit{i}"), F.struct(F.lit(spec.name).alias("lookup_table"),
                                                            F.concat_ws("|", *text).alias("key_value"))))
    exploded = flagged.select(F.explode(F.array(*entries)).alias("__m"), "__rows").filter(F.col("__m").isNotNull())
    return exploded.select("__m.lookup_table", "__m.key_value", "__rows")


def _count_misses(misses: DataFrame) -> DataFrame:
    return misses.groupBy("lookup_table", "key_value").agg(F.sum("__rows").cast("bigint").alias("row_count"))


def lookup_misses_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Reportable key values that find no row in each v2 code table."""
    clean = v2_plan(spark, folder).clean
    lookups = TableFolder(folder).code_tables(spark, V2_CODE_TABLES)
    return _count_misses(_misses(clean, lookups, E.V2_LOOKUPS))


def lookup_misses_v1(spark: SparkSession, folder: str) -> DataFrame:
    """Staged key values that find no row in each v1 code table.

    The source-status join is keyed by the status group that the
    account-status join adds, so it is judged over the rows after that join.
    """
    staging = v1_plan(spark, folder).staging
    lookups = TableFolder(folder).code_tables(spark, V1_CODE_TABLES)
    status, kind, group, product = E.V1_LOOKUPS
    direct = _misses(staging, lookups, (status, kind, product))
    after_status = E.lookup_join(staging, lookups[status.name], status)
    chained = _misses(after_status, lookups, (group,))
    return _count_misses(direct.unionByName(chained))


def supplement_coverage_v2(spark: SparkSession, folder: str) -> DataFrame:
    """How the supplement covers reportable rows, and its orphan and malformed keys."""
    plan = v2_plan(spark, folder)
    supplement = TableFolder(folder).supplement(spark)
    key = _col(supplement, "DM9_ACCOUNT_NUMBER")
    per_key = supplement.filter(key.isNotNull()).groupBy(key.alias("__key")).agg(F.count(F.lit(1)).alias("__n"))
    matched = plan.clean.join(per_key, plan.clean["ACCOUNT_NUMBER"] == per_key["__key"], "left")
    coverage = matched.agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.count_if(F.col("__n") >= 1).alias("matched_rows"),
        F.count_if(F.col("__n") >= 2).alias("multi_match_rows"),
    )
    # Distinct first: repeats of an account across dates collapse map-side before the anti-join.
    staged_keys = plan.staging.select(F.col("ACCOUNT_NUMBER").alias("__acct")).filter(
        F.col("__acct").isNotNull()
    ).distinct()
    orphans = per_key.join(staged_keys, per_key["__key"] == staged_keys["__acct"], "left_anti").agg(
        F.count(F.lit(1)).alias("orphan_keys")
    )
    quality = supplement.agg(
        F.count_if(key.isNull()).alias("null_key_rows"),
        F.count_if(key.isNotNull() & ~key.rlike(r"^[0-9]{25}$")).alias("malformed_key_rows"),
    )
    return side_by_side(coverage, orphans, quality).select(
        F.col("clean_rows").cast("bigint"),
        F.col("matched_rows").cast("bigint"),
        (F.col("clean_rows") - F.col("matched_rows")).cast("bigint").alias("unmatched_rows"),
        F.col("multi_match_rows").cast("bigint"),
        F.col("orphan_keys").cast("bigint"),
        F.col("null_key_rows").cast("bigint"),
        F.col("malformed_key_rows").cast("bigint"),
    )


def reporting_fanout_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts and dates whose report rows outnumber their reportable rows."""
    plan = v2_plan(spark, folder)
    keys = ["ACCOUNT_NUMBER", DATE]
    clean = plan.clean.groupBy(*keys).agg(F.count(F.lit(1)).alias("clean_rows"))
    report = plan.report.groupBy(*[F.col(k).alias(f"__{k}") for k in keys]).agg(
        F.count(F.lit(1)).alias("report_rows")
    )
    cond = clean["ACCOUNT_NUMBER"].eqNullSafe(report["__ACCOUNT_NUMBER"]) & clean[DATE].eqNullSafe(report[f"__{DATE}"])
    joined = clean.join(report, cond, "inner")
    return joined.filter(F.col("report_rows") > F.col("clean_rows")).select(
        *keys, F.col("clean_rows").cast("bigint"), F.col("report_rows").cast("bigint")
    )
