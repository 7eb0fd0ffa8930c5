"""Plain-SQL statements (DuckDB) of the data-quality queries, for comparison in tests."""

from loanbook.plans.history_sql import RAW_COLUMNS
from loanbook.plans.reporting_sql import (
    ACCOUNT_REPORT_V2_SQL,
    CLEAN_ACCOUNTS_V2_SQL,
    STAGING_V1_SQL,
    STAGING_V2_SQL,
)

_EXCLUDED = "('0','2','3','4','5','6','7','8')"

RAW_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count, "
    f"count(DISTINCT {c}) AS distinct_count FROM raw_accounts"
    for c in RAW_COLUMNS
)

ACCOUNT_NUMBER_COLLISIONS_V1_SQL = """
SELECT lpad(CAST(acnod121 AS VARCHAR), 16, '0') AS ACCOUNT_NUMBER, count(DISTINCT acnod121) AS source_accounts
FROM raw_accounts WHERE acnod121 IS NOT NULL GROUP BY 1 HAVING count(DISTINCT acnod121) >= 2
"""

BALANCE_NULL_CAUSES_V2_SQL = """
SELECT concat_ws(',', CASE WHEN capod121 IS NULL THEN 'capod121' END, CASE WHEN scpod121 IS NULL THEN 'scpod121' END,
                      CASE WHEN baldd121 IS NULL THEN 'baldd121' END, CASE WHEN intod121 IS NULL THEN 'intod121' END,
                      CASE WHEN sinod121 IS NULL THEN 'sinod121' END) AS null_components,
       count(*) AS row_count
FROM raw_accounts
WHERE capod121 IS NULL OR scpod121 IS NULL OR baldd121 IS NULL OR intod121 IS NULL OR sinod121 IS NULL
GROUP BY 1
"""

INVALID_OPEN_DATES_SQL = """
SELECT efdcd121, count(*) AS row_count FROM raw_accounts
WHERE efdcd121 IS NOT NULL AND TRY_CAST(efdcd121 AS TIMESTAMPTZ) IS NULL GROUP BY 1
"""

PROFILE_RECONCILIATION_V1_V2_SQL = f"""
WITH v2 AS (SELECT INFORMATION_DATE, ACCOUNT_BALANCE, CLOSED_DATE FROM ({STAGING_V2_SQL}) a),
v1 AS (SELECT INFORMATION_DATE, ACCOUNT_BALANCE, CLOSED_DATE FROM ({STAGING_V1_SQL}) b),
g2 AS (SELECT INFORMATION_DATE, count(*) AS rows, CAST(sum(ACCOUNT_BALANCE) AS DECIMAL(29,2)) AS bal,
              count(CLOSED_DATE) AS closed, count(*) - count(ACCOUNT_BALANCE) AS nulls FROM v2 GROUP BY 1),
g1 AS (SELECT INFORMATION_DATE, CAST(sum(ACCOUNT_BALANCE) AS DECIMAL(25,2)) AS bal,
              count(CLOSED_DATE) AS closed, count(*) - count(ACCOUNT_BALANCE) AS nulls FROM v1 GROUP BY 1)
SELECT g2.INFORMATION_DATE, g2.rows, g1.bal AS v1_balance_total, g2.bal AS v2_balance_total,
       g1.closed AS v1_closed_rows, g2.closed AS v2_closed_rows,
       g1.nulls AS v1_null_balance_rows, g2.nulls AS v2_null_balance_rows
FROM g2 JOIN g1 ON g2.INFORMATION_DATE IS NOT DISTINCT FROM g1.INFORMATION_DATE
"""

CUSTOMER_KEY_COLLISIONS_SQL = """
SELECT rpad(ltrim(clcad121, ' '), 7, ' ') || lpad(ltrim(clcnd121, ' '), 3, '0') AS CIF_CUSTOMER_KEY,
       count(DISTINCT ltrim(clcad121, ' ') || chr(1) || ltrim(clcnd121, ' ')) AS raw_variants,
       count(DISTINCT acnod121) AS account_count
FROM raw_accounts WHERE clcad121 IS NOT NULL AND clcnd121 IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT ltrim(clcad121, ' ') || chr(1) || ltrim(clcnd121, ' ')) >= 2
"""

# Routing case of a staged row, first match wins.
_CASE = f"""
CASE WHEN SOURCE_ACCOUNT_STATUS_CODE IS NULL OR OPEN_DATE IS NULL THEN 'null_status_or_date'
     WHEN SOURCE_ACCOUNT_STATUS_CODE IN {_EXCLUDED} AND OPEN_DATE = DATE '9999-01-01' THEN 'exception'
     WHEN SOURCE_ACCOUNT_STATUS_CODE NOT IN {_EXCLUDED} AND OPEN_DATE <> DATE '9999-01-01' THEN 'clean'
     WHEN SOURCE_ACCOUNT_STATUS_CODE IN {_EXCLUDED} THEN 'excluded_real_date'
     ELSE 'other_sentinel' END
"""

ROUTING_CASE_COUNTS_V2_SQL = f"""
SELECT c.routing_case, coalesce(n.row_count, 0) AS row_count
FROM (VALUES ('null_status_or_date'), ('exception'), ('clean'), ('excluded_real_date'), ('other_sentinel'))
     c(routing_case)
LEFT JOIN (SELECT {_CASE} AS routing_case, count(*) AS row_count FROM ({STAGING_V2_SQL}) s GROUP BY 1) n
  ON c.routing_case = n.routing_case
"""

UNROUTED_ROWS_V2_SQL = f"""
SELECT * FROM (
  SELECT *, CASE WHEN SOURCE_ACCOUNT_STATUS_CODE IS NULL THEN 'null_status'
                 WHEN OPEN_DATE IS NULL THEN 'null_open_date'
                 WHEN SOURCE_ACCOUNT_STATUS_CODE IN {_EXCLUDED} AND OPEN_DATE <> DATE '9999-01-01'
                   THEN 'excluded_status_real_date'
                 WHEN SOURCE_ACCOUNT_STATUS_CODE NOT IN {_EXCLUDED} AND OPEN_DATE = DATE '9999-01-01'
                   THEN 'other_status_sentinel_date' END AS UNROUTED_REASON
  FROM ({STAGING_V2_SQL}) s
) q WHERE UNROUTED_REASON IS NOT NULL
"""

SNAPSHOT_RECONCILIATION_V2_SQL = f"""
WITH s AS (
  SELECT INFORMATION_DATE, count(*) AS staged_rows,
         count(*) FILTER (WHERE {_CASE} = 'exception') AS exception_rows,
         count(*) FILTER (WHERE {_CASE} = 'clean') AS clean_rows
  FROM ({STAGING_V2_SQL}) x GROUP BY 1
), r AS (SELECT INFORMATION_DATE, count(*) AS report_rows FROM ({ACCOUNT_REPORT_V2_SQL}) y GROUP BY 1)
SELECT s.INFORMATION_DATE, staged_rows, exception_rows, clean_rows,
       staged_rows - exception_rows - clean_rows AS unrouted_rows, coalesce(report_rows, 0) AS report_rows
FROM s LEFT JOIN r ON s.INFORMATION_DATE IS NOT DISTINCT FROM r.INFORMATION_DATE
"""


def _as_int(c: str) -> str:
    return f"CAST(TRY_CAST(TRY_CAST(trim({c}) AS DECIMAL(38,10)) AS INTEGER) AS VARCHAR)"


# Code tables with their join keys as the joins compare them.
_JOIN_KEYS = {
    "v2_account_status": ["SOURCE_ACCOUNT_STATUS_CODE"],
    "v2_account_type": ["SOURCE_ACCOUNT_TYPE_CODE", _as_int("FINANCE_TYPE")],
    "v2_source_status": ["SOURCE_ACCOUNT_STATUS_CODE"],
    "v2_product": ["SOURCE_ACCOUNT_TYPE_CODE", _as_int("FINTD121"), "PRODUCT_CODE"],
    "v1_account_status": ["IF_ACCOUNT_STATUS_CODE"],
    "v1_account_type": ["IF_ACCOUNT_TYPE_CODE_SOURCE"],
    "v1_source_status": ["IF_ACCOUNT_STATUS_CODE"],
    "v1_product": ["ACTPD121", "FINTD121", "FLIND121"],
}

# The same key columns as plain text.
_TEXT_KEYS = {
    "v2_account_status": ["SOURCE_ACCOUNT_STATUS_CODE"],
    "v2_account_type": ["SOURCE_ACCOUNT_TYPE_CODE", "FINANCE_TYPE"],
    "v2_source_status": ["SOURCE_ACCOUNT_STATUS_CODE"],
    "v2_product": ["SOURCE_ACCOUNT_TYPE_CODE", "FINTD121", "PRODUCT_CODE"],
    "v1_account_status": ["IF_ACCOUNT_STATUS_CODE"],
    "v1_account_type": ["IF_ACCOUNT_TYPE_CODE_SOURCE"],
    "v1_source_status": ["IF_ACCOUNT_STATUS_CODE"],
    "v1_product": ["ACTPD121", "FINTD121", "FLIND121"],
}

_BAR = " || '|' || "

LOOKUP_KEY_DUPLICATES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS lookup_table, {_BAR.join(k)} AS key_value, count(*) AS occurrences "
    f"FROM {t} WHERE {' AND '.join(f'{c} IS NOT NULL' for c in k)} GROUP BY 2 HAVING count(*) >= 2"
    for t, k in _JOIN_KEYS.items()
)

CODE_TABLE_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS lookup_table, count(*) AS row_count,
       count(*) FILTER (WHERE {' OR '.join(f"{c} IS NULL OR {c} = ''" for c in k)}) AS null_key_rows,
       count(*) FILTER (WHERE {' OR '.join(f"regexp_matches({c}, '^\\s|\\s$')" for c in k)}) AS spaced_key_rows,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {t} GROUP BY {', '.join(k)}) g WHERE n >= 2)
         AS repeated_key_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) d) AS exact_repeat_rows
FROM {t}"""
    for t, k in _TEXT_KEYS.items()
)


def _misses(rows: str, table: str, left: list[str], right: list[str]) -> str:
    cond = " AND ".join(f"r.{lc} = {rc}" for lc, rc in zip(left, right))
    key = " || '|' || ".join(f"coalesce(CAST(r.{c} AS VARCHAR), '')" for c in left)
    return (
        f"SELECT '{table}' AS lookup_table, {key} AS key_value FROM ({rows}) r "
        f"WHERE NOT EXISTS (SELECT 1 FROM {table} WHERE {cond})"
    )


def _int_of(c: str) -> str:
    return f"TRY_CAST(TRY_CAST(trim({c}) AS DECIMAL(38,10)) AS INTEGER)"


LOOKUP_MISSES_V2_SQL = f"""
SELECT lookup_table, key_value, count(*) AS row_count FROM (
{_misses(CLEAN_ACCOUNTS_V2_SQL, "v2_account_status", ["SOURCE_ACCOUNT_STATUS_CODE"], ["SOURCE_ACCOUNT_STATUS_CODE"])}
UNION ALL
{_misses(CLEAN_ACCOUNTS_V2_SQL, "v2_account_type", ["SOURCE_ACCOUNT_TYPE_CODE", "FINANCE_TYPE"],
         ["SOURCE_ACCOUNT_TYPE_CODE", _int_of("FINANCE_TYPE")])}
UNION ALL
{_misses(CLEAN_ACCOUNTS_V2_SQL, "v2_source_status", ["SOURCE_ACCOUNT_STATUS_CODE"], ["SOURCE_ACCOUNT_STATUS_CODE"])}
UNION ALL
{_misses(CLEAN_ACCOUNTS_V2_SQL, "v2_product", ["SOURCE_ACCOUNT_TYPE_CODE", "FINANCE_TYPE", "PRODUCT_CODE"],
         ["SOURCE_ACCOUNT_TYPE_CODE", _int_of("FINTD121"), "PRODUCT_CODE"])}
) m GROUP BY 1, 2
"""

_V1_AFTER_STATUS = f"""
SELECT s.*, st.ACCOUNT_STATUS_CODE FROM ({STAGING_V1_SQL}) s
LEFT JOIN v1_account_status st ON s.SOURCE_ACCOUNT_STATUS_CODE = st.IF_ACCOUNT_STATUS_CODE
"""

LOOKUP_MISSES_V1_SQL = f"""
SELECT lookup_table, key_value, count(*) AS row_count FROM (
{_misses(STAGING_V1_SQL, "v1_account_status", ["SOURCE_ACCOUNT_STATUS_CODE"], ["IF_ACCOUNT_STATUS_CODE"])}
UNION ALL
{_misses(STAGING_V1_SQL, "v1_account_type", ["SOURCE_ACCOUNT_TYPE_CODE"], ["IF_ACCOUNT_TYPE_CODE_SOURCE"])}
UNION ALL
{_misses(_V1_AFTER_STATUS, "v1_source_status", ["ACCOUNT_STATUS_CODE"], ["IF_ACCOUNT_STATUS_CODE"])}
UNION ALL
{_misses(STAGING_V1_SQL, "v1_product", ["SOURCE_ACCOUNT_TYPE_CODE", "FINANCE_TYPE", "FLEXI_LOAN_FLAG"],
         ["ACTPD121", "FINTD121", "FLIND121"])}
) m GROUP BY 1, 2
"""

SUPPLEMENT_COVERAGE_V2_SQL = f"""
WITH c AS ({CLEAN_ACCOUNTS_V2_SQL}),
m AS (SELECT c.ACCOUNT_NUMBER, (SELECT count(*) FROM supplement s WHERE s.DM9_ACCOUNT_NUMBER = c.ACCOUNT_NUMBER) AS n
      FROM c)
SELECT count(*) AS clean_rows,
       count(*) FILTER (WHERE n >= 1) AS matched_rows,
       count(*) FILTER (WHERE n = 0) AS unmatched_rows,
       count(*) FILTER (WHERE n >= 2) AS multi_match_rows,
       (SELECT count(DISTINCT DM9_ACCOUNT_NUMBER) FROM supplement s
        WHERE s.DM9_ACCOUNT_NUMBER IS NOT NULL AND NOT EXISTS (
          SELECT 1 FROM ({STAGING_V2_SQL}) st WHERE st.ACCOUNT_NUMBER = s.DM9_ACCOUNT_NUMBER)) AS orphan_keys,
       (SELECT count(*) FROM supplement WHERE DM9_ACCOUNT_NUMBER IS NULL) AS null_key_rows,
       (SELECT count(*) FROM supplement WHERE DM9_ACCOUNT_NUMBER IS NOT NULL
          AND NOT regexp_full_match(DM9_ACCOUNT_NUMBER, '[0-9]{{25}}')) AS malformed_key_rows
FROM m
"""

REPORTING_FANOUT_V2_SQL = f"""
WITH c AS (SELECT ACCOUNT_NUMBER, INFORMATION_DATE, count(*) AS clean_rows FROM ({CLEAN_ACCOUNTS_V2_SQL}) x GROUP BY 1, 2),
r AS (SELECT ACCOUNT_NUMBER, INFORMATION_DATE, count(*) AS report_rows FROM ({ACCOUNT_REPORT_V2_SQL}) y GROUP BY 1, 2)
SELECT c.ACCOUNT_NUMBER, c.INFORMATION_DATE, clean_rows, report_rows
FROM c JOIN r ON c.ACCOUNT_NUMBER IS NOT DISTINCT FROM r.ACCOUNT_NUMBER
             AND c.INFORMATION_DATE IS NOT DISTINCT FROM r.INFORMATION_DATE
WHERE report_rows > clean_rows
"""
