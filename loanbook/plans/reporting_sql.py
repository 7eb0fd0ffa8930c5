"""Independent SQL statements of what the reporting queries return.

They are written for DuckDB over the input tables registered as views under
their table names, and serve as a second, plain-SQL statement of the rules
that the Spark queries implement.  The tests compare the two.
"""

# v2 staging record: one row per raw row.
STAGING_V2_SQL = """
SELECT
  coalesce(TRY_CAST(TRY_CAST(trim(CAST(fintd121 AS VARCHAR)) AS DECIMAL(38,10)) AS INTEGER), 0) AS FINANCE_TYPE,
  capod121 + scpod121 + baldd121 + intod121 + sinod121 AS ACCOUNT_BALANCE,
  lpad(CAST(acnod121 AS VARCHAR), 25, '0') AS ACCOUNT_NUMBER,
  CAST(acstd121 AS VARCHAR) AS SOURCE_ACCOUNT_STATUS_CODE,
  CAST(actpd121 AS VARCHAR) AS SOURCE_ACCOUNT_TYPE_CODE,
  CASE WHEN acstd121 IN (10, 97, 98, 99) THEN CAST(dtscd121 AS DATE) END AS CLOSED_DATE,
  rpad(ltrim(clcad121, ' '), 7, ' ') || lpad(ltrim(clcnd121, ' '), 3, '0') AS CIF_CUSTOMER_KEY,
  CAST(timezone('UTC', TRY_CAST(enceladus_info_date AS TIMESTAMPTZ)) AS DATE) AS INFORMATION_DATE,
  CAST(timezone('UTC', TRY_CAST(efdcd121 AS TIMESTAMPTZ)) AS DATE) AS OPEN_DATE,
  CAST(siald121 AS VARCHAR) AS SITE_CODE,
  CAST(capod121 AS DECIMAL(38,10)) AS CAPITAL_OUSTANDING,
  CAST(scpod121 AS DECIMAL(38,10)) AS SUPPLEMENTRY_CAPITAL_OUTSTANDING,
  CAST(baldd121 AS DECIMAL(38,10)) AS BALANCE_DUE,
  CAST(intod121 AS DECIMAL(38,10)) AS INTEREST_OUSTANDING,
  CAST(sinod121 AS DECIMAL(38,10)) AS SUPPLEMENTARY_INTEREST_OUTSTANDING,
  CAST(dtlid121 AS DATE) AS EXPIRY_DATE,
  CAST(NULL AS DECIMAL(38,10)) AS PRE_PAYMENT_AMOUNT,
  'LOAN' AS PRODUCT_CODE,
  CAST(NULL AS VARCHAR) AS PRODUCT_SUB_STATUS
FROM raw_accounts
"""

# Excluded status codes as an SQL list of text values.
_EXCLUDED = "('0','2','3','4','5','6','7','8')"

# Exception extract: excluded status and the sentinel open date.
EXCEPTIONS_V2_SQL = f"""
SELECT * FROM ({STAGING_V2_SQL}) s
WHERE SOURCE_ACCOUNT_STATUS_CODE IN {_EXCLUDED} AND OPEN_DATE = DATE '9999-01-01'
"""

# Reportable rows: present, non-excluded status and a real open date.
CLEAN_ACCOUNTS_V2_SQL = f"""
SELECT * FROM ({STAGING_V2_SQL}) s
WHERE SOURCE_ACCOUNT_STATUS_CODE IS NOT NULL AND SOURCE_ACCOUNT_STATUS_CODE NOT IN {_EXCLUDED}
  AND OPEN_DATE IS NOT NULL AND OPEN_DATE <> DATE '9999-01-01'
"""

EXCLUDED_STATUS_ROWS_V2_SQL = f"""
SELECT * FROM ({STAGING_V2_SQL}) s WHERE SOURCE_ACCOUNT_STATUS_CODE IN {_EXCLUDED}
"""

INCLUDED_STATUS_ROWS_V2_SQL = f"""
SELECT * FROM ({STAGING_V2_SQL}) s
WHERE SOURCE_ACCOUNT_STATUS_CODE IS NOT NULL AND SOURCE_ACCOUNT_STATUS_CODE NOT IN {_EXCLUDED}
"""

REAL_OPEN_DATE_ROWS_V2_SQL = f"""
SELECT * FROM ({STAGING_V2_SQL}) s WHERE OPEN_DATE IS NOT NULL AND OPEN_DATE <> DATE '9999-01-01'
"""

# Reportable rows with the supplement attached by exact account-number text.
ACCOUNTS_WITH_SUPPLEMENT_V2_SQL = f"""
SELECT c.*, d.DM9_INSTALMENT_AMOUNT, d.DM9_ARREARS_AMOUNT, d.DM9_DAYS_PAST_DUE, d.DM9_PAYMENT_METHOD,
       d.DM9_ASSET_DESCRIPTION, d.DM9_DEALER_CODE, d.DM9_LAST_PAYMENT_DATE
FROM ({CLEAN_ACCOUNTS_V2_SQL}) c
LEFT JOIN supplement d ON c.ACCOUNT_NUMBER = d.DM9_ACCOUNT_NUMBER
"""

# Whole v2 report: supplement, then the four code tables in order.
ACCOUNT_REPORT_V2_SQL = f"""
SELECT w.*,
       st.ACCOUNT_STATUS_CODE, st.ACCOUNT_STATUS_DESC,
       ty.ACCOUNT_TYPE_DESC,
       ss.SOURCE_STATUS_DESC,
       pr.SUB_PRODUCT_CODE, pr.PRODUCT_DESC,
       'INSF' AS SOURCE_CODE
FROM ({ACCOUNTS_WITH_SUPPLEMENT_V2_SQL}) w
LEFT JOIN v2_account_status st
  ON w.SOURCE_ACCOUNT_STATUS_CODE = st.SOURCE_ACCOUNT_STATUS_CODE
LEFT JOIN v2_account_type ty
  ON w.SOURCE_ACCOUNT_TYPE_CODE = ty.SOURCE_ACCOUNT_TYPE_CODE
 AND w.FINANCE_TYPE = TRY_CAST(TRY_CAST(trim(ty.FINANCE_TYPE) AS DECIMAL(38,10)) AS INTEGER)
LEFT JOIN v2_source_status ss
  ON w.SOURCE_ACCOUNT_STATUS_CODE = ss.SOURCE_ACCOUNT_STATUS_CODE
LEFT JOIN v2_product pr
  ON w.SOURCE_ACCOUNT_TYPE_CODE = pr.SOURCE_ACCOUNT_TYPE_CODE
 AND w.FINANCE_TYPE = TRY_CAST(TRY_CAST(trim(pr.FINTD121) AS DECIMAL(38,10)) AS INTEGER)
 AND w.PRODUCT_CODE = pr.PRODUCT_CODE
"""

# Audit counts of one v2 run.
RUN_COUNTS_V2_SQL = f"""
SELECT (SELECT count(*) FROM raw_accounts) AS stagingCount,
       (SELECT count(*) FROM ({EXCEPTIONS_V2_SQL}) e) AS excepTionsCount,
       (SELECT count(*) FROM ({ACCOUNT_REPORT_V2_SQL}) r) AS parquetCount
"""

# Row count and balance total of the v2 report.
CONTROL_TOTALS_V2_SQL = f"""
SELECT count(*) AS row_count, CAST(sum(ACCOUNT_BALANCE) AS DECIMAL(29,2)) AS balance_total
FROM ({ACCOUNT_REPORT_V2_SQL}) r
"""

# v1 staging record: codes as text, three-part balance held as decimal(15,2).
STAGING_V1_SQL = """
SELECT
  CAST(fintd121 AS VARCHAR) AS FINANCE_TYPE,
  CAST(flind121 AS VARCHAR) AS FLEXI_LOAN_FLAG,
  TRY_CAST(CAST(capod121 AS DECIMAL(18,2)) + scpod121 + baldd121 AS DECIMAL(15,2)) AS ACCOUNT_BALANCE,
  lpad(CAST(acnod121 AS VARCHAR), 16, '0') AS ACCOUNT_NUMBER,
  CAST(acstd121 AS VARCHAR) AS SOURCE_ACCOUNT_STATUS_CODE,
  CAST(actpd121 AS VARCHAR) AS SOURCE_ACCOUNT_TYPE_CODE,
  CASE WHEN acstd121 = 2 THEN CAST(dtscd121 AS DATE) END AS CLOSED_DATE,
  rpad(ltrim(clcad121, ' '), 7, ' ') || lpad(ltrim(clcnd121, ' '), 3, '0') AS CUSTOMER_KEY,
  CAST(timezone('UTC', TRY_CAST(enceladus_info_date AS TIMESTAMPTZ)) AS DATE) AS INFORMATION_DATE,
  CAST(timezone('UTC', TRY_CAST(efdcd121 AS TIMESTAMPTZ)) AS DATE) AS OPEN_DATE,
  CAST(siald121 AS VARCHAR) AS SITE_CODE,
  CAST(capod121 AS DECIMAL(15,2)) AS INITIAL_INTEREST,
  CAST(scpod121 AS DECIMAL(15,2)) AS SUPPL_CAPITAL_OUTSTANDING,
  CAST(baldd121 AS DECIMAL(15,2)) AS BALANCE_DUE,
  CAST(dtlid121 AS DATE) AS CONTRACT_TERM_CLOSE_DATE
FROM raw_accounts
"""

# Whole v1 report: four chained code tables over all staged rows.
ACCOUNT_REPORT_V1_SQL = f"""
SELECT s.*, st.ACCOUNT_STATUS_CODE, ty.ACCOUNT_TYPE_DESC, sg.STATUS_GROUP_DESC, pr.SUB_PRODUCT_CODE,
       'INSF' AS SOURCE_CODE
FROM ({STAGING_V1_SQL}) s
LEFT JOIN v1_account_status st ON s.SOURCE_ACCOUNT_STATUS_CODE = st.IF_ACCOUNT_STATUS_CODE
LEFT JOIN v1_account_type ty ON s.SOURCE_ACCOUNT_TYPE_CODE = ty.IF_ACCOUNT_TYPE_CODE_SOURCE
LEFT JOIN v1_source_status sg ON st.ACCOUNT_STATUS_CODE = sg.IF_ACCOUNT_STATUS_CODE
LEFT JOIN v1_product pr
  ON s.SOURCE_ACCOUNT_TYPE_CODE = pr.ACTPD121 AND s.FINANCE_TYPE = pr.FINTD121
 AND s.FLEXI_LOAN_FLAG = pr.FLIND121
"""


# Rows and files of every output of a v2 run with two evenly filled files each.
FIXED_FILE_OUTPUTS_V2_SQL = f"""
SELECT output_name, least(2, n) AS data_files, n AS row_count, CAST(ceil(n / 2.0) AS BIGINT) AS fullest_file_rows
FROM (
  SELECT 'staging' AS output_name, count(*) AS n FROM raw_accounts
  UNION ALL SELECT 'exceptions', count(*) FROM ({EXCEPTIONS_V2_SQL}) e
  UNION ALL SELECT 'reporting', count(*) FROM ({ACCOUNT_REPORT_V2_SQL}) r
) counts
"""

# The v2 report without customers whose last delivery is twelve months old.
RETENTION_PURGE_V2_SQL = f"""
WITH s AS MATERIALIZED (SELECT CIF_CUSTOMER_KEY AS c, INFORMATION_DATE AS d FROM ({STAGING_V2_SQL}) x)
SELECT * FROM ({ACCOUNT_REPORT_V2_SQL}) r WHERE NOT EXISTS (
  SELECT 1 FROM (SELECT c FROM s GROUP BY c HAVING datediff('month', max(d), (SELECT max(d) FROM s)) >= 12) due WHERE due.c = r.CIF_CUSTOMER_KEY)
"""
