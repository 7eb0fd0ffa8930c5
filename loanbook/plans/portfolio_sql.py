"""Plain-SQL statements (DuckDB) of the portfolio summaries, for comparison in tests."""

from loanbook.plans.reporting_sql import ACCOUNT_REPORT_V2_SQL, ACCOUNTS_WITH_SUPPLEMENT_V2_SQL, CLEAN_ACCOUNTS_V2_SQL

PORTFOLIO_BY_STATUS_V2_SQL = f"""
SELECT INFORMATION_DATE, ACCOUNT_STATUS_CODE, count(*) AS report_rows,
       count(DISTINCT ACCOUNT_NUMBER) AS accounts, CAST(sum(ACCOUNT_BALANCE) AS DECIMAL(29,2)) AS balance_total
FROM ({ACCOUNT_REPORT_V2_SQL}) r GROUP BY 1, 2
"""

PORTFOLIO_BY_PRODUCT_V2_SQL = f"""
SELECT INFORMATION_DATE, SUB_PRODUCT_CODE, count(DISTINCT ACCOUNT_NUMBER) AS accounts,
       CAST(sum(CAPITAL_OUSTANDING) AS DECIMAL(38,10)) AS capital_total,
       CAST(sum(ACCOUNT_BALANCE) AS DECIMAL(29,2)) AS balance_total
FROM ({ACCOUNT_REPORT_V2_SQL}) r GROUP BY 1, 2
"""

CUSTOMER_EXPOSURE_V2_SQL = f"""
SELECT CIF_CUSTOMER_KEY, INFORMATION_DATE, count(DISTINCT ACCOUNT_NUMBER) AS accounts, count(*) AS row_count,
       CAST(sum(ACCOUNT_BALANCE) AS DECIMAL(29,2)) AS balance_total
FROM ({CLEAN_ACCOUNTS_V2_SQL}) c GROUP BY 1, 2
"""

SITE_EXPOSURE_V2_SQL = f"""
SELECT SITE_CODE, INFORMATION_DATE, count(DISTINCT ACCOUNT_NUMBER) AS accounts,
       count(DISTINCT CASE WHEN SOURCE_ACCOUNT_STATUS_CODE = '9' THEN ACCOUNT_NUMBER END) AS arrears_accounts,
       CAST(sum(ACCOUNT_BALANCE) AS DECIMAL(29,2)) AS balance_total
FROM ({CLEAN_ACCOUNTS_V2_SQL}) c GROUP BY 1, 2
"""

TOP_CUSTOMERS_BY_BALANCE_V2_SQL = f"""
SELECT INFORMATION_DATE, CAST(customer_rank AS INTEGER) AS customer_rank, CIF_CUSTOMER_KEY, balance_total, accounts
FROM (
  SELECT *, row_number() OVER (PARTITION BY INFORMATION_DATE
                               ORDER BY balance_total DESC, CIF_CUSTOMER_KEY ASC) AS customer_rank
  FROM ({CUSTOMER_EXPOSURE_V2_SQL}) e
  WHERE CIF_CUSTOMER_KEY IS NOT NULL AND balance_total IS NOT NULL
) ranked
WHERE customer_rank <= 10
"""

ARREARS_AGEING_V2_SQL = f"""
SELECT INFORMATION_DATE,
       CASE WHEN DM9_DAYS_PAST_DUE IS NULL THEN 'unknown'
            WHEN DM9_DAYS_PAST_DUE <= 0 THEN 'current'
            WHEN DM9_DAYS_PAST_DUE <= 30 THEN '1-30'
            WHEN DM9_DAYS_PAST_DUE <= 60 THEN '31-60'
            WHEN DM9_DAYS_PAST_DUE <= 90 THEN '61-90'
            ELSE '91+' END AS dpd_bucket,
       count(*) AS row_count, count(DISTINCT ACCOUNT_NUMBER) AS accounts,
       CAST(sum(DM9_ARREARS_AMOUNT) AS DECIMAL(25,2)) AS arrears_total
FROM ({ACCOUNTS_WITH_SUPPLEMENT_V2_SQL}) w GROUP BY 1, 2
"""

VINTAGE_CAPITAL_V2_SQL = f"""
SELECT CAST(date_trunc('month', OPEN_DATE) AS DATE) AS open_month, INFORMATION_DATE,
       count(DISTINCT ACCOUNT_NUMBER) AS accounts, CAST(sum(CAPITAL_OUSTANDING) AS DECIMAL(38,10)) AS capital_total
FROM ({CLEAN_ACCOUNTS_V2_SQL}) c GROUP BY 1, 2
"""

MATURITY_PROFILE_V2_SQL = f"""
SELECT INFORMATION_DATE, CAST(year(EXPIRY_DATE) AS INTEGER) AS expiry_year,
       count(DISTINCT ACCOUNT_NUMBER) AS accounts, CAST(sum(CAPITAL_OUSTANDING) AS DECIMAL(38,10)) AS capital_total
FROM ({CLEAN_ACCOUNTS_V2_SQL}) c GROUP BY 1, 2
"""

DEALER_EXPOSURE_V2_SQL = f"""
SELECT DM9_DEALER_CODE, INFORMATION_DATE, count(DISTINCT ACCOUNT_NUMBER) AS accounts, count(*) AS row_count,
       CAST(sum(ACCOUNT_BALANCE) AS DECIMAL(29,2)) AS balance_total
FROM ({ACCOUNTS_WITH_SUPPLEMENT_V2_SQL}) w GROUP BY 1, 2
"""

CLOSED_ACCOUNTS_EXTRACT_V2_SQL = f"""
SELECT *, CAST(date_diff('day', CLOSED_DATE, INFORMATION_DATE) AS INTEGER) AS days_to_report
FROM (SELECT DISTINCT ACCOUNT_NUMBER, INFORMATION_DATE, SOURCE_ACCOUNT_STATUS_CODE, ACCOUNT_STATUS_CODE,
                      CLOSED_DATE, ACCOUNT_BALANCE
      FROM ({ACCOUNT_REPORT_V2_SQL}) r WHERE CLOSED_DATE IS NOT NULL) d
"""
