"""Plain-SQL statements (DuckDB) of the customer view and the board report, for comparison in tests."""

from loanbook.plans.history_sql import LATEST_VERSION_SNAPSHOT_SQL
from loanbook.plans.reporting_sql import ACCOUNT_REPORT_V2_SQL

# The v2 report computed over the latest published versions instead of all raw rows.
REPORT_OF_LATEST_VERSIONS_V2_SQL = (
    f"WITH latest_versions AS ({LATEST_VERSION_SNAPSHOT_SQL}) "
    + ACCOUNT_REPORT_V2_SQL.replace("FROM raw_accounts", "FROM latest_versions")
)

CUSTOMER_SINGLE_VIEW_V2_SQL = f"""
WITH r AS (SELECT * FROM ({REPORT_OF_LATEST_VERSIONS_V2_SQL}) x WHERE CIF_CUSTOMER_KEY IS NOT NULL),
o AS (
  SELECT * FROM r WHERE INFORMATION_DATE = (SELECT max(INFORMATION_DATE) FROM r)
    AND SOURCE_ACCOUNT_STATUS_CODE IS NOT NULL AND SOURCE_ACCOUNT_STATUS_CODE NOT IN ('10', '97', '98', '99')
),
balances AS (SELECT CIF_CUSTOMER_KEY, ACCOUNT_NUMBER, max(ACCOUNT_BALANCE) AS balance FROM o GROUP BY 1, 2),
b AS (SELECT CIF_CUSTOMER_KEY, count(*) AS accounts_open, sum(balance) AS balance_open FROM balances GROUP BY 1),
p AS (
  SELECT CIF_CUSTOMER_KEY, max(DM9_DAYS_PAST_DUE) AS worst_days_past_due,
         list_sort(list(DISTINCT SUB_PRODUCT_CODE) FILTER (WHERE SUB_PRODUCT_CODE IS NOT NULL)) AS sub_products
  FROM o GROUP BY 1
)
SELECT r.CIF_CUSTOMER_KEY, min(OPEN_DATE) AS customer_since, count(DISTINCT ACCOUNT_NUMBER) AS accounts_ever,
       count(DISTINCT INFORMATION_DATE) FILTER (WHERE SOURCE_ACCOUNT_STATUS_CODE = '9') AS arrears_dates,
       coalesce(any_value(accounts_open), 0) AS accounts_open, any_value(balance_open) AS balance_open,
       any_value(worst_days_past_due) AS worst_days_past_due, coalesce(any_value(sub_products), []) AS sub_products
FROM r LEFT JOIN b ON b.CIF_CUSTOMER_KEY = r.CIF_CUSTOMER_KEY LEFT JOIN p ON p.CIF_CUSTOMER_KEY = r.CIF_CUSTOMER_KEY
GROUP BY 1
"""

_LEVELS = {"total": ("NULL", "NULL"), "site": ("SITE_CODE", "NULL"), "product": ("NULL", "SUB_PRODUCT_CODE"), "site_product": ("SITE_CODE", "SUB_PRODUCT_CODE")}

# Every level by a query of its own.
PORTFOLIO_SUBTOTALS_V2_SQL = f"WITH r AS ({REPORT_OF_LATEST_VERSIONS_V2_SQL}) " + " UNION ALL ".join(
    f"""SELECT INFORMATION_DATE, '{level}' AS level, SITE_CODE, SUB_PRODUCT_CODE, count(*) AS accounts, sum(balance) AS balance_total
FROM (SELECT INFORMATION_DATE, {site} AS SITE_CODE, {product} AS SUB_PRODUCT_CODE, ACCOUNT_NUMBER, max(ACCOUNT_BALANCE) AS balance FROM r GROUP BY ALL) a
GROUP BY ALL"""
    for level, (site, product) in _LEVELS.items())
