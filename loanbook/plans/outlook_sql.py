"""Plain-SQL statements (DuckDB) of the views ahead, for comparison in tests."""

from loanbook.plans.cleaning_sql import CLEAN_SUPPLEMENT_SQL
from loanbook.plans.customer_view_sql import REPORT_OF_LATEST_VERSIONS_V2_SQL
from loanbook.plans.history_sql import LATEST_VERSION_SNAPSHOT_SQL, STATUS_TRANSITIONS_SQL
from loanbook.plans.reporting_sql import CLEAN_ACCOUNTS_V2_SQL

INSTALMENT_CASH_FORECAST_SQL = f"""
WITH latest_versions AS ({LATEST_VERSION_SNAPSHOT_SQL}),
c AS MATERIALIZED (SELECT * FROM ({CLEAN_ACCOUNTS_V2_SQL.replace("FROM raw_accounts", "FROM latest_versions")}) x),
today AS (SELECT max(INFORMATION_DATE) AS d FROM c),
ends AS (
  SELECT ACCOUNT_NUMBER, max(EXPIRY_DATE) AS ends FROM c, today
  WHERE INFORMATION_DATE = d AND SOURCE_ACCOUNT_STATUS_CODE NOT IN ('10', '97', '98', '99') GROUP BY 1
),
months AS (SELECT CAST(date_trunc('month', d) + to_months(CAST(m AS INTEGER)) AS DATE) AS due_month FROM today, range(1, 13) r(m))
SELECT due_month, DM9_PAYMENT_METHOD, count(*) AS accounts, sum(DM9_INSTALMENT_AMOUNT) AS instalments_due
FROM ends JOIN ({CLEAN_SUPPLEMENT_SQL}) s ON DM9_ACCOUNT_NUMBER = ACCOUNT_NUMBER JOIN months ON due_month <= ends
WHERE DM9_INSTALMENT_AMOUNT IS NOT NULL GROUP BY 1, 2
"""

RENEWAL_LEADS_V2_SQL = f"""
WITH r AS MATERIALIZED (SELECT * FROM ({REPORT_OF_LATEST_VERSIONS_V2_SQL}) x WHERE CIF_CUSTOMER_KEY IS NOT NULL),
today AS (SELECT max(INFORMATION_DATE) AS d FROM r),
o AS (SELECT r.* FROM r, today WHERE INFORMATION_DATE = d AND SOURCE_ACCOUNT_STATUS_CODE NOT IN ('10', '97', '98', '99')),
a AS (
  SELECT CIF_CUSTOMER_KEY, ACCOUNT_NUMBER, max(EXPIRY_DATE) AS ends, max(DM9_INSTALMENT_AMOUNT) AS instalment FROM o GROUP BY 1, 2
  HAVING max(EXPIRY_DATE) > (SELECT d FROM today) AND max(EXPIRY_DATE) < (SELECT date_trunc('month', d) + INTERVAL 4 MONTH FROM today)
)
SELECT CIF_CUSTOMER_KEY, count(*) AS accounts_ending, min(ends) AS next_end, sum(instalment) AS instalments_ending,
       coalesce((SELECT list_sort(list(DISTINCT ACCOUNT_TYPE_DESC)) FROM o SEMI JOIN a b ON b.CIF_CUSTOMER_KEY = o.CIF_CUSTOMER_KEY AND b.ACCOUNT_NUMBER = o.ACCOUNT_NUMBER
                 WHERE o.CIF_CUSTOMER_KEY = a.CIF_CUSTOMER_KEY AND ACCOUNT_TYPE_DESC IS NOT NULL), []) AS asset_types
FROM a WHERE CIF_CUSTOMER_KEY NOT IN (SELECT CIF_CUSTOMER_KEY FROM o WHERE SOURCE_ACCOUNT_STATUS_CODE = '9')
GROUP BY 1
"""

CREDIT_LOSS_PROVISION_SQL = f"""
WITH RECURSIVE t AS MATERIALIZED (
  SELECT from_status AS a, to_status AS b, sum(transition_count) AS n FROM ({STATUS_TRANSITIONS_SQL}) x
  WHERE from_status <> 99 AND to_status IS NOT NULL GROUP BY 1, 2
),
rates AS MATERIALIZED (
  SELECT a, b, n / sum(n) OVER (PARTITION BY a) AS rate FROM t
  UNION ALL SELECT s, s, 1.0 FROM (SELECT b AS s FROM t UNION SELECT 99) k WHERE s NOT IN (SELECT a FROM t)
),
chances AS (
  SELECT 0 AS month, s, CAST(s = 99 AS DOUBLE) AS p FROM (SELECT DISTINCT a AS s FROM rates) k
  UNION ALL SELECT month + 1, a, p FROM (SELECT month, a, sum(rate * p) AS p FROM chances JOIN rates ON b = s WHERE month < 12 GROUP BY 1, 2) k
),
l AS (
  SELECT acnod121, CAST(enceladus_info_date AS DATE) AS d, min(acstd121) AS status, coalesce(max(capod121), 0) AS capital
  FROM ({LATEST_VERSION_SNAPSHOT_SQL}) x GROUP BY 1, 2
)
SELECT acnod121, status, capital, coalesce(p, 0) AS write_off_probability, CAST(capital AS DOUBLE) * coalesce(p, 0) AS expected_loss
FROM l LEFT JOIN chances ON s = status AND month = 12
WHERE d = (SELECT max(d) FROM l) AND status NOT IN (10, 97, 98, 99)
"""
