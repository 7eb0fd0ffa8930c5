"""Plain-SQL statement (DuckDB) of the customer groups, for comparison in tests."""

from loanbook.plans.history_sql import LATEST_VERSION_SNAPSHOT_SQL
from loanbook.plans.reporting_sql import STAGING_V2_SQL

LINKED_CUSTOMERS_SQL = f"""
WITH RECURSIVE latest_versions AS ({LATEST_VERSION_SNAPSHOT_SQL}),
s AS MATERIALIZED (SELECT * FROM ({STAGING_V2_SQL.replace("FROM raw_accounts", "FROM latest_versions")}) x WHERE CIF_CUSTOMER_KEY IS NOT NULL),
held AS MATERIALIZED (SELECT DISTINCT ACCOUNT_NUMBER, CIF_CUSTOMER_KEY AS c FROM s),
links AS MATERIALIZED (SELECT DISTINCT x.c AS a, y.c AS b FROM held x JOIN held y ON x.ACCOUNT_NUMBER = y.ACCOUNT_NUMBER AND x.c <> y.c),
reach AS (SELECT DISTINCT c AS a, c AS b FROM held UNION SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b),
member AS MATERIALIZED (SELECT a AS c, min(b) AS g FROM reach GROUP BY 1),
sizes AS (SELECT g, count(*) AS n FROM member GROUP BY 1),
accounts AS (
  SELECT g, ACCOUNT_NUMBER, max(ACCOUNT_BALANCE) FILTER (WHERE INFORMATION_DATE = (SELECT max(INFORMATION_DATE) FROM s)) AS balance
  FROM s JOIN member ON c = CIF_CUSTOMER_KEY GROUP BY 1, 2
),
totals AS (SELECT g, count(*) AS n, sum(balance) AS balance FROM accounts GROUP BY 1)
SELECT c AS CIF_CUSTOMER_KEY, member.g AS group_key, sizes.n AS group_customers, totals.n AS group_accounts, totals.balance AS group_balance
FROM member JOIN sizes ON sizes.g = member.g JOIN totals ON totals.g = member.g
"""
