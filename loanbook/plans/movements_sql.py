"""Plain-SQL statements (DuckDB) of the capital and survival views, for comparison in tests."""

from loanbook.plans.history_sql import ACCOUNT_CLOSURES_SQL, LATEST_VERSION_SNAPSHOT_SQL

CAPITAL_ROLL_FORWARD_SQL = f"""
WITH c AS (
  SELECT acnod121, CAST(enceladus_info_date AS DATE) AS d, coalesce(max(capod121), 0) AS capital
  FROM ({LATEST_VERSION_SNAPSHOT_SQL}) l GROUP BY 1, 2
),
dates AS (SELECT d, lag(d) OVER (ORDER BY d) AS before FROM (SELECT DISTINCT d FROM c) x),
moves AS (
  SELECT dates.d, n.capital AS now, NULL AS was FROM dates JOIN c n ON n.d = dates.d
  WHERE NOT EXISTS (SELECT 1 FROM c o WHERE o.acnod121 = n.acnod121 AND o.d = dates.before)
  UNION ALL SELECT dates.d, n.capital, o.capital FROM dates JOIN c n ON n.d = dates.d JOIN c o ON o.acnod121 = n.acnod121 AND o.d = dates.before
  UNION ALL SELECT dates.d, NULL, o.capital FROM dates JOIN c o ON o.d = dates.before
  WHERE NOT EXISTS (SELECT 1 FROM c n WHERE n.acnod121 = o.acnod121 AND n.d = dates.d)
)
SELECT d AS info_date, coalesce(sum(was), 0) AS opening_capital, coalesce(sum(now) FILTER (WHERE was IS NULL), 0) AS new_capital,
       coalesce(sum(now - was) FILTER (WHERE now > was), 0) AS increases, coalesce(sum(was - now) FILTER (WHERE now < was), 0) AS decreases,
       coalesce(sum(was) FILTER (WHERE now IS NULL), 0) AS gone_capital, coalesce(sum(now), 0) AS closing_capital
FROM moves GROUP BY d
"""

CONTRACT_SURVIVAL_CURVE_SQL = f"""
WITH l AS (
  SELECT acnod121, CAST(enceladus_info_date AS DATE) AS d, CAST(timezone('UTC', TRY_CAST(efdcd121 AS TIMESTAMPTZ)) AS DATE) AS opened
  FROM ({LATEST_VERSION_SNAPSHOT_SQL}) x
),
o AS (SELECT acnod121, min(opened) AS opened FROM l WHERE opened <> DATE '9999-01-01' GROUP BY 1),
ages AS (
  SELECT l.acnod121, datediff('month', date_trunc('month', o.opened), date_trunc('month', l.d)) AS age, bool_or(coalesce(l.d = c.first_closed_info_date, false)) AS closes
  FROM l JOIN o ON l.acnod121 = o.acnod121 LEFT JOIN ({ACCOUNT_CLOSURES_SQL}) c ON c.acnod121 = l.acnod121
  WHERE c.first_closed_info_date IS NULL OR l.d <= c.first_closed_info_date
  GROUP BY 1, 2
),
t AS (SELECT age, count(*) AS at_risk, count(*) FILTER (WHERE closes) AS closed FROM ages WHERE age >= 0 GROUP BY 1)
SELECT CAST(age AS INTEGER) AS months_on_book, at_risk, closed, closed / at_risk AS hazard, product(1 - closed / at_risk) OVER (ORDER BY age) AS survival
FROM t
"""
