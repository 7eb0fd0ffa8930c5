"""Plain-SQL statements (DuckDB) of the snapshot-history queries, for comparison in tests."""

from loanbook.plans.cleaning_sql import CLEAN_SUPPLEMENT_SQL

# Raw snapshot columns, in stored order.
RAW_COLUMNS = (
    "acnod121", "acstd121", "actpd121", "fintd121", "flind121", "capod121", "scpod121", "baldd121",
    "intod121", "sinod121", "clcad121", "clcnd121", "siald121", "efdcd121", "dtscd121", "dtlid121",
    "rmkd121", "enceladus_info_date", "enceladus_info_version",
)

# Latest published version per account and date, exact repeats once.
LATEST_VERSION_SNAPSHOT_SQL = f"""
SELECT {", ".join(RAW_COLUMNS)}
FROM (
  SELECT *, max(enceladus_info_version) OVER (PARTITION BY acnod121, enceladus_info_date) AS top_version
  FROM (SELECT DISTINCT * FROM raw_accounts WHERE acnod121 IS NOT NULL) d
) m
WHERE enceladus_info_version IS NOT DISTINCT FROM top_version
"""

DUPLICATE_SNAPSHOT_ROWS_SQL = """
WITH g AS (
  SELECT acnod121, enceladus_info_date, count(*) AS row_count,
         count(DISTINCT enceladus_info_version) AS version_count
  FROM raw_accounts WHERE acnod121 IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
), d AS (
  SELECT acnod121, enceladus_info_date, count(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM raw_accounts WHERE acnod121 IS NOT NULL) x GROUP BY 1, 2
)
SELECT g.acnod121, g.enceladus_info_date, g.row_count, g.version_count, g.row_count - d.distinct_rows AS exact_copies
FROM g JOIN d ON g.acnod121 = d.acnod121 AND g.enceladus_info_date = d.enceladus_info_date
"""

LATE_RESTATEMENTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM raw_accounts WHERE acnod121 IS NOT NULL),
k AS (
  SELECT acnod121, enceladus_info_date, max(enceladus_info_version) AS top_version,
         count(DISTINCT enceladus_info_version) AS versions
  FROM d GROUP BY 1, 2
)
SELECT d.enceladus_info_date,
       count(DISTINCT CASE WHEN k.versions >= 2 THEN d.acnod121 END) AS restated_accounts,
       count(*) FILTER (WHERE d.enceladus_info_version < k.top_version) AS superseded_rows,
       count(*) FILTER (WHERE d.enceladus_info_version = k.top_version) AS latest_rows
FROM d JOIN k ON d.acnod121 = k.acnod121 AND d.enceladus_info_date = k.enceladus_info_date
GROUP BY 1
"""

# Status per account and snapshot date (smallest code), from the latest versions.
_STATUSES = f"""
SELECT acnod121, CAST(enceladus_info_date AS DATE) AS info_date, min(acstd121) AS acstd121
FROM ({LATEST_VERSION_SNAPSHOT_SQL}) l GROUP BY 1, 2
"""

ACCOUNT_STATUS_HISTORY_SQL = f"""
WITH s AS ({_STATUSES}),
m AS (
  SELECT *, CASE WHEN lag(info_date) OVER w IS NULL
                   OR lag(acstd121) OVER w IS DISTINCT FROM acstd121 THEN 1 ELSE 0 END AS starts
  FROM s WINDOW w AS (PARTITION BY acnod121 ORDER BY info_date)
),
r AS (SELECT *, sum(starts) OVER (PARTITION BY acnod121 ORDER BY info_date) AS run FROM m),
runs AS (
  SELECT acnod121, run, any_value(acstd121) AS acstd121, min(info_date) AS valid_from, max(info_date) AS last_seen
  FROM r GROUP BY 1, 2
)
SELECT acnod121, acstd121, valid_from,
       lead(valid_from) OVER (PARTITION BY acnod121 ORDER BY valid_from) AS valid_to,
       last_seen,
       lead(valid_from) OVER (PARTITION BY acnod121 ORDER BY valid_from) IS NULL AS is_current
FROM runs
"""

STATUS_TRANSITIONS_SQL = f"""
WITH s AS ({_STATUSES})
SELECT a.info_date AS from_info_date, a.acstd121 AS from_status, b.acstd121 AS to_status,
       count(*) AS transition_count
FROM s a JOIN s b
  ON a.acnod121 = b.acnod121 AND b.info_date = last_day(a.info_date + INTERVAL 1 MONTH)
GROUP BY 1, 2, 3
"""

ACCOUNT_FLOW_BY_DATE_SQL = """
WITH p AS (
  SELECT DISTINCT acnod121, CAST(enceladus_info_date AS DATE) AS info_date
  FROM raw_accounts WHERE acnod121 IS NOT NULL
),
dates AS (SELECT DISTINCT info_date FROM p)
SELECT d.info_date,
       (SELECT count(*) FROM p WHERE p.info_date = d.info_date) AS accounts_present,
       (SELECT count(*) FROM p WHERE p.info_date = d.info_date AND NOT EXISTS (
          SELECT 1 FROM p q WHERE q.acnod121 = p.acnod121
                              AND last_day(q.info_date + INTERVAL 1 MONTH) = d.info_date)) AS accounts_new,
       (SELECT count(*) FROM p q WHERE last_day(q.info_date + INTERVAL 1 MONTH) = d.info_date AND NOT EXISTS (
          SELECT 1 FROM p WHERE p.acnod121 = q.acnod121 AND p.info_date = d.info_date)) AS accounts_gone
FROM dates d
"""

ACCOUNT_CLOSURES_SQL = f"""
WITH c AS (
  SELECT acnod121, CAST(enceladus_info_date AS DATE) AS info_date, min(acstd121) AS closed_status,
         max(CAST(dtscd121 AS DATE)) AS closed_date
  FROM ({LATEST_VERSION_SNAPSHOT_SQL}) l
  WHERE acstd121 IN (10, 97, 98, 99) GROUP BY 1, 2
)
SELECT acnod121, info_date AS first_closed_info_date, closed_status, closed_date
FROM (SELECT *, row_number() OVER (PARTITION BY acnod121 ORDER BY info_date) AS k FROM c) x
WHERE k = 1
"""

STATUS_AT_LAST_PAYMENT_SQL = f"""
WITH h AS ({ACCOUNT_STATUS_HISTORY_SQL}), c AS ({CLEAN_SUPPLEMENT_SQL})
SELECT now.acnod121, c.DM9_LAST_PAYMENT_DATE AS last_payment_date, held.acnod121 IS NOT NULL AS covered,
       held.acstd121 AS status_at_payment, now.acstd121 AS status_now
FROM h now JOIN c ON c.DM9_ACCOUNT_NUMBER = lpad(CAST(now.acnod121 AS VARCHAR), 25, '0')
LEFT JOIN h held ON held.acnod121 = now.acnod121 AND held.valid_from <= c.DM9_LAST_PAYMENT_DATE
                AND (held.valid_to > c.DM9_LAST_PAYMENT_DATE OR held.valid_to IS NULL)
WHERE now.is_current AND c.DM9_LAST_PAYMENT_DATE IS NOT NULL
"""

UNDELIVERED_ACCOUNTS_SQL = """
WITH s AS (
  SELECT acnod121, CAST(enceladus_info_date AS DATE) AS d, bool_or(coalesce(acstd121 IN (2, 10, 97, 98, 99), false)) AS ended
  FROM raw_accounts WHERE acnod121 IS NOT NULL GROUP BY 1, 2
),
dates AS (SELECT d, lead(d) OVER (ORDER BY d) AS next_date FROM (SELECT DISTINCT d FROM s WHERE d IS NOT NULL) x)
SELECT s.acnod121, next_date AS missing_date, s.d AS last_seen,
       (SELECT min(l.d) FROM s l WHERE l.acnod121 = s.acnod121 AND l.d > next_date) AS returned_on
FROM s JOIN dates ON dates.d = s.d
WHERE next_date IS NOT NULL AND NOT ended AND NOT EXISTS (SELECT 1 FROM s l WHERE l.acnod121 = s.acnod121 AND l.d = next_date)
"""
