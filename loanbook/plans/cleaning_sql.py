"""Plain-SQL statements (DuckDB) of the cleaned inputs, for comparison in tests."""

CLEAN_SUPPLEMENT_SQL = r"""
WITH s AS (
  SELECT lpad(trim(DM9_ACCOUNT_NUMBER, ' '), 25, '0') AS DM9_ACCOUNT_NUMBER, DM9_INSTALMENT_AMOUNT, DM9_ARREARS_AMOUNT, DM9_DAYS_PAST_DUE,
         nullif(upper(replace(trim(DM9_PAYMENT_METHOD, ' '), ' ', '_')), '') AS DM9_PAYMENT_METHOD,
         DM9_ASSET_DESCRIPTION, DM9_DEALER_CODE, DM9_LAST_PAYMENT_DATE
  FROM supplement WHERE regexp_full_match(trim(DM9_ACCOUNT_NUMBER, ' '), '[0-9]{1,25}')
)
SELECT * EXCLUDE (place) FROM (
  SELECT *, row_number() OVER (PARTITION BY DM9_ACCOUNT_NUMBER ORDER BY DM9_LAST_PAYMENT_DATE DESC NULLS LAST, DM9_DAYS_PAST_DUE DESC NULLS LAST,
    DM9_ARREARS_AMOUNT DESC NULLS LAST, DM9_INSTALMENT_AMOUNT DESC NULLS LAST, DM9_PAYMENT_METHOD DESC NULLS LAST,
    DM9_ASSET_DESCRIPTION DESC NULLS LAST, DM9_DEALER_CODE DESC NULLS LAST) AS place
  FROM s
) ranked WHERE place = 1
"""
