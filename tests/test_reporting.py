"""The core reporting queries against plain-SQL statements of the same rules."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, duck
from loanbook.plans import reporting as Q
from loanbook.plans import reporting_sql as S

CASES = [
    (Q.staging_v2, S.STAGING_V2_SQL),
    (Q.exceptions_v2, S.EXCEPTIONS_V2_SQL),
    (Q.clean_accounts_v2, S.CLEAN_ACCOUNTS_V2_SQL),
    (Q.excluded_status_rows_v2, S.EXCLUDED_STATUS_ROWS_V2_SQL),
    (Q.included_status_rows_v2, S.INCLUDED_STATUS_ROWS_V2_SQL),
    (Q.real_open_date_rows_v2, S.REAL_OPEN_DATE_ROWS_V2_SQL),
    (Q.accounts_with_supplement_v2, S.ACCOUNTS_WITH_SUPPLEMENT_V2_SQL),
    (Q.account_report_v2, S.ACCOUNT_REPORT_V2_SQL),
    (Q.run_counts_v2, S.RUN_COUNTS_V2_SQL),
    (Q.control_totals_v2, S.CONTROL_TOTALS_V2_SQL),
    (Q.staging_v1, S.STAGING_V1_SQL),
    (Q.account_report_v1, S.ACCOUNT_REPORT_V1_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_matches_sql(spark, query, sql, which):
    from conftest import data_dir

    folder = data_dir(which)
    assert_same_rows(query(spark, folder), duck(folder), sql)
