"""The v2 report for analysts, with keyed one-way tokens in place of account numbers and customer keys.

A token is the HMAC-SHA-256 of the text under a secret.  Account numbers are
few enough to try them all, so a plain hash would not hide them; without the
secret no token can be worked out.
"""

from __future__ import annotations

import hmac
import os
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.plans.reporting import v2_plan
from loanbook.sources import sinks
from loanbook.sources.workspace import new_work_dir

TOKENS = {"ACCOUNT_NUMBER": "ACCOUNT_TOKEN", "CIF_CUSTOMER_KEY": "CUSTOMER_TOKEN"}


def token(text: Column, secret: str) -> Column:
    """64 hex digits for every text, NULL for NULL.

    The secret travels inside the function.  In a column expression it would
    be a literal, which query plans and event logs show.
    """
    key = secret.encode("utf-8")

    @F.pandas_udf("string")
    def tokens(texts: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else hmac.digest(key, t.encode("utf-8"), "sha256").hex() for t in texts], dtype=object)

    return tokens(text)


def pseudonymised(report: DataFrame, secret: str) -> DataFrame:
    """The report with each identifying column replaced by its token, in the same place."""
    return report.select(*[token(F.col(c), secret).alias(TOKENS[c]) if c in TOKENS else F.col(c) for c in report.columns])


def pseudonymised_report_v2(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """Write the pseudonymised v2 report as Parquet and return it.

    The same secret gives the same tokens in every run.  Without one a random
    secret is drawn and forgotten, so tokens link rows of this release only.
    """
    path = os.path.join(new_work_dir(spark, "release-v2"), "reporting")
    sinks.write_parquet(pseudonymised(v2_plan(spark, folder).report, secret or secrets.token_hex(32)), path)
    return spark.read.parquet(path)
