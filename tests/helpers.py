"""Comparison of Spark results with plain-SQL statements run in DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duck(folder: str):
    """A DuckDB connection with every table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v):
    """A comparable form of a value: decimals and floats by value, dates as text."""
    if v is None:
        return None
    if isinstance(v, Decimal):
        return ("num", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", str(Decimal(v)))
    if isinstance(v, float):
        return ("float", round(v, 6))
    if isinstance(v, (dt.datetime, dt.date)):
        return ("time", v.isoformat())
    return ("text", str(v))


def rows_of_spark(df):
    return [tuple(canon(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(canon(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_df, con, sql, columns_too=True):
    """The Spark result equals the SQL result as a multiset of rows."""
    got = rows_of_spark(spark_df)
    want = rows_of_sql(con, sql)
    if columns_too:
        names = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) q LIMIT 0").description]
        assert [c.lower() for c in spark_df.columns] == [c.lower() for c in names]
    g, w = Counter(got), Counter(want)
    missing = list((w - g).items())[:5]
    extra = list((g - w).items())[:5]
    assert g == w, f"rows differ: {len(got)} vs {len(want)}; missing {missing}; extra {extra}"
