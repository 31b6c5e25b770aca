"""Compare a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ["txn_log", "merchant_event_log", "merchant_changelog", "text_log", "ledger_events",
          "option_chain", "daily_bars", "vendor_responses", "orders", "lineitem", "customer",
          "documents"]


def run_sql(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (pd.Timestamp, dt.datetime, dt.date)):
        ts = pd.Timestamp(v)
        return ts.tz_convert(None) if ts.tzinfo else ts
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    return v


def _key(row):
    out = []
    for x in row:
        if x is None:
            out.append((0, ""))
        elif isinstance(x, (int, float)) and not isinstance(x, bool):
            out.append((1, f"{float(x):.6e}"))
        else:
            out.append((2, str(x)))
    return tuple(out)


def assert_same(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-6):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"

    def rows(df):
        out = []
        for r in df.astype(object).itertuples(index=False):
            out.append(tuple(_norm(None if (not isinstance(x, (list, bytes, str)) and pd.isna(x)) else x)
                             for x in r))
        return sorted(out, key=_key)

    a, b = rows(got), rows(expected)
    for i, (x, y) in enumerate(zip(a, b)):
        for c, (u, v) in enumerate(zip(x, y)):
            num = (isinstance(u, (int, float)) and isinstance(v, (int, float))
                   and not isinstance(u, bool) and not isinstance(v, bool))
            if num:
                assert math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_), (i, got.columns[c], x, y)
            else:
                assert u == v, (i, got.columns[c], x, y)
