"""Compare a Spark DataFrame with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "sales_fact_all", "sales_fact_1997", "sales_fact_1998", "promotion",
    "promotion_versions", "sales_versions", "store", "time_by_day",
)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(df, source_dir: str, sql: str) -> int:
    """Assert the DataFrame and the SQL return the same columns and the same bag of rows."""
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duckdb_rows(source_dir, sql)
    assert s_names == d_names, (s_names, d_names)
    sb, db = bag(s_rows), bag(d_rows)
    if sb != db:
        extra = list((sb - db).items())[:5]
        missing = list((db - sb).items())[:5]
        raise AssertionError(f"{len(s_rows)} vs {len(d_rows)} rows; extra {extra}; missing {missing}")
    return len(s_rows)
