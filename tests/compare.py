"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
from pyspark.sql import Row

TABLES = ["bronze_records", "api_pages", "fetch_runs"]


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Row):
        v = v.asDict()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def _as_number(v):
    try:
        return round(float(v), 9)
    except (TypeError, ValueError):
        return v


def assert_same(spark_df, data_dir: str, sql: str, numeric_text=()):
    """Same columns and the same multiset of rows.  Columns in
    ``numeric_text`` hold text whose number spelling may differ; they are
    compared as numbers where they parse as one."""
    cols, expected = duckdb_rows(data_dir, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    idx = [cols.index(c) for c in numeric_text]

    def fix(rows):
        return [tuple(_as_number(v) if i in idx else v for i, v in enumerate(r)) for r in rows]
    got = normalise(fix([tuple(r) for r in spark_df.collect()]))
    want = normalise(fix(expected))
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)
