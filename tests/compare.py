"""Comparison of Spark results with DuckDB reference SQL as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["temp_data", "workbook_files", "workbook_rows"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``folder``."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return float(v)
    return v


def _key(row):
    """Sort key; floats rounded so sums added in another order sort alike."""
    return tuple((x is None, repr(round(x, 4) if isinstance(x, float) else x)) for x in row)


def rows_of_spark(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def rows_of_sql(con, sql, columns, drop=()):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    data = res.fetchall()
    keep = [names.index(c) for c in columns if c not in drop]
    return [tuple(_norm(r[i]) for i in keep) for r in data]


def assert_same(df, con, sql, drop=(), rel=1e-9):
    """Asserts the Spark DataFrame and the SQL give the same multiset of rows."""
    got = sorted(rows_of_spark(df, drop), key=_key)
    want = sorted(rows_of_sql(con, sql, df.columns, drop), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), (g, w)
            else:
                assert a == b, (g, w)
