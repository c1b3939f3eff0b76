"""Comparing a Spark result with a DuckDB reference query over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

RAW = ("employees", "stores", "monthly_performance", "role_kpis", "business_outcomes")


def duck(raw_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW:
        path = os.path.join(raw_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits=9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), (round(x, 4) if isinstance(x, float) else x) if x is not None else 0)
                 for x in row)


def _same(a, b, rel=1e-9) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def assert_same(spark_df, raw_dir: str, sql: str, ordered: bool = False, digits: int = 9):
    cols, expected = duck(raw_dir, sql)
    got_rows = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(_norm(v, 17) for v in r) for r in got_rows]
    exp = [tuple(_norm(v, 17) for v in r) for r in expected]
    assert len(got) == len(exp), (len(got), len(exp))
    if ordered:
        for i, (a, b) in enumerate(zip(got, exp)):
            assert _same(a, b), (i, a, b)
    else:
        sg, se = sorted(got, key=_key), sorted(exp, key=_key)
        for a, b in zip(sg, se):
            assert _same(a, b), (a, b)
