"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "routes", "customer_accounts", "drivers", "vehicles", "transport_orders",
    "deliveries", "route_events", "maintenance_log", "export_batches",
)


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [dict(zip(names, r)) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _same(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return _norm(a) == _norm(b)


def compare(spark_df, folder: str, sql: str, key=None, tol: float = 1e-9):
    """Return a list of differences (empty when equal as multisets or by key)."""
    rows = [r.asDict(recursive=True) for r in spark_df.collect()]
    names, expected = duck_rows(folder, sql)
    problems = []
    if list(spark_df.columns) != names:
        problems.append(f"columns differ: {spark_df.columns} vs {names}")
        return problems
    if len(rows) != len(expected):
        problems.append(f"row count {len(rows)} vs {len(expected)}")
    cols = key or names

    def k(r):
        return tuple("~" if r[c] is None else str(_norm(r[c])) for c in cols)

    got = sorted(rows, key=k)
    exp = sorted(expected, key=k)
    for a, b in zip(got, exp):
        for c in names:
            if not _same(a[c], b[c], tol):
                problems.append(f"{c}: {a[c]!r} vs {b[c]!r} at {[a[x] for x in cols[:3]]}")
                break
        if len(problems) > 10:
            break
    return problems
