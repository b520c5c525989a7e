"""Compare a Spark result with plain SQL run by DuckDB over the same Parquet tables."""

import datetime
import math
import os

import duckdb

TABLES = [
    "shoppers", "income_classes", "segment_features", "model_scores",
    "segment_assignments", "segment_campaigns", "category_orders",
    "orders", "lineitem", "part",
]


class Result:
    """Column names and rows as plain Python values (None for null, float('nan') for NaN)."""

    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = [tuple(r) for r in rows]

    def __len__(self):
        return len(self.rows)


def duck(sql: str, tables_dir: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return Result([d[0] for d in cur.description], cur.fetchall())


def collect(df) -> Result:
    return Result(df.columns, [tuple(r) for r in df.collect()])


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same(got, expected: Result, key, rel=1e-9, abs_tol=1e-9):
    """Same columns and rows keyed by `key`; numbers equal within a tolerance."""
    if not isinstance(got, Result):
        got = collect(got)
    assert got.columns == expected.columns, (got.columns, expected.columns)
    key = [key] if isinstance(key, str) else list(key)
    ki = [got.columns.index(k) for k in key]
    g = {tuple(_norm(r[i]) for i in ki): tuple(_norm(x) for x in r) for r in got.rows}
    e = {tuple(_norm(r[i]) for i in ki): tuple(_norm(x) for x in r) for r in expected.rows}
    assert len(g) == len(got.rows), "duplicate keys in result"
    assert len(e) == len(expected.rows), "duplicate keys in expected rows"
    missing, extra = set(e) - set(g), set(g) - set(e)
    assert not missing and not extra, (sorted(missing, key=repr)[:5], sorted(extra, key=repr)[:5])
    bad = []
    for k, er in e.items():
        gr = g[k]
        for c, a, b in zip(got.columns, gr, er):
            if not _close(a, b, rel, abs_tol):
                bad.append((k, c, a, b))
    assert not bad, bad[:10]


def assert_same_bag(got, expected: Result, rel=1e-9, abs_tol=1e-9):
    """Same columns and the same multiset of rows (for results without a key)."""
    if not isinstance(got, Result):
        got = collect(got)
    assert got.columns == expected.columns, (got.columns, expected.columns)
    g = sorted((tuple(_norm(x) for x in r) for r in got.rows), key=repr)
    e = sorted((tuple(_norm(x) for x in r) for r in expected.rows), key=repr)
    assert len(g) == len(e), (len(g), len(e))
    bad = [(a, b) for a, b in zip(g, e) if not all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))]
    assert not bad, bad[:5]
