"""Comparison of a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import math

from tests.conftest import duck_for


def _norm(v):
    if v is None:
        return (0, "")
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return (2, "nan")
        return (3, round(float(v), 6))
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        # Python dicts built from Spark maps do not keep the stored entry order.
        return (5, tuple(sorted(((k, _norm(x)) for k, x in v.items()), key=repr)))
    if hasattr(v, "asDict"):
        return (5, tuple((k, _norm(x)) for k, x in v.asDict().items()))
    return (6, str(v))


def _close(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == 3:
        x, y = a[1], b[1]
        return abs(x - y) <= 1e-6 * max(1.0, abs(x), abs(y))
    if a[0] in (4, 5):
        return len(a[1]) == len(b[1]) and all(
            _close(p, q) if not isinstance(p[0], str) else (p[0] == q[0] and _close(p[1], q[1]))
            for p, q in zip(a[1], b[1]))
    return a == b


def spark_rows(df):
    cols = df.columns
    return cols, [tuple(r[c] for c in cols) for r in df.collect()]


def duck_rows(data_dir: str, sql: str):
    con = duck_for(data_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def assert_matches(df, data_dir: str, sql: str):
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(data_dir, sql)
    assert scols == dcols, (scols, dcols)
    assert len(srows) == len(drows), (len(srows), len(drows))
    s_sorted = sorted((tuple(_norm(v) for v in r) for r in srows), key=repr)
    d_sorted = sorted((tuple(_norm(v) for v in r) for r in drows), key=repr)
    for a, b in zip(s_sorted, d_sorted):
        assert len(a) == len(b)
        assert all(_close(x, y) for x, y in zip(a, b)), (a, b)
