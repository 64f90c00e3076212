"""Order-insensitive comparison of Spark results with DuckDB results."""

import datetime as dt
import math
import os

import duckdb

RAW = ("raw_claims", "raw_claim_logs", "raw_claim_payouts", "raw_claim_assignments", "raw_claim_estimates")


def duck(folder, tables=RAW):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, str(v))
                 for v in row)


def same_rows(left, right, *, rel=1e-9, abs_tol=1e-6, ordered=False):
    """Assert two lists of tuples hold the same rows (floats within tolerance)."""
    a = [tuple(_norm(v) for v in r) for r in left]
    b = [tuple(_norm(v) for v in r) for r in right]
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    if not ordered:
        a.sort(key=_key)
        b.sort(key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y)
        for j, (u, w) in enumerate(zip(x, y)):
            if isinstance(u, float) and isinstance(w, (float, int)) and not isinstance(w, bool):
                assert math.isclose(u, w, rel_tol=rel, abs_tol=abs_tol), f"row {i} col {j}: {u} != {w}\n{x}\n{y}"
            elif isinstance(w, float) and isinstance(u, int) and not isinstance(u, bool):
                assert math.isclose(u, w, rel_tol=rel, abs_tol=abs_tol), f"row {i} col {j}: {u} != {w}"
            else:
                assert u == w, f"row {i} col {j}: {u!r} != {w!r}\n{x}\n{y}"


def check_against_sql(df, con, sql, *, ordered=False):
    """Compare a Spark DataFrame with a DuckDB query: column names and rows."""
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    expected = result.fetchall()
    assert df.columns == names, f"columns differ:\n{df.columns}\n{names}"
    same_rows(df.collect(), expected, ordered=ordered)
