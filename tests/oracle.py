"""Compare a Spark result with the same query written in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, digits)
    if isinstance(v, int):
        return round(float(v), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(round(x, 3)) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True


def assert_same(spark_df, tables_dir: str, sql: str, ignore=(), digits: int = 9):
    """Order-insensitive equality of two results on their shared columns."""
    spark_rows = spark_df.collect()
    s_cols = spark_df.columns
    d_cols, d_rows = duck(tables_dir, sql)
    cols = [c for c in s_cols if c not in ignore]
    missing = [c for c in cols if c not in d_cols]
    assert not missing, f"oracle lacks columns {missing}"
    si = [s_cols.index(c) for c in cols]
    di = [d_cols.index(c) for c in cols]
    left = sorted((tuple(_norm(r[i], digits) for i in si) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(r[i], digits) for i in di) for r in d_rows), key=_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} oracle {len(right)}"
    bad = [(a, b) for a, b in zip(left, right) if not _close(a, b)]
    assert not bad, f"{len(bad)} rows differ, first: spark={bad[0][0]} oracle={bad[0][1]} cols={cols}"
