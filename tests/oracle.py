"""Compare a Spark result with the same result stated in SQL and run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb


def duck_frame(sql: str, tables_dir: str):
    con = duckdb.connect()
    for f in sorted(Path(tables_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    try:
        cur = con.execute(sql)
        columns = [d[0] for d in cur.description]
        return columns, [dict(zip(columns, r)) for r in cur.fetchall()]
    finally:
        con.close()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.{digits}g}")
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    try:
        import numpy as np

        if isinstance(v, np.generic):
            return _norm(v.item(), digits)
    except ImportError:
        pass
    return v


def rows_of(records, columns, digits):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c], digits) for c in columns))
    return out


def _key(t):
    return tuple((x is None, str(type(x)), str(x)) for x in t)


def assert_matches_sql(df, sql: str, tables_dir: str, digits: int = 9) -> None:
    exp_columns, exp_records = duck_frame(sql, tables_dir)
    columns = list(df.columns)
    assert columns == exp_columns, (columns, exp_columns)
    got = rows_of([r.asDict(recursive=True) for r in df.collect()], columns, digits)
    want = rows_of(exp_records, columns, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got_sorted, want_sorted = sorted(got, key=_key), sorted(want, key=_key)
    for a, b in zip(got_sorted, want_sorted):
        assert a == b, f"first difference:\n spark  {a}\n duckdb {b}"
