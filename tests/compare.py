"""Comparing Spark results with DuckDB results of the reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = ("invoice_lines", "loaded_lines", "sheet_rows", "landing_listing", "load_requests")


def duckdb_rows(sql: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def assert_same_rows(spark_rows, duck_rows, ordered_keys: int = 0) -> None:
    a = normalized(spark_rows)
    b = normalized(duck_rows)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y), f"column counts differ: {x} vs {y}"
        for u, w in zip(x, y):
            if isinstance(u, float) and isinstance(w, float):
                assert math.isclose(u, w, rel_tol=1e-7, abs_tol=1e-6), f"{x} vs {y}"
            else:
                assert u == w, f"{x} vs {y}"
