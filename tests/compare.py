"""Comparing Spark results with reference SQL run on DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = ("observations", "observation_lines", "report_extracts", "country_aliases")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(tables_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 9))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if v is None:
        return ("n", None)
    return ("v", v)


def _key(row):
    return tuple((k, str(x)) for k, x in (_norm(v) for v in row))


def rows_equal(a, b, ordered: bool = False, rel: float = 1e-9) -> tuple[bool, str]:
    """Compare two row lists as multisets (or in order), floats with a relative tolerance."""
    a = [tuple(r) for r in a]
    b = [tuple(r) for r in b]
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    if not ordered:
        a = sorted(a, key=_key)
        b = sorted(b, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y):
            return False, f"row {i} widths differ: {x} vs {y}"
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return False, f"row {i}: {x} vs {y}"
                elif not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=1e-12):
                    return False, f"row {i}: {x} vs {y}"
            elif isinstance(u, dt.datetime) and isinstance(v, dt.datetime):
                if u.replace(tzinfo=None) != v.replace(tzinfo=None):
                    return False, f"row {i}: {x} vs {y}"
            elif u != v:
                return False, f"row {i}: {x} vs {y}"
    return True, ""
