"""Helpers shared by the tests: row normalisation and comparison with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter
from pathlib import Path

import duckdb

SOURCE_TABLES = ["events_raw", "groups_raw", "users_raw", "venues_raw", "pages", "documents"]


def data_root() -> Path:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return Path(os.environ["TEST_DATA_DIR"])


def norm(v):
    """A hashable, engine-neutral form of a value."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)):
        return int(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in row) for row in df.collect()]


def duck_connection(source_dir: str | Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        path = Path(source_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(norm(x) for x in row) for row in rel.fetchall()]


def _coarse(v):
    if isinstance(v, float):
        return ("f", round(v, 2))
    if isinstance(v, tuple):
        return ("t", tuple(_coarse(x) for x in v))
    return ("v", "" if v is None else str(v))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-5)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def diff_rows(left: list[tuple], right: list[tuple], limit: int = 5) -> str:
    """Empty when both row multisets agree (floats to 1e-5); else a description."""
    a, b = Counter(left), Counter(right)
    only_left = list((a - b).elements())
    only_right = list((b - a).elements())
    if not only_left and not only_right:
        return ""
    if len(only_left) == len(only_right):
        pairs = zip(sorted(only_left, key=_coarse), sorted(only_right, key=_coarse))
        if all(_close(x, y) for x, y in pairs):
            return ""
    return (f"{len(left)} vs {len(right)} rows; only in first ({len(only_left)}): {only_left[:limit]}\n"
            f"only in second ({len(only_right)}): {only_right[:limit]}")
