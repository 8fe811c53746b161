"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ["ad_lake", "ad_lake_legacy", "ad_messages", "ad_log_files", "erasure_requests"]


def duck(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the tables of ``data_dir`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm_value(x):
    if isinstance(x, float):
        return round(x, 9)
    if isinstance(x, dt.datetime) and x.tzinfo is not None:
        return x.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(x, list):
        return tuple(_norm_value(v) for v in x)
    if isinstance(x, (bytes, bytearray)):
        return bytes(x)
    return x


def bag(rows) -> Counter:
    """Rows as a multiset of normalised tuples."""
    return Counter(tuple(_norm_value(v) for v in r) for r in rows)


def assert_same_rows(got, expected, label: str = "") -> None:
    a, b = bag(got), bag(expected)
    if a != b:
        only_a = list((a - b).items())[:5]
        only_b = list((b - a).items())[:5]
        raise AssertionError(f"{label}: {sum(a.values())} vs {sum(b.values())} rows\n"
                             f"only in result: {only_a}\nonly expected: {only_b}")
