"""Helpers that compare a Spark result with a DuckDB statement as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("listen_records", "landed_lines", "api_responses", "crawled_columns", "panel_artist_plays", "panel_artist_genres")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(tables_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits=9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def spark_rows(df, digits=9):
    return [tuple(_norm(x, digits) for x in r) for r in df.collect()]


def duck_rows(con, sql, digits=9):
    return [tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall()]


def duck_columns(con, sql):
    return [d[0] for d in con.execute(sql).description]


def diff(a, b, limit=5):
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return only_a, only_b


def assert_same(df, con, sql, digits=9):
    assert df.columns == duck_columns(con, sql), (df.columns, duck_columns(con, sql))
    a = spark_rows(df, digits)
    b = duck_rows(con, sql, digits)
    only_a, only_b = diff(a, b)
    assert not only_a and not only_b, (
        f"{len(a)} spark rows vs {len(b)} duckdb rows\nonly spark: {only_a}\nonly duckdb: {only_b}")
