"""Compare a Spark result with a DuckDB statement over the same stored tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb


def duck(root: str, sql: str):
    con = duckdb.connect()
    for p in sorted(Path(root).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_matches(df, root: str, sql: str):
    cols, expected = duck(root, sql)
    assert list(df.columns) == list(cols), f"columns {df.columns} != {cols}"
    got = sorted(rows_of(df), key=_key)
    want = sorted([tuple(_norm(v) for v in r) for r in expected], key=_key)
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} expected"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
