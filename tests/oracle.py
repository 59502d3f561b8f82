"""Compare a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["comments", "incoming_comments", "predictions", "training_runs",
          "word_vectors", "stop_words", "grid_configs"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value, digits: int = 6):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        r = round(value, digits)
        return 0.0 if r == 0 else r
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v, digits) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(norm(v, digits) for v in value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(value, "toArray"):
        return tuple(norm(float(v), digits) for v in value.toArray())
    return value


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def rows_spark(df, digits: int = 6):
    return sorted((tuple(norm(v, digits) for v in r) for r in df.collect()), key=_key)


def rows_duck(con, sql: str, digits: int = 6):
    return sorted((tuple(norm(v, digits) for v in r) for r in con.sql(sql).fetchall()), key=_key)


def assert_same(df, con, sql: str, digits: int = 6):
    got = rows_spark(df, digits)
    want = rows_duck(con, sql, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
