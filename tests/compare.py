"""Comparing a Spark result with DuckDB SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = [
    "feed_log", "agg_trades", "book_snapshots", "ticker_snapshots", "storage_catalog",
    "symbol_names", "watchlist", "users", "signup_requests",
]
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def duckdb_rows(sql: str, sf_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    rows = df.select(*cols).collect()
    return list(df.columns), [tuple(_norm(v) for v in r) for r in rows]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return (v - EPOCH) // dt.timedelta(microseconds=1)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "as_tuple") and not isinstance(v, (int, float)):
        return float(v)
    return v


def _key(row):
    return tuple(("~" if v is None else (f"{v:.6g}" if isinstance(v, float) else str(v))) for v in row)


def assert_same_rows(spark_result: tuple, expected: tuple, rel: float = 1e-9) -> None:
    s_names, s_rows = spark_result
    r_names, r_rows = expected
    assert s_names == r_names, f"columns differ: {s_names} vs {r_names}"
    assert len(s_rows) == len(r_rows), f"row counts differ: {len(s_rows)} vs {len(r_rows)}"
    s_sorted, r_sorted = sorted(s_rows, key=_key), sorted(r_rows, key=_key)
    for a, b in zip(s_sorted, r_sorted):
        for name, x, y in zip(s_names, a, b):
            if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-12), f"{name}: {x} vs {y} in {a} / {b}"
            elif isinstance(y, float) and isinstance(x, int) and not isinstance(x, bool):
                assert math.isclose(x, y, rel_tol=rel), f"{name}: {x} vs {y}"
            else:
                assert x == y, f"{name}: {x!r} vs {y!r} in\n{a}\n{b}"
