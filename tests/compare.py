"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("patients", "risk_requests", "model_runs", "run_predictions", "importance_exports",
          "category_codes")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def normalise(rows, digits: int = 4):
    """Rows as plain tuples, sorted by a coarsely rounded copy so that tiny
    float differences cannot change the order."""
    plain = [tuple(_norm(v, 15) for v in r) for r in rows]
    return sorted(plain, key=lambda r: repr(tuple(_norm(v, digits) for v in r)))


def _close(x, y, tol: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=tol, abs_tol=tol)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, tol) for a, b in zip(x, y))
    return x == y


def assert_same(spark_df, data_dir: str, sql: str, tol: float = 1e-6):
    cols, expected = duckdb_rows(data_dir, sql)
    got = spark_df.collect()
    assert spark_df.columns == cols, (spark_df.columns, cols)
    a, b = normalise(got), normalise(expected)
    assert len(a) == len(b), (len(a), len(b))
    mismatches = [(x, y) for x, y in zip(a, b) if not _close(x, y, tol)]
    assert not mismatches, mismatches[:5]
