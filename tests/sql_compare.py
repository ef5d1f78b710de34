"""Comparing a Spark result with a DuckDB result as multisets of rows."""

import datetime
import math
import os

import duckdb

TABLES = ["dump_lines", "edge_lines", "graph_lines", "rank_lines", "index_lines", "search_requests", "table_changes"]


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple(
        (1, "nan" if math.isnan(v) else f"{v:.6e}") if isinstance(v, float) else (0, "") if v is None else (2, repr(v))
        for v in row
    )


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, relation):
    assert spark_df.columns == relation.columns
    a = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in relation.fetchall()), key=_key)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert all(_same(p, q) for p, q in zip(x, y)), (x, y)
