"""Where the test tables lie, DuckDB views over them, and comparing rows."""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from pyspark.sql import Row

TABLE_NAMES = ("quad_lines", "dump_files", "graph_lists", "graph_labels", "place_terms")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, (list, dict, Row)):  # structs as tuples
        return (list if isinstance(v, list) else tuple)(_norm(x) for x in (v.values() if isinstance(v, dict) else v))
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def sql_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same_rows(actual: list[tuple], expected: list[tuple]):
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            if isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=1e-6, abs_tol=1e-9), (a, e)
            else:
                assert x == y, (a, e)
