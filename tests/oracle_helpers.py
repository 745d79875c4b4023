"""Helpers shared by the tests: DuckDB over a table folder and row comparison."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb


def data_dir(name: str) -> str:
    """A table folder under ``TEST_DATA_DIR`` (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every Parquet table of the folder as a view of its name."""
    con = duckdb.connect()
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", round(v, 9) if math.isfinite(v) else v)
    if isinstance(v, Decimal):
        return ("d", str(v))
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(values) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in values), key=repr)


def assert_same_rows(spark_rows, oracle_rows) -> None:
    a, b = rows_of(spark_rows), rows_of(oracle_rows)
    if a != b:
        only_a = [r for r in a if r not in b][:5]
        only_b = [r for r in b if r not in a][:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only spark {only_a}; only oracle {only_b}")
