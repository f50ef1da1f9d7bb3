"""Small frames built inside tests, and comparison with DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import DataFrame, SparkSession

from salesframe.schema import CLEAN_SCHEMA, EXTRACT_COLUMNS

CLEAN_DDL = ", ".join(f"{name} {dtype}" for name, dtype in CLEAN_SCHEMA)
EXTRACT_DDL = ", ".join(f"{name} string" for name in EXTRACT_COLUMNS)


def clean_lines(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Clean order lines; unspecified columns are NULL."""
    names = [n for n, _ in CLEAN_SCHEMA]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], CLEAN_DDL)


def extract_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw extract rows (all text); unspecified columns are NULL."""
    return spark.createDataFrame([tuple(r.get(n) for n in EXTRACT_COLUMNS) for r in rows], EXTRACT_DDL)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with a view per table of ``tables``."""
    con = duckdb.connect()
    for name in sorted(os.listdir(tables)):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{os.path.join(tables, name)}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return round(value, 6)
    if hasattr(value, "isoformat"):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_rows_close(actual, expected, rel=1e-9, ordered=False):
    """Compare row lists; floats compare with a relative tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    if not ordered:
        a = sorted(a, key=_key)
        e = sorted(e, key=_key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (ra, re_)
            else:
                assert x == y, (ra, re_)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(r) for r in con.execute(sql).fetchall()]
