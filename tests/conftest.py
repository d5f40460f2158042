"""Shared fixtures: one local Spark session, the test tables, and a DuckDB connection with
the same tables registered as views under their names."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tabwright-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            con.execute(
                f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, name)}')"
            )
    return con


class Approx(float):
    """A double compared with a relative tolerance of 1e-9 (absolute 1e-9 near zero), so
    sums taken in another order still compare equal."""

    def __eq__(self, other):
        return isinstance(other, float) and math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-9)

    def __hash__(self):
        return 0

    def __repr__(self):
        return f"{float(self):.6g}"


def normalize(value):
    """Comparable form of a result value: doubles compared with a tolerance, decimals as
    doubles, rows and maps as sorted tuples, timestamps without their zone."""
    if isinstance(value, float):
        return "nan" if math.isnan(value) else Approx(value)
    if isinstance(value, Decimal):
        return Approx(float(value))
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def bag(rows) -> list:
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=repr)
