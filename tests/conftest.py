"""Shared fixtures: one local Spark session, the data folders, and DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]
WORKLOAD_TABLES = ["roster", "roster_changes", "csv_lines", "episodes", "lineitem", "orders", "customer", "nation", "region"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("recordflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        # Results must not depend on the session time zone; run the tests away from UTC.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{DATA_DIR}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{DATA_DIR}/odd"


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in WORKLOAD_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm_value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 9))
    if isinstance(v, dict):
        return ("d", tuple((k, _norm_value(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm_value(x) for x in v))
    return ("v", v)


def bag(table) -> list:
    """An Arrow table as a sorted list of normalised row tuples (an order-free bag)."""
    return sorted((tuple(_norm_value(v) for v in row.values()) for row in table.to_pylist()), key=repr)


def assert_same(df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    """The DataFrame holds exactly the rows of the DuckDB statement, with the same column names."""
    got = df.toArrow()
    exp = con.sql(sql).arrow()
    if hasattr(exp, "read_all"):
        exp = exp.read_all()
    assert got.column_names == exp.column_names
    assert got.num_rows == exp.num_rows
    g, e = bag(got), bag(exp)
    if g != e:
        missing = [r for r in e if r not in set(g)][:3]
        extra = [r for r in g if r not in set(e)][:3]
        raise AssertionError(f"rows differ; missing {missing}, extra {extra}")
