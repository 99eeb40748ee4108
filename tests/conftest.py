"""Shared fixtures: a local Spark session, the test tables and a DuckDB
connection over the same tables, plus a multiset comparison of results."""

from __future__ import annotations

import datetime as _dt
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ["trip_records", "staged_trips", "resent_trip_records", "run_ledger"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="fareline-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("fareline-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", f"{work}/warehouse")
        .config("spark.checkpoint.dir", f"{work}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{work}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, _dt.date) and not isinstance(v, _dt.datetime):
        return _dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item") and getattr(v, "ndim", 1) == 0:
        v = v.item()
        return None if isinstance(v, float) and math.isnan(v) else v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(v)
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(v) if not isinstance(v, float) else f"{v:.6f}") for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, ordered: bool = False) -> None:
    """The Spark result equals the expected rows as a multiset (or in order)."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = _rows(got), _rows(expected)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    if not ordered:
        g, e = sorted(g, key=_key), sorted(e, key=_key)
    for i, (x, y) in enumerate(zip(g, e)):
        bad = [(c, u, v) for c, u, v in zip(expected.columns, x, y) if not _close(u, v)]
        assert not bad, f"row {i} differs: {bad[:5]}"
