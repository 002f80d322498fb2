"""Shared fixtures: a local Spark session, the test-data folder and a DuckDB comparison helper."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from streakline.schemas import RAW_SCHEMAS
from streakline.session import build_session

RAW_TABLES = list(RAW_SCHEMAS)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="streakline-test-")
    session = build_session("local[4]", "streakline-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return f"{data_root}/sf0.1"


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every raw table of `source_dir` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = f"{source_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), (round(x, 6) if isinstance(x, float) else x) if x is not None else 0)
                 for x in row)


def assert_same_rows(spark_df, sql: str, source_dir: str, rel: float = 1e-9) -> int:
    """Compare a Spark result with DuckDB SQL as multisets of rows (columns by position)."""
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    con = duck(source_dir)
    want_rel = con.execute(sql)
    want = [tuple(_norm(v) for v in r) for r in want_rel.fetchall()]
    cols = [d[0] for d in want_rel.description]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    assert len(got) == len(want), (len(got), len(want))
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), (g, w)
            else:
                assert a == b, (g, w)
    return len(got)
