"""Shared fixtures: one local Spark session and DuckDB views of the tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table folders
comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from scorewell.session import build_session, use_checkpoint_dir_if_unset

TABLES = ["salary_train", "salary_test", "salary_truth", "cost_of_living", "country_facts",
          "submissions", "vote_cases", "vector_pairs", "labelled_points", "student_answers",
          "gradebook_lines", "country_series", "national_series", "events"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=8)
    use_checkpoint_dir_if_unset(session, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-row tables beside the scale folders")
    return path


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(spark_df, duck_df: pd.DataFrame, key: list[str], tol: float = 1e-9):
    """Compare a Spark result with a DuckDB result row by row on ``key``."""
    a = spark_df.toPandas()
    cols = list(a.columns)
    b = duck_df[cols]
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    rows_a = sorted((tuple(_norm(v) for v in r) for r in a.itertuples(index=False)),
                    key=lambda r: tuple(str(r[cols.index(k)]) for k in key))
    rows_b = sorted((tuple(_norm(v) for v in r) for r in b.itertuples(index=False)),
                    key=lambda r: tuple(str(r[cols.index(k)]) for k in key))
    for ra, rb in zip(rows_a, rows_b):
        assert _close(ra, rb, tol), f"row differs:\n spark  {ra}\n duckdb {rb}"
