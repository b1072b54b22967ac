"""Shared fixtures: one local Spark session and DuckDB comparison helpers.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` inputs comes
from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from candlewick.schema import INPUT_TABLES
from candlewick.session import build_session, ensure_checkpoint_dir


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "candlewick-tests",
        master="local[8]",
        shuffle_partitions=8,
        conf={"spark.ui.enabled": "false", "spark.driver.memory": "8g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="candlewick-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in INPUT_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    return duck_connection(data_dir).execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if not isinstance(v, (list, tuple, dict)) and not hasattr(v, "__len__") and pd.isna(v):
        return None
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and hasattr(v, "__len__")):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    rows = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def _same(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "date") and not hasattr(b, "date"):
        a = a.date()
    if hasattr(b, "date") and not hasattr(a, "date"):
        b = b.date()
    return a == b


def assert_matches(
    actual: pd.DataFrame,
    expected: pd.DataFrame,
    key: list[str] | None = None,
    rel: float = 1e-7,
    abs_: float = 1e-7,
) -> None:
    """Row-set equality with float tolerance; rows matched by ``key`` if given."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    cols = list(actual.columns)
    if key:
        a = actual.sort_values(key, kind="stable").reset_index(drop=True)
        e = expected.sort_values(key, kind="stable").reset_index(drop=True)
        ra = [tuple(_norm(v) for v in r) for r in a[cols].astype(object).itertuples(index=False, name=None)]
        re = [tuple(_norm(v) for v in r) for r in e[cols].astype(object).itertuples(index=False, name=None)]
    else:
        ra, re = _rows(actual, cols), _rows(expected, cols)
    bad = []
    for x, y in zip(ra, re):
        if not all(_same(p, q, rel, abs_) for p, q in zip(x, y)):
            bad.append((x, y))
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
