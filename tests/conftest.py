"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the scale-factor folders comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from downfield.session import local_session

FEED_TABLES = ("plays", "backup_plays", "games", "teams", "leagues", "markets", "forecasts", "turnovers")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="downfield-tests-")
    session = local_session(app="downfield-tests", cores="8", shuffle_partitions=8,
                            checkpoint_dir=os.path.join(scratch, "checkpoints"))
    session.conf.set("downfield.output.dir", os.path.join(scratch, "out"))
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in FEED_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    return v


def _close(a, b, tol=1e-9):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def _sort_key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else str(v)))
                 for v in row)


def assert_same_rows(spark_df, duck_rel_df, columns=None, tol=1e-9):
    """Compare a Spark result with a DuckDB result as multisets of rows."""
    cols = list(columns or spark_df.columns)
    left = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    right_pd = duck_rel_df
    missing = [c for c in cols if c not in right_pd.columns]
    assert not missing, f"oracle lacks columns {missing}"
    right = [tuple(_norm(v) for v in row) for row in right_pd[cols].itertuples(index=False, name=None)]
    assert len(left) == len(right), f"row count {len(left)} != oracle {len(right)}"
    left.sort(key=_sort_key)
    right.sort(key=_sort_key)
    for i, (a, b) in enumerate(zip(left, right)):
        ok = all(_close(x, y, tol) for x, y in zip(a, b))
        assert ok, f"row {i} differs:\n spark  {a}\n oracle {b}"
