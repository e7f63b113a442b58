"""Shared fixtures: one local Spark session and DuckDB views over the stored tables.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` (and the small ``odd``
copy with nulls and repeated rows) comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from logwarden.session import CHECKPOINT_CONF, build_session
from logwarden.sources.tables import TABLES, table_path


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def data_dir(name: str) -> str:
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", 8, "logwarden-tests")
    if not session.conf.get(CHECKPOINT_CONF, None) and not session.sparkContext.getCheckpointDir():
        # A core setting cannot change at run time; point the context at a scratch folder instead.
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="logwarden-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck_for(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        p = table_path(path, name)
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    return con


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def dataset(request):
    """(folder, duckdb connection) for each test data set."""
    path = data_dir(request.param)
    return path, duck_for(path)
