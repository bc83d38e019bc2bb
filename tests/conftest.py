"""Shared fixtures: one local Spark session and DuckDB views of the raw tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets (and
``odd``, a small copy with nulls, repeated rows and repeated keys) comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from shopvigil.session import build_session

RAW_TABLES = ("behavior_topic", "access_lines", "login_lines", "order_lines")


def data_dir(name: str) -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the test table sets")
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = build_session("local[*]", "shopvigil-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(checkpoints),
    })
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(checkpoints))
    yield session
    session.stop()


_duck_cache: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(table_set: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables of ``table_set`` as views."""
    if table_set not in _duck_cache:
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        base = data_dir(table_set)
        for name in RAW_TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
        _duck_cache[table_set] = con
    return _duck_cache[table_set]
