"""Shared Spark session and data folders for the tests.

The folder holding the sample data sets (sf0.001, sf0.01, sf0.1, odd) comes
from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile
from datetime import datetime, timezone

import duckdb
import pytest

from hearth.session import build_session
from hearth.sources.tables import DECLARED


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="hearth-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session("local[*]", "hearth-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in DECLARED:
        path = f"{data_dir}/{table}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{path}'")
    return con


def _norm(value):
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def same_rows(left, right) -> tuple[bool, str]:
    """Compare two row collections as multisets, floats to 6 decimals."""
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=repr)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=repr)
    if a == b:
        return True, ""
    only_a = [r for r in a if r not in b][:3]
    only_b = [r for r in b if r not in a][:3]
    return False, f"{len(a)} vs {len(b)} rows; only left {only_a}; only right {only_b}"
