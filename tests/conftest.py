"""Shared fixtures: one local Spark session and the test data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime
import os
import sys

import duckdb
import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from sitelens.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="sitelens-tests", shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every Parquet table of a folder as a view."""
    con = duckdb.connect()
    for name in ("sites_raw", "census_blocks", "zone_boundaries", "scenes", "band_tiles"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    return con


def _plain(v, ndigits):
    if isinstance(v, datetime.datetime):
        return v.timestamp()  # instants compare equal whatever the zone shown
    if ndigits is not None and isinstance(v, float):
        return round(v, ndigits)
    return v


def rows(df, ndigits: int | None = None):
    """Sorted plain tuples of a Spark DataFrame, doubles optionally rounded."""
    return sorted((tuple(_plain(v, ndigits) for v in r) for r in df.collect()), key=repr)


def sql_rows(con, sql: str, ndigits: int | None = None):
    return sorted((tuple(_plain(v, ndigits) for v in r) for r in con.sql(sql).fetchall()),
                  key=repr)
