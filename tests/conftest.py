"""Shared fixtures: one local Spark session, the data folders and a DuckDB connection."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from chronolake.session import local_session

TABLES = [
    "purchase",
    "product_item",
    "purchase_extra_info",
    "purchase_receipt",
    "landed_csv_line",
    "run_calendar",
    "quality_rule",
]


@pytest.fixture(scope="session")
def spark():
    session = local_session("chronolake-tests", cores=4, shuffle_partitions=8)
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return f"{data_root}/sf0.001"


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con


@pytest.fixture(scope="session")
def duck_small(small):
    return duck_for(small)
