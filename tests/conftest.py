"""Shared fixtures: one local Spark session, data folders and DuckDB views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from caredq.session import build_session, checkpoint_dir

PROJECT_TABLES = ("patients", "providers", "encounters", "claims_and_billing", "denials", "diagnoses",
                  "procedures", "medications", "lab_tests", "agent_runs", "chat_messages", "sql_answers")


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="caredq-tests", shuffle_partitions=4)
    # Uses spark.checkpoint.dir when the session names one; a local temporary folder otherwise.
    checkpoint_dir(session)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-data folder beside the scale folders")
    return path


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.fixture(scope="session")
def duck001(sf001):
    return duck_for(sf001)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="caredq-test-")
