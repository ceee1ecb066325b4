"""Shared fixtures: one local Spark session, the table folders, and DuckDB over the same tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from quarry.session import build_session

TABLES = ["sessions", "hits", "transactions", "customers", "resumes", "exchange_rates", "interactions",
          "questions", "lectures", "rounds", "images"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    extra = {}
    if not os.environ.get("SPARK_CHECKPOINT_DIR_SET"):
        extra["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="quarry-test-ckpt-")
    session = build_session("local[4]", "quarry-tests", 8, extra)
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def root(request) -> str:
    base = data_dir()
    path = os.path.join(base, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(base.rstrip("/")), request.param)
    return path


@pytest.fixture(scope="session")
def small_root() -> str:
    return os.path.join(data_dir(), "sf0.01")


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck_cache():
    cache: dict[str, duckdb.DuckDBPyConnection] = {}

    def get(root: str):
        if root not in cache:
            cache[root] = duck_for(root)
        return cache[root]
    return get
