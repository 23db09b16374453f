"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB comparer."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from deanery.session import build_session
from deanery.sources.tables import SCHEMAS, Tables, table_path


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "deanery-tests", shuffle_partitions=4)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="deanery-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def tables(spark, sf_dir):
    return Tables(spark, sf_dir)


def duck(sf: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SCHEMAS:
        path = table_path(sf, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return value
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def assert_same(df, sql: str, sf: str, ordered: bool = False) -> None:
    """The Spark result equals DuckDB's answer to ``sql`` over the same tables."""
    got = rows_of(df)
    con = duck(sf)
    want = [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    if not ordered:
        def key(r):
            return tuple((v is None, str(type(v)), str(round(v, 4) if isinstance(v, float) else v)) for v in r)
        got, want = sorted(got, key=key), sorted(want, key=key)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None and abs(float(a) - float(b)) < 1e-9 * max(1.0, abs(float(b))), (g, w)
            else:
                assert a == b, (g, w)
