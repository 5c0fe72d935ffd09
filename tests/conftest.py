"""Shared fixtures: a local Spark session, the test-data folders and a DuckDB comparison helper."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os
import tempfile

import duckdb
import pytest

from relspark.session import build_session
from relspark.sources.tables import TABLE_SPECS


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("relspark-tests", master="local[4]", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="relspark-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value.to_integral() else value.quantize(decimal.Decimal("0.000001"))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def duck_rows(base_dir: str, sql: str, extra_views: dict | None = None):
    con = duckdb.connect()
    for name in list(TABLE_SPECS):
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name, path in (extra_views or {}).items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/*.parquet')")
    rows = con.execute(sql).fetchall()
    con.close()
    return rows


def assert_same_rows(df, base_dir: str, sql: str, ordered: bool = False):
    """The Spark result equals the DuckDB result as a bag of rows (optionally in order)."""
    got = [tuple(norm(v) for v in r) for r in df.collect()]
    want = [tuple(norm(v) for v in r) for r in duck_rows(base_dir, sql)]
    if ordered:
        assert got == want
    else:
        gc, wc = collections.Counter(got), collections.Counter(want)
        missing = list((wc - gc).elements())[:5]
        extra = list((gc - wc).elements())[:5]
        assert gc == wc, f"rows differ: {len(got)} vs {len(want)}; missing {missing}; extra {extra}"
