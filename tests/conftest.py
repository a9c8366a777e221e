"""Shared fixtures: one local Spark session and the test-data folder.

TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from streamscore.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01, sf0.1 and odd")
    return folder


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "streamscore-tests", master="local[4]", shuffle_partitions=4,
        extra={"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


def norm(value):
    """A comparable form of a result value."""
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 6)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, list):
        return tuple(norm(v) for v in value)
    if getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def as_rows(records) -> list:
    return sorted((tuple(norm(v) for v in r) for r in records), key=repr)


def duck(folder: str):
    """A DuckDB connection with every table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{folder}/{name}'")
    return con


def same_as_sql(df, folder: str, sql: str) -> tuple[list, list]:
    """Both results as sorted rows. Rows are matched on what isn't a float;
    floats that agree to within 1e-6 become the expected ones."""
    got, want = ([tuple(r) for r in rows] for rows in (
        df.collect(), duck(folder).execute(sql).fetchall()))

    def order(row):
        return (repr([norm(v) for v in row if not isinstance(v, float)]),
                [(math.isnan(v), v) for v in row if isinstance(v, float)])

    got, want = sorted(got, key=order), sorted(want, key=order)
    if len(got) == len(want):
        got = [tuple(b if isinstance(a, float) and isinstance(b, float)
                     and math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6) else a
                     for a, b in zip(x, y)) if len(x) == len(y) else x for x, y in zip(got, want)]
    return as_rows(got), as_rows(want)
