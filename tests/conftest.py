"""Shared fixtures: one local Spark session, the test tables, and DuckDB views over them.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``, ``sf0.1``
and ``odd`` (a small copy of the tables with nulls, repeated rows and keys).
"""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("ratings", "personal_ratings", "movies", "rating_lines", "text_lines", "zip_codes")


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.driver.memory", "4g")
               .config("spark.checkpoint.dir", scratch)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch(spark) -> str:
    """A fresh folder below the session's checkpoint root."""
    root = spark.conf.get("spark.checkpoint.dir")
    return tempfile.mkdtemp(prefix="t-", dir=root)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(_data_root(), "odd")


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def data_dir(request) -> str:
    return os.path.join(_data_root(), request.param)


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    """A comparable form of one value: floats to 6 significant digits, times in UTC."""
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if v.is_integer() and abs(v) < 2**53:
            return ("i", int(v))
        return ("f", float(f"{v:.6g}"))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x) for x in v))
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, int) and not isinstance(v, bool):
        return ("i", v)
    return ("v", v)


def rows(records) -> list:
    return [tuple(norm(x) for x in rec) for rec in records]


def assert_same_as_sql(df, data_dir: str, sql: str, ordered: bool = False) -> None:
    """The DataFrame holds exactly the rows (and column names) of ``sql`` over the tables."""
    got = rows(df.collect())
    cur = duck(data_dir).execute(sql)
    expected_cols = [d[0] for d in cur.description]
    expected = rows(cur.fetchall())
    assert list(df.columns) == expected_cols
    if not ordered:
        got, expected = sorted(got, key=repr), sorted(expected, key=repr)
    assert len(got) == len(expected)
    assert got == expected
