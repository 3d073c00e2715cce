"""Shared fixtures: one local Spark session and access to the test tables."""

from __future__ import annotations

import decimal
import glob
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

from salesmart.session import ship_package

DATA_DIR = os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-tests-", dir="/tmp")
    session = (SparkSession.builder.master("local[4]").appName("salesmart-tests")
               .config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", scratch)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    ship_package(session, tempfile.mkdtemp(prefix="pyfiles-", dir="/tmp"))
    yield session


@pytest.fixture()
def workdir(spark):
    """A fresh folder for one test's written output."""
    return tempfile.mkdtemp(prefix="run-", dir=spark.conf.get("spark.checkpoint.dir"))


def duck_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        return "nan" if math.isnan(f) else float(f"{f:.9g}")
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def as_bag(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-9)
    return a == b


def _pair_close(missing: Counter, extra: Counter) -> tuple[Counter, Counter]:
    """Match rows that differ only by floating-point rounding."""
    left = list(missing.elements())
    right = list(extra.elements())
    unmatched = []
    for row in left:
        hit = next((i for i, other in enumerate(right)
                    if len(other) == len(row) and all(_close(a, b) for a, b in zip(row, other))), None)
        if hit is None:
            unmatched.append(row)
        else:
            right.pop(hit)
    return Counter(unmatched), Counter(right)


def assert_same_rows(df, expected_rows):
    got = as_bag([tuple(r) for r in df.collect()])
    want = as_bag(expected_rows)
    missing, extra = _pair_close(want - got, got - want)
    assert not missing and not extra, (
        f"{sum(missing.values())} missing e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected e.g. {list(extra)[:3]}")
