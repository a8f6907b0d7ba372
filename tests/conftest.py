"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("loanlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", os.path.join(work, "warehouse"))
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
    session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def _norm(v, digits: int = 9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def normalized_rows(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return a == b or math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and _close(float(a), float(b), rel)
    return a == b


def assert_rows_close(got_rows, exp_rows, rel: float = 1e-9) -> None:
    got = normalized_rows([tuple(r) for r in got_rows], 6)
    exp = normalized_rows([tuple(r) for r in exp_rows], 6)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    raw_got = sorted([tuple(r) for r in got_rows], key=lambda r: _key6(r))
    raw_exp = sorted([tuple(r) for r in exp_rows], key=lambda r: _key6(r))
    bad = [(g, e) for g, e in zip(raw_got, raw_exp)
           if len(g) != len(e) or not all(_close(x, y, rel) for x, y in zip(g, e))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:2]}"


def _key6(r):
    """Sort key: values to 6 digits first, so last-bit differences align; full values break ties."""
    coarse = tuple((x is None, str(type(_norm(x, 6))), _norm(x, 6) if x is not None else 0) for x in r)
    fine = tuple((x is None, str(type(_norm(x, 15))), _norm(x, 15) if x is not None else 0) for x in r)
    return coarse, fine


def assert_same_rows(df, data_dir: str, sql: str, rel: float = 1e-9) -> None:
    cols, expected = duckdb_rows(data_dir, sql)
    assert df.columns == cols, f"columns differ:\n{df.columns}\n{cols}"
    assert_rows_close(df.collect(), expected, rel)
