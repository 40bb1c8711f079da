"""Shared fixtures: one local Spark session, the test tables and DuckDB."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import SparkSession

from wordcast.session import recommended_conf


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    builder = SparkSession.builder.master("local[*]").appName("wordcast-tests")
    for k, v in recommended_conf(8).items():
        builder = builder.config(k, v)
    session = (builder.config("spark.driver.memory", "8g")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(tables_dir: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("ngram_lines", "corpus_settings", "context_requests", "eval_sentences"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None) if v.utcoffset() is None else (v - v.utcoffset()).replace(tzinfo=None)
    return v


def _coarse(v):
    """Sort key: doubles rounded coarsely so rows that differ only by
    summation order sort together."""
    if isinstance(v, float):
        return ("f", 0.0 if abs(v) < 1e-12 else float(f"{v:.6g}"))
    if isinstance(v, tuple):
        return ("t", tuple(_coarse(x) for x in v))
    return ("v", repr(v))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(actual, expected) -> tuple[bool, str]:
    """Compare two row multisets; doubles agree within a relative 1e-9 (or an
    absolute 1e-12), since sums of doubles depend on the order of addition."""
    a = sorted((tuple(_norm(x) for x in r) for r in actual), key=_coarse)
    e = sorted((tuple(_norm(x) for x in r) for r in expected), key=_coarse)
    if len(a) != len(e):
        missing = list((Counter(map(repr, e)) - Counter(map(repr, a))).elements())[:3]
        return False, f"{len(a)} vs {len(e)} rows; e.g. missing {missing}"
    for x, y in zip(a, e):
        if not _close(x, y):
            return False, f"first difference: {x} vs {y}"
    return True, ""
