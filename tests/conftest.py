"""Shared fixtures: one local Spark session, the test-data folder and DuckDB comparisons."""

from __future__ import annotations

import math
import os
import sys
import tempfile
from collections import Counter

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from scicorpus.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[*]", "scicorpus-tests", 8, {
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.scicorpus.outputDir": os.path.join(scratch, "out"),
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
    })
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def duckdb_rows(sql: str, folder: str, names=("oa_members", "oa_file_lists", "corpus_lines", "stop_words")):
    import duckdb

    con = duckdb.connect()
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.execute(sql)
    return Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())


def assert_same_rows(got: Counter, want: Counter):
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:2]!r} extra {list(extra)[:2]!r}")
