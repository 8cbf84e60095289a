"""Shared fixtures: one local SparkSession, DuckDB views over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os
import tempfile

import pytest


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder with the test tables")
    return root


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession
    scratch = tempfile.mkdtemp(prefix="fleetlens-test-")
    session = (SparkSession.builder.master("local[*]").appName("fleetlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
               .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


_DUCK = {}


def duck_for(base_dir: str):
    import duckdb
    if base_dir not in _DUCK:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for name in sorted(os.listdir(base_dir)):
            if name.endswith(".parquet"):
                table = name[: -len(".parquet")]
                con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{base_dir}/{name}')")
        _DUCK[base_dir] = con
    return _DUCK[base_dir]


def _norm(v):
    if v is not None and not isinstance(v, (list, tuple, str, bytes)) and _is_na(v):
        return None
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day).isoformat(sep=" ")
    if v is None or (not isinstance(v, (list, tuple, str, bytes)) and _is_na(v)):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    return v


def _is_na(v):
    try:
        import pandas as pd
        res = pd.isna(v)
        return bool(res) if not hasattr(res, "__len__") else False
    except (TypeError, ValueError):
        return False


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0)
                 if not isinstance(x, tuple) else (False, "tuple", str(x)) for x in row)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, sql: str, base_dir: str, ordered: bool = False):
    """Spark's result equals DuckDB's for ``sql`` as a multiset of rows."""
    con = duck_for(base_dir)
    expected_df = con.execute(sql).df()
    got_pdf = spark_df.toPandas()
    assert list(got_pdf.columns) == list(expected_df.columns), (
        list(got_pdf.columns), list(expected_df.columns))
    got = [tuple(_norm(v) for v in r) for r in got_pdf.astype(object).itertuples(index=False)]
    exp = [tuple(_norm(v) for v in r) for r in expected_df.astype(object).itertuples(index=False)]
    got = [tuple(None if (isinstance(v, float) and math.isnan(v)) else v for v in r) for r in got]
    exp = [tuple(None if (isinstance(v, float) and math.isnan(v)) else v for v in r) for r in exp]
    assert len(got) == len(exp), (len(got), len(exp))
    if not ordered:
        got = sorted(got, key=_key)
        exp = sorted(exp, key=_key)
    for g, e in zip(got, exp):
        assert len(g) == len(e) and all(_close(x, y) for x, y in zip(g, e)), (g, e)
