"""Shared fixtures: one local Spark session, the data folders and a DuckDB
comparison helper."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter
from datetime import date, datetime

import duckdb
import pytest

from loomkit.session import build_session

TABLES = ["basket_orders", "prior_lines", "train_lines", "products", "weather_stations",
          "station_log_lines", "reserve_readings", "temp_forecasts", "price_bars",
          "index_closes", "meter_readings", "bid_results", "documents", "city_month_temperatures"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=4)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="loomkit-test-ckpt-"))
    session.conf.set("loomkit.output.dir", tempfile.mkdtemp(prefix="loomkit-test-out-"))
    yield session
    session.stop()


def _root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _root()


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    if hasattr(v, "asDict"):
        return _norm(tuple(v), digits)
    if v is not None and type(v).__name__ == "Decimal":
        return _norm(float(v), digits)
    return v


def rows_of(df, columns=None, digits: int = 6) -> Counter:
    cols = columns or df.columns
    return Counter(tuple(_norm(x, digits) for x in r) for r in df.select(*cols).collect())


def sql_rows(data_dir: str, sql: str, digits: int = 6) -> Counter:
    con = duck(data_dir)
    return Counter(tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall())


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-5, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _pair_off(missing: Counter, extra: Counter) -> tuple[Counter, Counter]:
    """Match rows left over after exact comparison when they differ only in
    the last rounded digit of a float."""
    left = list(missing.elements())
    pool = list(extra.elements())
    unmatched = []
    for row in left:
        for i, cand in enumerate(pool):
            if _close(row, cand):
                pool.pop(i)
                break
        else:
            unmatched.append(row)
    return Counter(unmatched), Counter(pool)


def assert_same(df, data_dir: str, sql: str, digits: int = 6) -> None:
    got = rows_of(df, digits=digits)
    want = sql_rows(data_dir, sql, digits=digits)
    missing, extra = _pair_off(want - got, got - want)
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}")
