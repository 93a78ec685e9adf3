"""Shared fixtures: one local Spark session and the extract folders."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import duckdb
import pytest

from saldo.sources.extracts import EXTRACT_NAMES, extract_path


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_dir(), sf)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    builder = (
        SparkSession.builder.master("local[8]")
        .appName("saldo-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="saldo-test-ckpt-"))
    yield session


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return Decimal(v).normalize() if v == v else v
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duckdb(folder: str, sql: str, names=EXTRACT_NAMES) -> list[tuple]:
    con = duckdb.connect()
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{extract_path(folder, name)}')")
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def multiset_diff(a: list[tuple], b: list[tuple], limit: int = 5):
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())
    only_b = list((cb - ca).elements())
    return only_a[:limit], only_b[:limit], len(only_a), len(only_b)


def assert_same_rows(spark_rows: list[tuple], sql_rows: list[tuple]):
    only_spark, only_sql, n1, n2 = multiset_diff(spark_rows, sql_rows)
    assert n1 == 0 and n2 == 0, f"{n1} rows only in Spark, e.g. {only_spark}; {n2} only in SQL, e.g. {only_sql}"
