"""Compare a Spark result with the same query stated in SQL and run in DuckDB."""

from __future__ import annotations

import datetime
import decimal
import os

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = ("accounts", "products", "sales_teams", "deals", "source_deals", "deal_uploads",
          "change_messages", "archive_files")


def normalize(value):
    """A hashable, engine-neutral form of one value."""
    if isinstance(value, Row):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict) and all(isinstance(k, str) for k in value):
        return tuple(normalize(v) for v in value.values())  # a struct, in field order
    if isinstance(value, dict):
        return tuple(sorted((normalize(k), normalize(v)) for k, v in value.items()))  # a map
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value.to_integral() else value
    return value


def rows_of(df: DataFrame) -> list[tuple]:
    return sorted((normalize(r) for r in df.collect()), key=repr)


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return sorted((normalize(r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df: DataFrame, data_dir: str, sql: str) -> None:
    got, want = rows_of(df), duck_rows(data_dir, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    missing = [r for r in want if r not in set(got)][:5]
    assert got == want, f"rows differ; expected but absent: {missing}"
