"""Comparison of Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("green_trips", "yellow_trips", "fhv_trips", "hvfhv_trips", "taxi_zones", "ride_messages")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.000000001"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    return v


def rows(records) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in records]


def sort_key(r):
    return tuple((v is None, str(type(v)), str(v)) for v in r)


def assert_matches(spark_df, base: str, sql: str, ordered: bool = False) -> None:
    got = rows(spark_df.collect())
    want = rows(duck(base).execute(sql).fetchall())
    if not ordered:
        got, want = sorted(got, key=sort_key), sorted(want, key=sort_key)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} duckdb {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i} differs:\nspark  {g}\nduckdb {w}"
