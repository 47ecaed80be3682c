"""Row comparison helpers shared by the tests."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb

TABLES = ("meter_readings", "meter_lines", "meter_messages")


def normalise(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return 0.0 if value == 0 else value
    if isinstance(value, Decimal):
        return value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def rows_of(values) -> list[tuple]:
    return [tuple(normalise(v) for v in row) for row in values]


def sort_key(row):
    return tuple((v is None, repr(v)) for v in row)


def duckdb_rows(data_dir, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in TABLES:
        path = f"{data_dir}/{table}.parquet"
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    return names, rows_of(result.fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool) -> None:
    if not ordered:
        actual, expected = sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert a == e, f"row {i}: {a} != {e}"
