"""Comparing Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

from marketlens.sources.schemas import RAW_TABLES


def duck_connection(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(location, f"{t}.parquet")
        con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(v)
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def _close(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        return a == b or abs(a - b) <= rel * max(abs(a), abs(b), 1e-12)
    return a == b


def _key(row):
    return tuple((x is None, str(x) if not isinstance(x, float) else f"{x:.6e}") for x in row)


def assert_same_rows(spark_df, con, sql: str, ordered: bool = False, rel: float = 1e-9) -> None:
    """The Spark result equals the SQL result: same columns, same rows (as a multiset unless ``ordered``)."""
    cols, expected = duck_rows(con, sql)
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    got = spark_rows(spark_df)
    assert len(got) == len(expected), (len(got), len(expected))
    if not ordered:
        got = sorted(got, key=_key)
        expected = sorted(expected, key=_key)
    for i, (g, e) in enumerate(zip(got, expected)):
        assert all(_close(x, y, rel) for x, y in zip(g, e)), f"row {i}: spark {g} != sql {e}"
