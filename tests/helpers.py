"""Comparison helpers: run DuckDB SQL over a lake folder and compare row multisets."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

PLAN_DIR = Path(__file__).resolve().parent.parent / "sessionmart" / "plans"


def plan_sql(name: str) -> str:
    return (PLAN_DIR / f"{name}.sql").read_text()


def duck(lake_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(lake_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else repr(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, Decimal):
        return str(value)
    return value


def canon_rows(rows) -> list[tuple]:
    return [tuple(canon(v) for v in row) for row in rows]


def spark_rows(df) -> list[tuple]:
    return canon_rows(df.collect())


def duck_rows(lake_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(lake_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, canon_rows(cur.fetchall())


def assert_same_rows(df, lake_dir: str, sql: str, ordered: bool = False) -> None:
    cols, expected = duck_rows(lake_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = spark_rows(df)
    if ordered:
        assert got == expected
        return
    missing = Counter(expected) - Counter(got)
    extra = Counter(got) - Counter(expected)
    assert not missing and not extra, {"missing": list(missing.items())[:5], "extra": list(extra.items())[:5]}


def same_rows(left, right) -> bool:
    """Two DataFrames hold the same multiset of rows."""
    return Counter(spark_rows(left)) == Counter(spark_rows(right))
