"""Compare a Spark job's result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from tillstar.sources.raw import RAW_TABLES


def duckdb_rows(raw_dir: str, sql: str, star=None) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` over the raw exports and, where ``star`` is given, its stored fact and calendar."""
    con = duckdb.connect()
    for table in ("fact_sales", "dim_date") if star else ():
        path = star.warehouse.path("gold", table, star.runs["gold"]).removeprefix("file:")
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}/*.parquet')")
    for name in RAW_TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(raw_dir, name + '.parquet')}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.date()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same(spark_df, raw_dir: str, sql: str, check_order: bool = False, star=None) -> None:
    """Same columns and the same multiset of rows (floats to 6 places)."""
    cols, expected = duckdb_rows(raw_dir, sql, star)
    got = spark_df.collect()
    assert spark_df.columns == cols, (spark_df.columns, cols)
    g = [tuple(_norm(v) for v in r) for r in got]
    e = [tuple(_norm(v) for v in r) for r in expected]
    if not check_order:
        g, e = sorted(g, key=_key), sorted(e, key=_key)
    if g != e:
        missing = [r for r in e if r not in g][:5]
        extra = [r for r in g if r not in e][:5]
        raise AssertionError(f"{len(g)} rows vs {len(e)} expected; missing {missing}; extra {extra}")
