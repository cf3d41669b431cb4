"""Test helpers: compare a Spark result with SQL run by DuckDB over the
same Parquet tables, as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

from dockflow.sources.tables import KIOSK_READINGS, TABLE_NAMES, WEATHER_REFETCHES, table_path

PLAN_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
                        "dockflow", "plans")


SQL_DIRS = [PLAN_DIR, os.path.join(os.path.dirname(PLAN_DIR), "streaming")]


def sql_text(name: str) -> str:
    for folder in SQL_DIRS:
        path = os.path.join(folder, f"{name}.sql")
        if os.path.exists(path):
            with open(path) as f:
                return f.read()
    raise FileNotFoundError(name)


def duck_rows(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in (*TABLE_NAMES, KIOSK_READINGS, WEATHER_REFETCHES):
        path = table_path(base, t)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            return ("ts", round(v.timestamp() * 1_000_000))
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, decimal.Decimal):
        return ("num", v.normalize() if v == v else v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return ("num", decimal.Decimal(v))
    if isinstance(v, float):
        return ("num", decimal.Decimal(repr(round(v, 9))))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def as_counter(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


def assert_same(df, base: str, sql_name: str, sql: str | None = None):
    """The Spark DataFrame equals the SQL result (names, then rows)."""
    cols, expected = duck_rows(base, sql if sql is not None else sql_text(sql_name))
    assert df.columns == cols, (df.columns, cols)
    got = as_counter(df.collect())
    want = as_counter(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sql_name}: {sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
    return sum(want.values())
