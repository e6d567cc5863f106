"""Helpers shared by the tests: snapshot folders, DuckDB views and row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

RAW_TABLES = ("title_basics_next", "name_basics_raw", "title_akas_raw", "title_basics_raw", "title_crew_raw",
              "title_episode_raw", "title_principals_raw", "title_ratings_raw", "ratings_feed")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def snapshot(name: str) -> str:
    """Folder of one snapshot: sf0.001, sf0.01, sf0.1 or odd."""
    return os.path.join(data_root(), name)


def duck(raw_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(raw_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, Decimal):
        return round(float(v), digits) + 0.0
    if hasattr(v, "asDict"):
        return norm(v.asDict(), digits)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    return v


def rows_of_spark(df, digits: int = 6) -> list[tuple]:
    return [tuple(norm(x, digits) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str, digits: int = 6) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(norm(x, digits) for x in r) for r in cur.fetchall()]


def diff_rows(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"only left ({sum((ca - cb).values())}): {only_a}\nonly right ({sum((cb - ca).values())}): {only_b}"


def assert_matches_sql(df, raw_dir: str, sql: str, digits: int = 6, check_columns: bool = True):
    con = duck(raw_dir)
    cols, expected = rows_of_sql(con, sql, digits)
    if check_columns:
        assert df.columns == cols, f"columns {df.columns} != {cols}"
    got = rows_of_spark(df, digits)
    assert Counter(got) == Counter(expected), diff_rows(got, expected)
