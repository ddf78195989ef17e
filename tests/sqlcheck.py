"""Compare a DataFrame with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["classes", "students", "scores", "text_lines", "numbers", "events", "orders"]


def duck_rows(sql: str, folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    rel = con.execute(sql)
    return [d[0] for d in rel.description], rel.fetchall()


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    return v


def multiset(rows):
    return Counter(tuple(norm(x) for x in row) for row in rows)


def assert_matches_sql(df, sql: str, folder: str) -> None:
    cols, expected = duck_rows(sql, folder)
    assert list(df.columns) == cols
    got, want = multiset(df.collect()), multiset(expected)
    assert got == want, f"missing {list((want - got).items())[:3]} extra {list((got - want).items())[:3]}"
