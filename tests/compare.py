"""Compare a Spark DataFrame with DuckDB reference SQL, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from tradelens.reference_sql import INPUT_TABLES


def duckdb_rows(sql: str, tables: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(df, sql: str, tables: str, ordered: bool = False) -> None:
    cols, expected = duckdb_rows(sql, tables)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == \
            [tuple(_norm(v) for v in r) for r in expected]
    g, e = normalize(got), normalize(expected)
    missing = list((e - g).items())[:5]
    extra = list((g - e).items())[:5]
    assert g == e, f"rows {sum(g.values())} vs {sum(e.values())}; missing {missing}; extra {extra}"
