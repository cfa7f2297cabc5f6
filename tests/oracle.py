"""Compare a Spark job's rows with a DuckDB query over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["tweets", "users", "user_lines", "user_updates", "follows", "graph_lines",
          "count_lines", "stop_words"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_duck(con, sql: str) -> list[tuple]:
    cur = con.execute(sql)
    return [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def rows_of_spark(df) -> list[tuple]:
    out = []
    for r in df.collect():
        vals = []
        for x in r:
            if hasattr(x, "asDict"):
                x = tuple(x)
            vals.append(_norm(x))
        out.append(tuple(vals))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_rows, duck_rows, ordered: bool = False):
    a, b = list(spark_rows), list(duck_rows)
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert x == y, f"row {i} differs: spark {x!r} vs sql {y!r}"
