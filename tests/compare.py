"""Row-set comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

INPUT_TABLES = ["song_records", "play_log", "arrivals", "airport_codes", "city_temperatures",
                "city_demographics", "label_lines"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(records, cols):
    return sorted((tuple(norm(r[c]) for c in cols) for r in records), key=key)


def spark_rows(df, cols):
    return rows_of([r.asDict(recursive=True) for r in df.collect()], cols)


def duck_rows(con, sql, cols):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return rows_of([dict(zip(names, r)) for r in cur.fetchall()], cols)


def assert_same(df, con, sql, ignore=()):
    cur = con.execute(f"SELECT * FROM ({sql}) LIMIT 0")
    sql_cols = [d[0] for d in cur.description]
    cols = [c for c in df.columns if c in sql_cols and c not in ignore]
    missing = [c for c in df.columns if c not in sql_cols and c not in ignore]
    assert not missing, f"columns absent from the reference SQL: {missing}"
    got = spark_rows(df, cols)
    want = duck_rows(con, sql, cols)
    if got != want:
        gs, ws = set(got), set(want)
        extra = sorted(gs - ws, key=key)[:5]
        lost = sorted(ws - gs, key=key)[:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; extra {extra}; missing {lost}")
