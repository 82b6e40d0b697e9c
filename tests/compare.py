"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("grid_domains", "grid_points", "grid_files", "field_cells", "model_specs",
          "model_params")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of_spark(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def assert_same(spark_df, sql: str, data_dir: str, digits: int = 6, columns=None):
    columns = columns or spark_df.columns
    got = sorted((tuple(_norm(v, digits) for v in r) for r in rows_of_spark(spark_df, columns)),
                 key=_key)
    res = duck(data_dir).sql(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    want = sorted((tuple(_norm(r[i], digits) for i in idx) for r in res.fetchall()), key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    bad = []
    for g, w in zip(got, want):
        if g != w:
            for a, b in zip(g, w):
                if isinstance(a, float) and isinstance(b, float) and abs(a - b) <= 10 ** -(digits - 1) * max(1, abs(b)):
                    continue
                if a != b:
                    bad.append((g, w))
                    break
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
