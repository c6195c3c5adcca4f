"""Compare a Spark result with the same query written in SQL and run by DuckDB."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for file in os.listdir(folder):
        name, kind = os.path.splitext(file)
        if kind == ".parquet":
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, file)}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, decimal.Decimal):
        return ("num", round(float(v), 6))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 6))
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, datetime.datetime):
        return ("ts", v.replace(tzinfo=None))
    if isinstance(v, datetime.date):
        return ("date", v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(spark_df, folder: str, sql: str, ignore=()):
    expected_cols, expected = duckdb_rows(folder, sql)
    got_cols = spark_df.columns
    assert [c.lower() for c in got_cols] == [c.lower() for c in expected_cols], (got_cols, expected_cols)
    keep = [i for i, c in enumerate(got_cols) if c not in ignore]
    got = normalized([tuple(r[i] for i in keep) for r in spark_df.collect()])
    exp = normalized([tuple(r[i] for i in keep) for r in expected])
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert g == e, (g, e)
