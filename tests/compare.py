"""Helpers to compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

RAW = ("circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times", "qualifying", "tyres", "sprint_laps")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).tz_localize(None).isoformat() if pd.Timestamp(v).tzinfo else pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _cell(v.item())
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def rows(records, columns) -> list[tuple]:
    out = [tuple(_cell(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df, columns):
    return rows([r.asDict() for r in df.select(*columns).collect()], columns)


def duck_rows(con, sql):
    rel = con.sql(sql)
    cols = rel.columns
    data = [dict(zip(cols, t)) for t in rel.fetchall()]
    return cols, rows(data, cols)


def assert_same(spark_df, con, sql, rel_tol=1e-9):
    columns, expected = duck_rows(con, sql)
    missing = [c for c in columns if c not in spark_df.columns]
    assert not missing, f"columns missing from the Spark result: {missing}"
    actual = spark_rows(spark_df, columns)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        for x, y, c in zip(a, e, columns):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-6), (c, a, e)
            else:
                assert x == y, (c, a, e)
