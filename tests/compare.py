"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("coaches", "crm_customers", "crm_meetings", "goals", "touchpoints", "outcome_sheet",
          "cash_value_sheet")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


def norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.10g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def key(row):
    return tuple((v is None, str(type(v).__name__), str(v)) for v in row)


def rows(values):
    return sorted((tuple(norm(v) for v in r) for r in values), key=key)


def spark_rows(df):
    return rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql):
    return rows(con.execute(sql).fetchall())


def diff(a, b, limit=5):
    sa, sb = set(a), set(b)
    return {"only_spark": sorted(sa - sb, key=key)[:limit], "only_sql": sorted(sb - sa, key=key)[:limit],
            "n_spark": len(a), "n_sql": len(b)}
