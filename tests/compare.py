"""Helpers to compare a Spark DataFrame with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "deployments", "pull_requests", "incidents", "repositories", "deployment_metrics_daily",
    "deployment_pages", "pull_request_pages", "issue_pages", "team_responses", "registry_snapshot",
)


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("n", f"{v:.6f}")
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("f", float(v)) if abs(v) < 2**53 else v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def duck_rows(con, sql):
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=_key)


def duck_columns(con, sql):
    return [d[0] for d in con.execute(sql).description]


def diff(a, b, limit=5):
    sa, sb = set(a), set(b)
    return {"only_spark": sorted(sa - sb, key=_key)[:limit], "only_sql": sorted(sb - sa, key=_key)[:limit], "n": (len(a), len(b))}
