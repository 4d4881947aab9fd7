"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "editpulse" / "plans" / "sql"
TABLES = ["topic_records", "feed_frames", "change_archive", "window_partials", "metric_docs", "panel_requests", "events"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bytes):
        return v
    return v


def spark_rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(base_dir: str, name: str, columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    sql = (SQL_DIR / f"{name}.sql").read_text()
    rel = con.sql(sql)
    got_cols = rel.columns
    rows = rel.fetchall()
    idx = [got_cols.index(c) for c in columns]
    return sorted((tuple(norm(r[i]) for i in idx) for r in rows), key=repr)


def diff(a, b, limit=3):
    sa, sb = set(a), set(b)
    return {"only_spark": list(sa - sb)[:limit], "only_sql": list(sb - sa)[:limit], "n": (len(a), len(b))}
