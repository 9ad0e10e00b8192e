"""Compare a Spark DataFrame with the rows of a DuckDB query, as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("landed_files", "listing_pages", "listing_snapshots", "event_history", "event_classifications")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, bool) or isinstance(v, int):
        return int(v)
    return v


def spark_rows(df) -> tuple[list[str], Counter]:
    cols = df.columns
    return cols, Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())


def duck_rows(con, sql: str, cols: list[str]) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in cols] if set(cols) <= set(names) else list(range(len(names)))
    return names, Counter(tuple(_norm(r[i]) for i in idx) for r in rows)


def diff(df, con, sql: str, show: int = 5) -> str:
    """Empty string when equal, else a short description of the difference."""
    cols, got = spark_rows(df)
    names, want = duck_rows(con, sql, cols)
    if set(cols) != set(names):
        return f"columns differ: spark {cols} duckdb {names}"
    if got == want:
        return ""
    extra, missing = got - want, want - got
    return (f"spark rows {sum(got.values())} duckdb rows {sum(want.values())}; "
            f"only in spark {sum(extra.values())}: {list(extra)[:show]}; "
            f"only in duckdb {sum(missing.values())}: {list(missing)[:show]}")
