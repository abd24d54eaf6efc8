"""Compare a Spark result with DuckDB over the same source tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

SOURCE_TABLES = [
    "reviews", "members", "elite_years", "friendships", "businesses", "checkins", "tips",
    "sentiment_lexicon",
]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        p = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()], cols


def rows_of_duck(con, sql, drop=()):
    rel = con.sql(sql)
    cols = [c for c in rel.columns if c not in drop]
    idx = [rel.columns.index(c) for c in cols]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()], cols


def diff(spark_df, sf_dir, sql, drop=()):
    """Return a description of the differences, or '' when the multisets agree."""
    con = duck(sf_dir)
    a, ca = rows_of_spark(spark_df, drop)
    b, cb = rows_of_duck(con, sql, drop)
    if ca != cb:
        return f"columns differ: {ca} vs {cb}"
    ca_, cb_ = Counter(a), Counter(b)
    if ca_ == cb_:
        return ""
    only_a = list((ca_ - cb_).elements())[:5]
    only_b = list((cb_ - ca_).elements())[:5]
    return f"spark {len(a)} rows, duckdb {len(b)} rows; only spark {only_a}; only duckdb {only_b}"
