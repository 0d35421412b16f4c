"""Compare a Spark query with SQL run by DuckDB over the same Parquet tables."""

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["artist_payloads", "album_payloads", "track_payloads", "feature_payloads",
          "analysis_payloads", "playlist_headers", "playlist_items", "radar_configs",
          "blacklist_entries", "run_history", "models",
          "documents", "pages"]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, float, np.integer, np.floating)):
        v = float(v)
        return None if math.isnan(v) else round(v, 6)
    if v is pd.NaT:
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        v = pd.Timestamp(v)
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return str(v.date()) if v == v.normalize() else v.isoformat()
    if isinstance(v, dt.date):
        return str(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(df: pd.DataFrame, columns) -> list:
    out = []
    for rec in df[list(columns)].itertuples(index=False):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=repr)


def assert_same(spark_df, root: str, sql: str):
    expected = duck(root, sql)
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = rows(got, got.columns), rows(expected, got.columns)
    assert len(g) == len(e), f"{len(g)} rows vs {len(e)} expected"
    bad = [(a, b) for a, b in zip(g, e) if a != b]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:2]}"
