"""Helpers that compare Spark results with DuckDB and plain rows."""

import datetime as dt
import math
import os

import duckdb

TABLES = ("ga_hits", "ga_sessions", "hit_drops", "session_drops", "curated_hits", "curated_sessions")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 9))
    if v is None:
        return (0, "")
    if isinstance(v, (dt.date, dt.datetime)):
        return (3, v.isoformat())
    return (4, v)


def norm_rows(rows):
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, con, sql, columns=None):
    cols = columns or spark_df.columns
    got = norm_rows(tuple(r[c] for c in cols) for r in spark_df.collect())
    res = con.execute(f"SELECT {', '.join(cols)} FROM ({sql})")
    want = norm_rows(res.fetchall())
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
