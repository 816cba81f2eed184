"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["trip_queries_train", "trip_queries_test", "trip_plans_train", "trip_plans_test",
          "trip_choices", "user_profiles", "subway_lines", "weather_days"]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and np.isnan(v)):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).tz_localize(None) if pd.Timestamp(v).tzinfo else pd.Timestamp(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, dt.date):
        return pd.Timestamp(v)
    return v


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return bool(np.isclose(float(a), float(b), rtol=1e-7, atol=1e-9))
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert sorted(got.columns) == sorted(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(expected.columns)
    assert len(got) == len(expected), (len(got), len(expected))

    def key(row):
        out = []
        for v in row:
            v = _norm(v)
            if isinstance(v, float):
                v = round(v, 6)
            out.append((v is None, "" if v is None else str(v)))
        return out

    g = sorted(([_norm(x) for x in r] for r in got[cols].itertuples(index=False)), key=key)
    e = sorted(([_norm(x) for x in r] for r in expected[cols].itertuples(index=False)), key=key)
    bad = [(a, b) for a, b in zip(g, e) if not all(_close(x, y) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
