"""Compare a Spark result with reference SQL run on DuckDB over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("ocean_readings", "coral_images", "scoring_requests", "scored_samples",
          "training_history", "fusion_params")


def duckdb_frame(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (np.floating, float)):
        return round(float(v), 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        if v.time() == datetime.time(0):
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v
    return v


def _rows(result, columns):
    names, records = result
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(rec[i]) for i in idx) for rec in records]


def spark_rows(df, columns):
    rows = []
    for r in df.select(*columns).collect():
        rows.append(tuple(_norm(v) for v in r))
    return rows


def assert_matches_sql(spark_df, sql: str, data_dir: str, columns=None, float_tol=1e-6):
    """Spark rows equal DuckDB rows as a multiset (doubles to 6 places)."""
    columns = columns or spark_df.columns
    expected = duckdb_frame(sql, data_dir)
    got = spark_rows(spark_df, columns)
    want = _rows(expected, columns)
    key = lambda r: tuple((x is None, str(x)) for x in r)
    got_sorted, want_sorted = sorted(got, key=key), sorted(want, key=key)
    assert len(got_sorted) == len(want_sorted), (len(got_sorted), len(want_sorted))
    for g, w in zip(got_sorted, want_sorted):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= float_tol * max(1.0, abs(b)), (g, w)
            else:
                assert a == b, (g, w)
