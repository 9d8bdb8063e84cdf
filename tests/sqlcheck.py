"""Compare a Spark result with DuckDB running a job's reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["image_files", "image_blobs", "image_features", "run_configs", "run_epochs",
          "scored_rows", "pred_rows", "checkpoints", "head_params"]


def _norm(v, digits=6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def normalise(rows, digits=6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=repr)


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df):
    return list(df.columns), [tuple(r) for r in df.collect()]


def assert_same(df, data_dir: str, sql: str, digits: int = 6):
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(data_dir, sql)
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    a, b = normalise(srows, digits), normalise(drows, digits)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"{len(a)} vs {len(b)} rows; only in spark: {sorted(sa - sb, key=repr)[:5]}; "
            f"only in sql: {sorted(sb - sa, key=repr)[:5]}")
