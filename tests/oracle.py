"""Compare a Spark query's result with DuckDB running reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["occurrence", "accident", "vehicle", "victim", "km_marker", "road_segment", "recode_entry"]


def duckdb_rows(source_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dt.time):
        return v.isoformat()
    if hasattr(v, "__int__") and not isinstance(v, (str, bytes)):
        try:
            f = float(v)
            return round(f, 6) + 0.0 if f != int(f) else int(f)
        except (TypeError, ValueError):
            return str(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def compare(spark_df, source_dir: str, sql: str, columns: list[str] | None = None):
    """Return (ok, message). Columns are compared by name; rows as multisets."""
    cols, drows = duckdb_rows(source_dir, sql)
    scols = columns or spark_df.columns
    missing = [c for c in scols if c not in cols]
    if missing:
        return False, f"columns missing from SQL result: {missing}"
    idx = [cols.index(c) for c in scols]
    expected = normalise([tuple(r[i] for i in idx) for r in drows])
    got = normalise([tuple(r[c] for c in scols) for r in spark_df.select(*scols).collect()])
    if expected == got:
        return True, f"{len(got)} rows match"
    es, gs = set(expected), set(got)
    only_e = [r for r in expected if r not in gs][:5]
    only_g = [r for r in got if r not in es][:5]
    return False, (f"expected {len(expected)} rows, got {len(got)}; only expected: {only_e}; only got: {only_g}")
