"""Helpers to compare a Spark result with a DuckDB reference result."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = ["host_events", "sensor_records", "replay_lines", "scenario_catalog", "detector_models"]


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        try:
            ts = pd.Timestamp(v)
            if ts.tzinfo is not None:
                ts = ts.tz_convert("UTC").tz_localize(None)
            return ts.isoformat()
        except (TypeError, ValueError):
            return str(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm_value(v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def normalise(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in df[columns].itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(v) for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict(recursive=True) for r in rows], columns=df.columns)


def diff(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, limit: int = 5) -> list[str]:
    """Empty list when equal (as multisets of rounded rows); else a few differences."""
    problems = []
    cols = list(spark_pdf.columns)
    missing = [c for c in cols if c not in duck_pdf.columns]
    if missing:
        return [f"reference lacks columns {missing}"]
    a = normalise(spark_pdf, cols)
    b = normalise(duck_pdf, cols)
    if len(a) != len(b):
        problems.append(f"row count {len(a)} vs {len(b)}")
    ca, cb = Counter(a), Counter(b)
    only_a = sorted((ca - cb).elements(), key=str)
    only_b = sorted((cb - ca).elements(), key=str)
    for r in only_a[:limit]:
        problems.append(f"spark only: {r}")
    for r in only_b[:limit]:
        problems.append(f"reference only: {r}")
    return problems
