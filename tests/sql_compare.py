"""Compare a Spark query with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb
import pandas as pd

TABLES = [
    "taxi_trips_raw",
    "zone_lookup_raw",
    "zone_crosswalk",
    "zone_golden",
    "zone_history",
    "zone_commands",
    "version_audit",
]


def duckdb_frame(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{Path(base_dir) / (t + '.parquet')}')")
    return con.execute(sql).to_arrow_table()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def rows_of(df: pd.DataFrame) -> Counter:
    df = df.astype(object)
    return Counter(tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None))


def arrow_rows(table) -> Counter:
    cols = table.column_names
    return Counter(tuple(_norm(r[c]) for c in cols) for r in table.to_pylist())


def _sort_key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6g}") if isinstance(v, float) else (1, repr(v)) for v in row)


def _same_value(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, (int, float)) or isinstance(y, float) and isinstance(x, (int, float)):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_same_value(p, q) for p, q in zip(x, y))
    return x == y


def _close(a: Counter, b: Counter) -> bool:
    """Equal as multisets when floats may differ in their last bits."""
    left = sorted(a.elements(), key=_sort_key)
    right = sorted(b.elements(), key=_sort_key)
    return len(left) == len(right) and all(_same_value(x, y) for x, y in zip(left, right))


def compare(spark_df, sql: str, base_dir: str) -> tuple[bool, str]:
    """True when the Spark result and the SQL result hold the same rows."""
    expected = duckdb_frame(sql, base_dir)
    got = spark_df.toPandas()
    if list(got.columns) != list(expected.column_names):
        return False, f"columns differ: {list(got.columns)} vs {list(expected.column_names)}"
    a, b = rows_of(got), arrow_rows(expected)
    if a == b or _close(a, b):
        return True, f"{sum(a.values())} rows"
    extra, missing = a - b, b - a
    return False, (
        f"spark {sum(a.values())} rows, sql {sum(b.values())} rows; "
        f"only in spark {sum(extra.values())} e.g. {list(extra)[:2]}; only in sql {sum(missing.values())} e.g. {list(missing)[:2]}"
    )
