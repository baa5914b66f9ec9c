"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime
import decimal
import math

import numpy as np
import pandas as pd

TABLES = (
    "green_trips",
    "yellow_trips_2014",
    "yellow_trips_2015",
    "demand_extract",
    "gps_fixes",
    "venues",
    "zone_cells",
    "events",
)


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.sql(sql).df()


def _value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else float(v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (datetime.datetime, datetime.date, pd.Timestamp, np.datetime64)):
        return pd.Timestamp(v).tz_localize(None).isoformat(sep=" ")
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    return v


def _normalise(df: pd.DataFrame, columns) -> list[tuple]:
    rows = [tuple(_value(v) for v in rec) for rec in df[list(columns)].itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=rel)
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9, context: str = "") -> None:
    """The Spark DataFrame holds exactly the expected rows (any order; floats within ``rel``)."""
    columns = list(spark_df.columns)
    assert sorted(columns) == sorted(expected.columns), f"{context}: columns {columns} vs {list(expected.columns)}"
    got = _normalise(pd.DataFrame([tuple(r) for r in spark_df.collect()], columns=columns), columns)
    want = _normalise(expected, columns)
    assert len(got) == len(want), f"{context}: {len(got)} rows, expected {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        if not all(_close(a, b, rel) for a, b in zip(g, w)):
            raise AssertionError(f"{context}: row {i} differs:\n  got  {g}\n  want {w}\n  columns {columns}")
