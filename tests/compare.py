"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import decimal
import math

import duckdb
import numpy as np
import pandas as pd

EXPORT_TABLES = ("receipt_docs", "user_docs", "brand_docs")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in EXPORT_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _value(v):
    if v is None or v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, float, np.integer, np.floating, decimal.Decimal)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, pd.Timestamp) or hasattr(v, "isoformat"):
        return int(pd.Timestamp(v).value // 1000)
    return str(v)


def rows(df: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(_value(x) for x in r) for r in df.itertuples(index=False)), key=repr)


def same_rows(spark_df, con, sql: str) -> tuple[bool, str]:
    got = spark_df.toPandas()
    want = con.sql(sql).df()[list(got.columns)]
    a, b = rows(got), rows(want)
    if a == b:
        return True, ""
    sa, sb = set(map(repr, a)), set(map(repr, b))
    return False, f"spark={len(a)} duckdb={len(b)} only spark: {sorted(sa - sb)[:2]} only duckdb: {sorted(sb - sa)[:2]}"
