"""Compare a Spark DataFrame with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

RAW_TABLES = ["raw_stream_tx", "raw_batch_tx", "raw_users", "tx_landing", "tx_messages",
              "incoming_lines", "disputes", "live_tx"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, rel: float):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if f == 0:
            return 0.0
        digits = max(0, -int(math.floor(math.log10(abs(f)))) + int(-math.log10(rel)))
        return round(f, digits)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(records, rel: float):
    return sorted((tuple(_norm(v, rel) for v in r) for r in records), key=repr)


def assert_same(spark_df, con, sql: str, rel: float = 1e-9, ignore: tuple = ()) -> int:
    """Assert equal row multisets (column order as in the Spark frame)."""
    cols = [c for c in spark_df.columns if c not in ignore]
    got = rows_of([tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()], rel)
    ref = con.execute(f"SELECT {', '.join(f'\"{c}\"' for c in cols)} FROM ({sql})").fetchall()
    want = rows_of(ref, rel)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"first difference:\n spark {a}\n duck  {b}"
    return len(got)
