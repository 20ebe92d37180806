"""Reading the test tables and comparing results with DuckDB."""

from __future__ import annotations
import datetime
import math
import os
import duckdb
import pandas as pd

DATA_DIR = os.environ["TEST_DATA_DIR"]


TABLES = ["account_txns", "word_lines", "tag_lines", "number_lines", "person_ages", "name_probes"]


def tables_dir(scale: str) -> str:
    return os.path.join(DATA_DIR, scale)


def duck(scale_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(scale_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.value // 1000
    if isinstance(v, (datetime.date, datetime.datetime)):
        return pd.Timestamp(v).value // 1000
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, cols: list[str] | None = None, rel=1e-9):
    """Spark result equals the DuckDB result as a multiset, floats within ``rel``."""
    got = spark_df.toPandas()
    cols = cols or list(got.columns)
    assert list(got.columns) == cols or set(got.columns) == set(cols)
    g = sorted(rows_of(got, cols), key=_key)
    e = sorted(rows_of(expected, cols), key=_key)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for x, y in zip(g, e):
        assert len(x) == len(y)
        assert all(_close(a, b, rel) for a, b in zip(x, y)), f"{x} != {y}"
