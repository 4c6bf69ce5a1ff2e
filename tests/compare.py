"""Comparing a Spark result with expected rows computed by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os


def canon(v):
    """A comparable, hashable form of one value: floats rounded, times as text, NULL/NaN as None."""
    if v is None:
        return None
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(canon(x) for x in list(v))
    try:
        import pandas as pd
        if v is pd.NaT or (not isinstance(v, (list, tuple, str)) and pd.isna(v)):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item") and not isinstance(v, (list, tuple, str)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "isoformat"):
        try:
            ts = v.to_pydatetime()
            return ts.replace(tzinfo=None).isoformat(sep=" ")
        except AttributeError:
            return v.isoformat()
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(canon(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    return v


def rows_of(pdf) -> list[tuple]:
    out = [tuple(canon(v) for v in row) for row in pdf.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def duck(tables_dir: str, sql: str):
    import duckdb
    con = duckdb.connect()
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, f)}')")
    return con.execute(sql).to_arrow_table().to_pandas(date_as_object=True)


def assert_same(spark_df, expected_pdf, float_tol: float = 1e-7):
    """The Spark result and the expected rows hold the same multiset of rows, by column name."""
    got_pdf = spark_df.toPandas()
    assert list(got_pdf.columns) == list(expected_pdf.columns), (list(got_pdf.columns), list(expected_pdf.columns))
    got, exp = rows_of(got_pdf), rows_of(expected_pdf)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=float_tol, abs_tol=float_tol), (g, e)
            else:
                assert a == b, (g, e)
