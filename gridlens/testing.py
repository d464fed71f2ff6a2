"""Comparison helpers: check a Spark result against a DuckDB statement over the same tables."""

from __future__ import annotations

import math

import pandas as pd

from gridlens.sources.tables import TABLES, table_path


def duckdb_result(sql: str, base_dir: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with each landed table registered as a view of its name."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(base_dir, name)}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif str(s.dtype).startswith("datetime64"):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and len(s) and any(hasattr(v, "__len__") and not isinstance(v, str) for v in s.dropna().head(5)):
            out[c] = s.map(lambda v: tuple(int(x) if hasattr(x, "item") else x for x in v) if v is not None else None)
        elif s.dtype == object:
            sample = s.dropna().head(1)
            if len(sample) and hasattr(sample.iloc[0], "isoformat") and not isinstance(sample.iloc[0], str):
                out[c] = pd.to_datetime(s)
    for c in out.columns:
        if str(out[c].dtype).startswith("datetime64"):
            out[c] = out[c].astype("datetime64[us]")
    return out


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT
    if b is None or (isinstance(b, float) and math.isnan(b)):
        return False
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if a is pd.NaT or b is pd.NaT:
        return a is pd.NaT and b is pd.NaT
    return a == b


def compare_frames(spark_pdf: pd.DataFrame, oracle_pdf: pd.DataFrame, rel: float = 1e-9,
                   abs_: float = 1e-9) -> list[str]:
    """Differences between two results, ignoring row order; empty when they agree."""
    problems: list[str] = []
    a, b = _normalise(spark_pdf), _normalise(oracle_pdf)
    if list(a.columns) != list(b.columns):
        return [f"columns differ: {list(a.columns)} vs {list(b.columns)}"]
    if len(a) != len(b):
        problems.append(f"row count {len(a)} vs {len(b)}")
        return problems
    exact = [c for c in a.columns if not pd.api.types.is_float_dtype(a[c]) and not pd.api.types.is_float_dtype(b[c])]
    keys = exact + [c for c in a.columns if c not in exact]

    def sort(df):
        tmp = df.copy()
        for c in keys:
            tmp[c] = tmp[c].map(lambda v: (1, "") if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT else (0, v))
        order = tmp.sort_values(keys).index
        return df.loc[order].reset_index(drop=True)

    a, b = sort(a), sort(b)
    bad = 0
    for c in keys:
        for i, (x, y) in enumerate(zip(a[c].tolist(), b[c].tolist())):
            if not _close(x, y, rel, abs_):
                bad += 1
                if bad <= 5:
                    problems.append(f"row {i} column {c}: {x!r} vs {y!r}")
    if bad > 5:
        problems.append(f"... {bad} differing cells in all")
    return problems
