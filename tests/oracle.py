"""Compare a Spark result with DuckDB running the reference SQL on the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def data_root(scale: str) -> str:
    """Folder of one scale (``sf0.01``, ``odd`` ...) under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        import datetime as dt

        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict(recursive=True).items()}
    return v


def _same(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_same(a[k], b[k], tol) for k in a)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10] if len(str(a)) == 10 or len(str(b)) == 10 else a == b
    return a == b


def rows_of(records: list[dict]) -> list[dict]:
    return [{k: _norm(v) for k, v in r.items()} for r in records]


def compare(spark_df, con, sql: str, keys: list[str] | None = None, tol: float = 1e-9) -> list[str]:
    """Differences between the Spark rows and the SQL rows (empty when equal)."""
    got = rows_of([r.asDict(recursive=True) for r in spark_df.collect()])
    want = rows_of(con.execute(sql).fetchdf().to_dict("records"))
    problems = []
    cols_got = list(spark_df.columns)
    cols_want = list(want[0].keys()) if want else cols_got
    if cols_got != cols_want:
        problems.append(f"columns differ: {cols_got} vs {cols_want}")
        return problems
    if len(got) != len(want):
        problems.append(f"row count {len(got)} vs {len(want)}")
    sort_cols = keys or cols_got

    def key(r):
        return tuple((r[c] is None, str(r[c])) for c in sort_cols)

    got.sort(key=key)
    want.sort(key=key)
    for g, w in zip(got, want):
        for c in cols_got:
            if not _same(g[c], w[c], tol):
                problems.append(f"{c}: {g[c]!r} vs {w[c]!r} at {[g[k] for k in sort_cols]}")
                if len(problems) > 10:
                    return problems
    return problems
