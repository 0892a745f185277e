"""Helpers to compare a Spark result with DuckDB reference SQL as multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

LANDING_TABLES = ("user_dirs", "labeled_id_lines", "label_lines", "plt_files",
                  "time_probes", "spots", "day_logs")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in LANDING_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalised(rows, cols):
    return sorted((tuple(_norm(r[c] if isinstance(r, dict) else r[i])
                         for i, c in enumerate(cols)) for r in rows), key=_key)


def diff(spark_df, root: str, sql: str, tol: float = 1e-6) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    cols, drows = duckdb_rows(root, sql)
    srows = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    a = normalised(srows, cols)
    b = normalised(drows, cols)
    if len(a) != len(b):
        sa, sb = set(a), set(b)
        return (f"row count {len(a)} != {len(b)}; only spark: {sorted(sa - sb, key=_key)[:3]}"
                f"; only sql: {sorted(sb - sa, key=_key)[:3]}")
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=tol, abs_tol=tol):
                    return f"value {x} != {y}"
            elif u != v:
                return f"row {x} != {y}"
    return None
