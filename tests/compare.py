"""Compare a Spark DataFrame with the result of reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

import tillwise

PACKAGE_DIR = os.path.dirname(tillwise.__file__)
TABLES = ["sell_out_lines", "member_registry", "store_directory", "product_catalog", "promotion_master", "online_purchases", "partner_redemptions"]


def reference_sql() -> dict[str, str]:
    """Every ``<query>.sql`` file shipped beside the operators."""
    out = {}
    for path in sorted(glob.glob(os.path.join(PACKAGE_DIR, "**", "*.sql"), recursive=True)):
        with open(path) as fh:
            out[os.path.splitext(os.path.basename(path))[0]] = fh.read()
    return out


def duckdb_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = rel.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def compare(df, sql: str, base_dir: str) -> str | None:
    """None when equal as bags (column names and rows); else a short reason."""
    cols, expected = duckdb_rows(sql, base_dir)
    if list(df.columns) != cols:
        return f"columns differ: spark {df.columns} vs sql {cols}"
    got = normalize([tuple(r) for r in df.collect()])
    exp = normalize(expected)
    if len(got) != len(exp):
        return f"row count differs: spark {len(got)} vs sql {len(exp)}"
    for g, e in zip(got, exp):
        if len(g) != len(e) or not all(_close(a, b) for a, b in zip(g, e)):
            return f"first differing row: spark {g} vs sql {e}"
    return None
