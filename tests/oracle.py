"""Comparing a Spark result with the DuckDB statement of the same query.

Both sides are turned into multisets of plain Python tuples: timestamps in
UTC without zone, lists as tuples, floats rounded. Rows left over are paired and may differ
by the rounding error of large sums. Row order is ignored unless a query's
result defines one.
"""

from __future__ import annotations

import collections
import datetime as dt
import math
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "codebridge" / "plans"

INPUT_TABLES = (
    "cnae_long", "cnae_wide", "scnt_sheet", "isic_sheet", "ocde_sheet", "nib_sheet", "ncm_list", "cnae_bridge",
    "establishments", "trade_flows",
)


def sql_for(name: str) -> str | None:
    path = SQL_DIR / f"{name}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in row) for row in rows)


def duckdb_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        path = Path(base_dir) / f"{t}.parquet"
        source = f"{path}/*.parquet" if path.is_dir() else str(path)
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _alike(row, other) -> bool:
    return all(
        math.isclose(x, y, rel_tol=1e-12, abs_tol=1.5e-9) if isinstance(x, float) and isinstance(y, float) else x == y for x, y in zip(row, other, strict=True)
    )


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = normalise(spark_rows), normalise(duck_rows)
    left, right = (sorted(rest.elements(), key=repr) for rest in (a - b, b - a))
    if len(left) == len(right) and all(_alike(*pair) for pair in zip(left, right)):
        return ""
    only_spark = list((a - b).elements())[:limit]
    only_duck = list((b - a).elements())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_spark}\nsql-only {sum((b - a).values())}: {only_duck}"
