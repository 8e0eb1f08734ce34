"""Result comparison helpers: Spark against DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def duckdb_rows(base_dir: str, sql: str, tables: list[str] | None = None) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` on DuckDB with each table of ``base_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    names = tables or [f[: -len(".parquet")] for f in os.listdir(base_dir) if f.endswith(".parquet")]
    for name in names:
        path = f"{base_dir}/{name}.parquet"
        source = f"{path}/*.parquet" if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, float):
        return ("num", v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if v is None:
        return ("null", 0)
    return ("str", str(v))


def _key(row):
    return tuple(_norm(v) for v in row)


def _close(a, b) -> bool:
    if a[0] == "num" and b[0] == "num":
        x, y = a[1], b[1]
        if math.isnan(x) and math.isnan(y):
            return True
        return abs(x - y) <= 1e-6 * max(1.0, abs(x), abs(y))
    if a[0] == "list" and b[0] == "list":
        return len(a[1]) == len(b[1]) and all(_close(p, q) for p, q in zip(a[1], b[1]))
    return a == b


def assert_same_rows(spark_rows, duck_rows, label: str = "") -> None:
    """Multiset equality, doubles compared with a relative tolerance."""
    left = sorted((_key(r) for r in spark_rows), key=repr)
    right = sorted((_key(r) for r in duck_rows), key=repr)
    assert len(left) == len(right), f"{label}: {len(left)} rows against {len(right)}"
    for a, b in zip(left, right):
        ok = len(a) == len(b) and all(_close(p, q) for p, q in zip(a, b))
        assert ok, f"{label}: first difference\n spark:  {a}\n duckdb: {b}"


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
