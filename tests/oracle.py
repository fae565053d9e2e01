"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, tuple | list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def compare(spark_rows: list[tuple], duck_rows: list[tuple], ordered: bool = False) -> str | None:
    """None when equal (as multisets, or as lists when ``ordered``), else a short diff."""
    if ordered:
        if spark_rows == duck_rows:
            return None
        for i, (a, b) in enumerate(zip(spark_rows, duck_rows)):
            if a != b:
                return f"row {i}: spark={a} duck={b} (n={len(spark_rows)}/{len(duck_rows)})"
        return f"lengths differ: {len(spark_rows)} vs {len(duck_rows)}"
    a, b = Counter(spark_rows), Counter(duck_rows)
    if a == b:
        return None
    only_s = list((a - b).elements())[:3]
    only_d = list((b - a).elements())[:3]
    return f"spark-only={only_s} duck-only={only_d} (n={len(spark_rows)}/{len(duck_rows)})"
