"""Row-set comparison of a Spark result with a DuckDB result (used by tests)."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter


def normalise(value, places: int = 6):
    """A hashable, rounding-tolerant form of one cell."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places) + 0.0
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, places) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, str) and value[:1] == "{":
        try:
            return json.dumps(json.loads(value), sort_keys=True)
        except ValueError:
            return value
    return value


def duckdb_rows(sql: str, tables: dict[str, str]):
    """Run ``sql`` in DuckDB with each table path registered as a view; return (columns, rows)."""
    import duckdb

    con = duckdb.connect()
    for name, path in tables.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def diff_rows(spark_rows, duck_rows, places: int = 6, show: int = 5) -> str | None:
    """None when both multisets of rows agree, else a short description."""
    a = Counter(tuple(normalise(v, places) for v in r) for r in spark_rows)
    b = Counter(tuple(normalise(v, places) for v in r) for r in duck_rows)
    if a == b:
        return None
    only_a = list((a - b).elements())[:show]
    only_b = list((b - a).elements())[:show]
    return (f"spark {sum(a.values())} rows, duckdb {sum(b.values())} rows; "
            f"only spark: {only_a}; only duckdb: {only_b}")
