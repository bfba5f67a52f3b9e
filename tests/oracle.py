"""Comparison of a Spark result with a DuckDB statement over the same tables."""

import math
import os
from decimal import Decimal

import duckdb

TABLES = ["sales_records", "product_catalog", "next_purchases", "served_lists", "lookup_requests", "order_lines"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, Decimal):
        return float(value)
    return value


def _close(a, b, rel=1e-6, abs_=1e-6):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_matches(spark_df, tables_dir: str, sql: str, key: list[str], rel=1e-6, abs_=1e-6):
    """Every row of the Spark result equals the oracle row with the same key."""
    columns = spark_df.columns
    got = [r.asDict() for r in spark_df.collect()]
    con = duck(tables_dir)
    rel_ = con.sql(sql)
    names = rel_.columns
    want = [dict(zip(names, row)) for row in rel_.fetchall()]
    assert set(columns) == set(names), (columns, names)
    assert len(got) == len(want), (len(got), len(want))

    def k(row):
        return tuple(_norm(row[c]) for c in key)

    want_by_key = {k(r): r for r in want}
    assert len(want_by_key) == len(want), "oracle key not unique"
    mismatches = []
    for row in got:
        other = want_by_key.get(k(row))
        if other is None:
            mismatches.append(("missing in oracle", row))
            continue
        for c in columns:
            if not _close(row[c], other[c], rel, abs_):
                mismatches.append((c, row, other))
                break
    assert not mismatches, mismatches[:5]
