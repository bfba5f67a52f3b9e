"""Seeded, layout-independent pseudo-random numbers from row keys.

A row's number depends only on the seed and its key, so splits and shuffles
agree across reruns, cluster sizes and partitionings, and a row keeps its
side when other rows are added.  The number is the first 52 bits of the MD5
digest of ``seed`` and the key values joined by a unit separator, divided by
2**52; DuckDB's ``md5`` gives the same value, which lets SQL state splits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "\u001f"
HEX_DIGITS = 13  # 52 bits: exact in a double


def unit_hash(seed: int, *keys: str | Column) -> Column:
    """A number in [0, 1) determined by ``seed`` and the key columns."""
    parts = [F.lit(str(seed))] + [(F.col(k) if isinstance(k, str) else k).cast("string") for k in keys]
    digest = F.md5(F.concat_ws(SEPARATOR, *parts))
    top = F.conv(F.substring(digest, 1, HEX_DIGITS), 16, 10).cast("double")
    return top / F.lit(float(16 ** HEX_DIGITS))


def unit_hash_sql(seed: int, *keys: str) -> str:
    """The same number as a DuckDB expression over key column names."""
    joined = " || chr(31) || ".join([f"'{seed}'"] + [f"CAST({k} AS VARCHAR)" for k in keys])
    return (f"CAST(('0x' || substr(md5({joined}), 1, {HEX_DIGITS}))::UBIGINT AS DOUBLE)"
            f" / {float(16 ** HEX_DIGITS)}")
