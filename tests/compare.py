"""Helpers that compare a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from factorlens.sources import schemas


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` registered as a view."""
    con = duckdb.connect()
    for name in list(schemas.STORED) + list(schemas.FEEDS):
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places)
    if isinstance(v, Decimal):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    return v


def normalise(rows, places: int = 6) -> list[tuple]:
    return [tuple(_norm(v, places) for v in r) for r in rows]


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
    return a == b


def diff_rows(spark_rows, ref_rows, places: int = 6, rel: float = 1e-9) -> list[str]:
    """Order-insensitive multiset difference; floats compared with a tolerance."""
    left = sorted(normalise(spark_rows, places), key=repr)
    right = sorted(normalise(ref_rows, places), key=repr)
    problems = []
    if len(left) != len(right):
        problems.append(f"row count {len(left)} != {len(right)}")
    unmatched = list(right)
    for row in left:
        for i, other in enumerate(unmatched):
            if len(row) == len(other) and all(_close(a, b, rel) for a, b in zip(row, other)):
                del unmatched[i]
                break
        else:
            problems.append(f"only in spark: {row}")
            if len(problems) > 10:
                break
    for row in unmatched[:10]:
        problems.append(f"only in reference: {row}")
    return problems
