"""Reshaping of small long results into the matrices the charts draw."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def complete_months(df: DataFrame, month: str, member: str) -> DataFrame:
    """Keep the months holding a row for every ``member`` seen anywhere in ``df``.

    The number of distinct members is an uncorrelated scalar subquery.
    """
    members = df.agg(F.countDistinct(member)).scalar()
    per_month = df.groupBy(month).agg(F.countDistinct(member).alias("__present"))
    full = per_month.where(F.col("__present") == members).select(month)
    return df.join(full, month, "left_semi")


def latest_keys(df: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` greatest distinct values of ``key`` (all of them if fewer)."""
    return df.select(key).distinct().orderBy(F.col(key).desc()).limit(n)


def pivot_wide(df: DataFrame, row: str, column: str, value: str) -> DataFrame:
    """One row per ``row`` value and one column per ``column`` value.

    Spark first collects the distinct ``column`` values to name the output
    columns, so ``column`` must be a small, bounded set (sectors, months).
    """
    return df.groupBy(row).pivot(column).agg(F.first(value))
