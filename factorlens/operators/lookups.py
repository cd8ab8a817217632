"""Dimension lookups shared by the screens.

Both ``sectors`` and ``securities`` grow with the universe, so they are left
to Spark's size-checked join selection: broadcast while their measured size
stays under ``spark.sql.autoBroadcastJoinThreshold`` (re-checked at run time by
adaptive execution) and joined by a shuffle beyond that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def with_security(df: DataFrame, securities: DataFrame, *cols: str) -> DataFrame:
    """Many-to-one inner lookup of security attributes on ``security_id``."""
    wanted = ["security_id", *cols]
    return df.join(securities.select(*wanted), "security_id", "inner")


def with_sector(df: DataFrame, sectors: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``sector_name`` on ``sector_id``.

    The default inner join drops securities without a sector (NULL id, or an
    id that names no sector), as every sector-aware screen does.
    """
    names = sectors.select("sector_id", "sector_name")
    return df.join(names, "sector_id", how)


def with_ticker_and_sector(df: DataFrame, securities: DataFrame, sectors: DataFrame, *cols: str) -> DataFrame:
    """Ticker, the listed security attributes and the sector name; no sector: dropped."""
    return with_sector(with_security(df, securities, "ticker", "sector_id", *cols), sectors)
