"""Per-security time-series operators over the daily and quarterly tables.

Windows here are always partitioned by ``security_id``. The stored tables are
keyed by (security, date) over a fixed calendar, so one partition holds at
most one row per trading day and no window partition grows with the number
of securities. Collapsing steps (month ends, latest rows) are ``groupBy``
aggregates rather than windows, so Spark combines them map-side before the
shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorlens.functions import half_up, month_start, safe_ratio

ROLLING_ROWS = 20
TRADING_DAYS = 252


def by_date(key: str = "security_id", order: str = "date") -> Window:
    return Window.partitionBy(key).orderBy(order)


def rolling_stats(
    prices: DataFrame,
    price: str = "adj_close",
    rows: int = ROLLING_ROWS,
    key: str = "security_id",
    order: str = "date",
) -> DataFrame:
    """Rolling mean, sample standard deviation and count of non-NULL prices.

    The frame is the row and up to ``rows - 1`` earlier rows of the same
    security: rows, not calendar days, so early rows use short frames. A NULL
    price takes a slot but is skipped by the statistics. Both statistics use
    one window specification, so Spark plans a single sort and window node.
    """
    frame = by_date(key, order).rowsBetween(-(rows - 1), 0)
    p = F.col(price).cast("double")
    return prices.select(
        "*",
        F.avg(p).over(frame).alias("rolling_mean"),
        F.stddev_samp(p).over(frame).alias("rolling_stddev"),
        F.count(p).over(frame).cast("int").alias("values_used"),
    )


def annualised_vol(mean: Column, stddev: Column, places: int = 2) -> Column:
    """``stddev / mean * sqrt(252) * 100`` rounded; NULL for a zero mean.

    This is a dispersion of price levels, not of returns, so it is unchanged
    when a security's prices are all scaled by one positive constant.
    """
    return half_up(safe_ratio(stddev, mean) * F.lit(math.sqrt(TRADING_DAYS)) * 100, places)


def month_bounds(prices: DataFrame, price: str = "adj_close") -> DataFrame:
    """First and last stored row of each security and calendar month.

    One row per (security_id, month) with at least one price row. The price is
    taken on the earliest and latest stored date of the month even when it is
    NULL there (``min_by``/``max_by`` keep a NULL value). The table key makes
    the date unique within a security, so the pick is exact; all four are
    hash aggregates combined map-side.
    """
    return prices.groupBy("security_id", month_start("date").alias("month")).agg(
        F.min("date").alias("month_start_date"),
        F.min_by(price, "date").alias("first_price"),
        F.max("date").alias("month_end_date"),
        F.max_by(price, "date").alias("last_price"),
    )


def month_end_prices(prices: DataFrame, price: str = "adj_close") -> DataFrame:
    """Price on the last stored date of every security and month, even NULL."""
    return month_bounds(prices, price).select(
        "security_id", "month", "month_end_date", F.col("last_price").alias("eom_price")
    )


def intra_month_returns(prices: DataFrame, price: str = "adj_close") -> DataFrame:
    """Last price of the month over the first, less one, as a double.

    The move from one month's last price to the next month's first is not
    counted, and a month with one row returns 0.
    """
    return month_bounds(prices, price).select(
        "security_id",
        "month",
        "first_price",
        "last_price",
        (safe_ratio("last_price", "first_price") - 1).cast("double").alias("monthly_return"),
    )


def momentum_history(month_ends: DataFrame, skip: int = 1, lookback: int = 12) -> DataFrame:
    """12-1 momentum on each security's stored months, in order.

    ``price_1m_ago`` and ``price_12m_ago`` are the month-end prices ``skip``
    and ``lookback`` rows back; a missing month shifts the lookback. The ratio
    is exact on the decimals, NULL when either price is NULL or the older one
    is 0.
    """
    w = by_date(order="month")
    return month_ends.select(
        "security_id",
        "month",
        F.lag("eom_price", skip).over(w).alias("price_1m_ago"),
        F.lag("eom_price", lookback).over(w).alias("price_12m_ago"),
    ).withColumn("momentum_12_1", safe_ratio("price_1m_ago", "price_12m_ago") - 1)


def daily_returns(prices: DataFrame, price: str = "adj_close") -> DataFrame:
    """Return against the previous stored row of the same security, as a double."""
    prev = F.lag(price).over(by_date())
    return prices.select(
        "security_id",
        "date",
        (safe_ratio(F.col(price), prev) - 1).cast("double").alias("daily_return"),
    )


def compound_monthly(daily: DataFrame, floor: float = 0.01) -> DataFrame:
    """Compound non-NULL daily returns by security and month.

    ``exp(sum(ln(max(1 + r, floor)))) - 1``: each gross daily return is
    floored, so a fall from 100 to 0.5 counts as -99%. A month without any
    non-NULL daily return has no row.
    """
    gross = F.greatest(F.col("daily_return") + 1, F.lit(floor))
    return (
        daily.where(F.col("daily_return").isNotNull())
        .groupBy("security_id", month_start("date").alias("month"))
        .agg((F.exp(F.sum(F.ln(gross))) - 1).alias("monthly_return"))
    )


def latest_row(df: DataFrame, key: str, order: str, values: list[str]) -> DataFrame:
    """The row with the greatest ``order`` per ``key``, values taken as stored.

    ``order`` must be unique within ``key`` (it is part of the table key), so
    every ``max_by`` picks from the same row; a NULL value there is kept, not
    skipped. These are hash aggregates that combine map-side before the
    shuffle, so a key with many rows never lands whole in one task.
    """
    return df.groupBy(key).agg(F.max(order).alias(order), *[F.max_by(v, order).alias(v) for v in values])


def with_latest_known(rows: DataFrame, known: DataFrame, name: str, key: str = "security_id", order: str = "date") -> DataFrame:
    """As-of join: add ``name``, the greatest value in ``known`` dated on or before each row, NULL if there is none.

    ``known`` has ``key``, ``order`` and ``name``, a struct that begins with
    what decides which value counts. Both sides are merged by date in one
    window per security, so no row is paired with more than one value.
    """
    side = F.lit(None).cast(known.schema[name].dataType).alias(name)
    merged = rows.select("*", side, F.lit(1).alias("__side")).unionByName(known.select(key, order, name, F.lit(0).alias("__side")), allowMissingColumns=True)
    so_far = Window.partitionBy(key).orderBy(order, "__side").rowsBetween(Window.unboundedPreceding, 0)
    return merged.withColumn(name, F.max(name).over(so_far)).where("__side = 1").drop("__side")
