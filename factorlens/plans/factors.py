"""Factor measures: one row per security (or per security and period).

These are the building blocks the screens share. Each reads only the columns
it needs, so the Parquet scans below them are pruned to those columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorlens.functions import half_up, months_before, safe_ratio, to_double
from factorlens.operators import timeseries as ts
from factorlens.operators.lookups import with_ticker_and_sector
from factorlens.sources.tables import Tables


def price_series(daily_prices: DataFrame) -> DataFrame:
    return daily_prices.select("security_id", "date", "adj_close")


def rolling_volatility_rows(daily_prices: DataFrame, rows: int = ts.ROLLING_ROWS) -> DataFrame:
    """``annualised_vol_pct`` on every price row, over all of its history."""
    stats = ts.rolling_stats(price_series(daily_prices), rows=rows)
    return stats.select(
        "security_id",
        "date",
        ts.annualised_vol(F.col("rolling_mean"), F.col("rolling_stddev")).alias("annualised_vol_pct"),
    )


def latest_volatility(daily_prices: DataFrame, with_price: bool = False) -> DataFrame:
    """Volatility on each security's latest stored date (which may be NULL).

    With ``with_price`` the adjusted close of that date comes along as
    ``current_price``, so a caller needing both reads the prices once. Only
    the rows of each security's last window are kept and aggregated.
    """
    newest = Window.partitionBy("security_id").orderBy(F.col("date").desc())
    window = price_series(daily_prices).withColumn("age", F.row_number().over(newest)).where(F.col("age") <= ts.ROLLING_ROWS)
    p = F.col("adj_close").cast("double")
    latest = window.groupBy("security_id").agg(
        F.max("date").alias("date"),
        ts.annualised_vol(F.avg(p), F.stddev_samp(p)).alias("annualised_vol_pct"),
        F.max_by("adj_close", "date").alias("current_price"),
    )
    return latest if with_price else latest.drop("current_price")


def month_end_prices(daily_prices: DataFrame) -> DataFrame:
    return ts.month_end_prices(price_series(daily_prices))


def momentum_history(daily_prices: DataFrame) -> DataFrame:
    return ts.momentum_history(month_end_prices(daily_prices))


def latest_month_momentum(daily_prices: DataFrame) -> DataFrame:
    """12-1 momentum in the calendar month of the table-wide latest price date.

    The anchor is the month of the greatest date in the whole table, an
    uncorrelated scalar subquery (a partial ``max`` per task, then one value),
    so nothing passes through the Python side. Securities without a row in
    that month are absent.
    """
    history = momentum_history(daily_prices)
    anchor = daily_prices.agg(F.trunc(F.max("date"), "month")).scalar()
    return history.where(F.col("month") == anchor).select("security_id", "momentum_12_1")


def latest_prices(daily_prices: DataFrame) -> DataFrame:
    """Adjusted close on each security's latest stored date, even if NULL."""
    latest = ts.latest_row(price_series(daily_prices), "security_id", "date", ["adj_close"])
    return latest.select(
        "security_id", F.col("date").alias("latest_date"), F.col("adj_close").alias("current_price")
    )


def latest_reported_fundamentals(fundamentals: DataFrame) -> DataFrame:
    """Latest quarter with a non-NULL EPS (zero and negative count)."""
    reported = fundamentals.where(F.col("eps").isNotNull())
    return ts.latest_row(reported, "security_id", "fiscal_quarter", ["eps", "book_value_per_share"])


def latest_positive_eps(fundamentals: DataFrame) -> DataFrame:
    """Latest quarter with a positive EPS; loss-makers fall back to an older one."""
    positive = fundamentals.where(F.col("eps") > 0)
    return ts.latest_row(positive, "security_id", "fiscal_quarter", ["eps"])


def valuation_ratios(daily_prices: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """P/E and P/B from the latest price and the latest quarter with EPS.

    The two snapshots are joined per security without comparing their dates.
    Ratios are exact decimal quotients rounded half away from zero to 2 places
    and NULL for a NULL price or a NULL or zero divisor.
    """
    joined = latest_prices(daily_prices).join(latest_reported_fundamentals(fundamentals), "security_id")
    return joined.select(
        "security_id",
        "fiscal_quarter",
        "current_price",
        "eps",
        "book_value_per_share",
        half_up(safe_ratio("current_price", "eps"), 2).alias("pe_ratio"),
        half_up(safe_ratio("current_price", "book_value_per_share"), 2).alias("pb_ratio"),
    )


def complete_estimates(analyst_estimates: DataFrame) -> DataFrame:
    """Estimate rows with both EPS figures, and the signed surprise."""
    return analyst_estimates.where(
        F.col("eps_estimate").isNotNull() & F.col("eps_actual").isNotNull()
    ).withColumn("surprise_abs", F.col("eps_actual") - F.col("eps_estimate"))


def trailing_surprise_rows(analyst_estimates: DataFrame, quarters: int = 4) -> DataFrame:
    """Mean surprise over each complete row and up to ``quarters - 1`` earlier ones."""
    frame = ts.by_date(order="fiscal_quarter").rowsBetween(-(quarters - 1), 0)
    rows = complete_estimates(analyst_estimates)
    return rows.select(
        "*",
        half_up(F.avg("surprise_abs").over(frame), 4).alias("trailing_surprise"),
        F.count("surprise_abs").over(frame).cast("int").alias("quarters_used"),
    )


def latest_trailing_surprise(analyst_estimates: DataFrame) -> DataFrame:
    rows = trailing_surprise_rows(analyst_estimates)
    latest = ts.latest_row(rows, "security_id", "fiscal_quarter", ["trailing_surprise", "quarters_used"])
    return latest.select(
        "security_id",
        "fiscal_quarter",
        to_double("trailing_surprise").alias("trailing_4q_surprise"),
        "quarters_used",
    )


def band_momentum(daily_prices: DataFrame, as_of: dt.date) -> DataFrame:
    """Highest price in the last month over the highest in a band a year ago.

    Bands are inclusive and use clamped month arithmetic. Only rows inside
    the two bands are read (the filter reaches the Parquet scan), and both
    band maxima come from one aggregate.
    """
    lo, hi = months_before(as_of, 12), F.lit(str(as_of)).cast("date")
    recent = F.col("date").between(months_before(as_of, 1), hi)
    base = F.col("date").between(lo, months_before(as_of, 11))
    p = F.col("adj_close")
    banded = (
        price_series(daily_prices)
        .where(recent | base)
        .groupBy("security_id")
        .agg(F.max(F.when(recent, p)).alias("recent_high"), F.max(F.when(base, p)).alias("base_high"))
    )
    return banded.where(F.col("recent_high").isNotNull() & F.col("base_high").isNotNull()).withColumn(
        "band_ratio", safe_ratio("recent_high", "base_high") - 1
    )


def sector_month_returns(t: Tables) -> DataFrame:
    """Equal-weighted mean of the securities' within-month returns, per sector
    and month, exact on decimals; securities without a sector are dropped."""
    monthly = ts.intra_month_returns(price_series(t.daily_prices)).select(
        "security_id", "month", (safe_ratio("last_price", "first_price") - 1).alias("ret")
    )
    named = with_ticker_and_sector(monthly, t.securities, t.sectors)
    return named.groupBy("sector_name", "month").agg(F.avg("ret").alias("sector_return"))


def log_gross(r: Column) -> Column:
    """``ln(1 + r)``; a gross return <= 0 raises an error rather than being skipped."""
    gross = r + 1
    return F.when(gross <= 0, F.raise_error(F.lit("ln of a non-positive gross return"))).otherwise(
        F.ln(to_double(gross))
    )


def sector_monthly_attribution(t: Tables) -> DataFrame:
    """Equal-weighted sector returns, universe return, active and trailing figures.

    Security returns are within-month (last over first stored price). The
    universe return is the mean of the month's sector means, not of the
    securities. The trailing figure compounds the sector's current and up to
    11 earlier month rows; ``ln`` of a gross return <= 0 raises an error.
    """
    sector = sector_month_returns(t)
    by_month = Window.partitionBy("month")
    by_sector = Window.partitionBy("sector_name").orderBy("month").rowsBetween(-11, 0)
    return sector.select(
        "sector_name",
        "month",
        "sector_return",
        F.avg("sector_return").over(by_month).alias("universe_return"),
        F.sum(log_gross(F.col("sector_return"))).over(by_sector).alias("log_sum"),
    ).select(
        "sector_name",
        "month",
        to_double(half_up(F.col("sector_return") * 100, 3)).alias("sector_return_pct"),
        to_double(half_up(F.col("universe_return") * 100, 3)).alias("universe_return_pct"),
        to_double(half_up((F.col("sector_return") - F.col("universe_return")) * 100, 3)).alias(
            "active_return_pct"
        ),
        to_double(half_up(F.exp("log_sum") - 1, 4).cast("decimal(24,4)") * 100).alias(
            "trailing_12m_cum_return_pct"
        ),
    )


def sector_compound_returns(t: Tables, since: Column | None = None, month_from: Column | None = None) -> DataFrame:
    """Sector means of monthly returns compounded from floored daily returns.

    ``since`` keeps price rows on or after it *before* daily returns are
    taken, so the first kept row of each security has no return. ``month_from``
    keeps months whose first day is on or after it. Values are percent and
    unrounded.
    """
    prices = price_series(t.daily_prices)
    if since is not None:
        prices = prices.where(F.col("date") >= since)
    monthly = ts.compound_monthly(ts.daily_returns(prices))
    named = with_ticker_and_sector(monthly, t.securities, t.sectors)
    sector = named.groupBy("sector_name", "month").agg(
        (F.avg("monthly_return") * 100).alias("monthly_return_pct")
    )
    if month_from is not None:
        sector = sector.where(F.col("month") >= month_from)
    return sector
