"""Factor tables and report views built from the same measures as the screens.

These expose the intermediate per-security series (month ends, daily and
monthly returns, latest snapshots) as tables of their own, and the reshaped
views the charts are drawn from (cumulative sector returns, matrices, top
lists).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlens.functions import half_up, safe_ratio, to_double
from factorlens.operators import reshape
from factorlens.operators import timeseries as ts
from factorlens.operators.lookups import with_security, with_sector
from factorlens.plans import factors, screens
from factorlens.sources.tables import Tables


def rolling_price_stats(t: Tables) -> DataFrame:
    """20-row rolling mean, sample standard deviation and count of non-NULL prices."""
    stats = ts.rolling_stats(factors.price_series(t.daily_prices))
    return stats.select("security_id", "date", "rolling_mean", "rolling_stddev", "values_used")


def month_end_prices(t: Tables) -> DataFrame:
    return factors.month_end_prices(t.daily_prices)


def intra_month_returns(t: Tables) -> DataFrame:
    return ts.intra_month_returns(factors.price_series(t.daily_prices))


def daily_returns(t: Tables) -> DataFrame:
    return ts.daily_returns(factors.price_series(t.daily_prices))


def compound_monthly_returns(t: Tables) -> DataFrame:
    return ts.compound_monthly(ts.daily_returns(factors.price_series(t.daily_prices)))


def momentum_history(t: Tables) -> DataFrame:
    history = factors.momentum_history(t.daily_prices)
    return history.select(
        "security_id", "month", "price_1m_ago", "price_12m_ago", to_double("momentum_12_1").alias("momentum_12_1")
    )


def latest_prices(t: Tables) -> DataFrame:
    return factors.latest_prices(t.daily_prices)


def latest_reported_fundamentals(t: Tables) -> DataFrame:
    return factors.latest_reported_fundamentals(t.fundamentals)


def latest_positive_eps(t: Tables) -> DataFrame:
    return factors.latest_positive_eps(t.fundamentals)


def valuation_ratios(t: Tables) -> DataFrame:
    ratios = factors.valuation_ratios(t.daily_prices, t.fundamentals)
    return ratios.select(
        "security_id",
        "fiscal_quarter",
        "current_price",
        to_double("pe_ratio").alias("pe_ratio"),
        to_double("pb_ratio").alias("pb_ratio"),
    )


def latest_trailing_surprise(t: Tables) -> DataFrame:
    return factors.latest_trailing_surprise(t.analyst_estimates)


def latest_volatility(t: Tables) -> DataFrame:
    """Each security's volatility on its latest stored date; sector not needed."""
    latest = factors.latest_volatility(t.daily_prices)
    return (
        with_security(latest, t.securities, "ticker")
        .select("ticker", "date", to_double("annualised_vol_pct").alias("annualised_vol_pct"))
        .orderBy(F.col("annualised_vol_pct").desc_nulls_last(), "ticker")
    )


def factor_snapshot(t: Tables) -> DataFrame:
    """One row per security with its latest volatility, momentum, valuation and surprise.

    Every factor is an aggregate keyed by ``security_id``, left-joined to the
    securities table, so a missing factor is NULL and no security is dropped.
    """
    # One pass over the prices gives both the latest volatility and the price
    # the ratios need; a security without a reported quarter gets NULL ratios.
    latest = factors.latest_volatility(t.daily_prices, with_price=True)
    reported = factors.latest_reported_fundamentals(t.fundamentals)
    price_side = latest.join(reported, "security_id", "left").select(
        "security_id",
        "annualised_vol_pct",
        half_up(safe_ratio("current_price", "eps"), 2).alias("pe_ratio"),
        half_up(safe_ratio("current_price", "book_value_per_share"), 2).alias("pb_ratio"),
    )
    mom = factors.latest_month_momentum(t.daily_prices).select(
        "security_id", F.round(F.col("momentum_12_1") * 100, 2).alias("momentum_pct")
    )
    earn = factors.latest_trailing_surprise(t.analyst_estimates).select("security_id", "trailing_4q_surprise")
    base = with_sector(t.securities.select("security_id", "ticker", "sector_id", "market_cap_tier"), t.sectors, "left")
    for part in (price_side, mom, earn):
        base = base.join(part, "security_id", "left")
    return base.select(
        "ticker",
        "sector_name",
        "market_cap_tier",
        to_double("annualised_vol_pct").alias("annualised_vol_pct"),
        to_double("momentum_pct").alias("momentum_pct"),
        to_double("pe_ratio").alias("pe_ratio"),
        to_double("pb_ratio").alias("pb_ratio"),
        "trailing_4q_surprise",
    )


def surprise_momentum_crosscheck(t: Tables, as_of: dt.date) -> DataFrame:
    """Latest earnings surprise beside band momentum, for tickers in both."""
    surprise = screens.latest_surprise(t).select("ticker", "sector_name", "fiscal_quarter", "surprise_pct", "outcome")
    momentum = screens.band_momentum_screen(t, as_of).select("ticker", "momentum_pct", "universe_rank")
    return surprise.join(momentum, "ticker", "inner").orderBy(
        "outcome", F.col("momentum_pct").desc_nulls_last(), "ticker"
    )


def sector_cumulative_returns(t: Tables, as_of: dt.date) -> DataFrame:
    """Running compounded sector return over the months every sector has."""
    monthly = screens.sector_returns(t, as_of)
    kept = reshape.complete_months(monthly, "month", "sector_name")
    running = Window.partitionBy("sector_name").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    growth = F.product(F.col("monthly_return_pct") / 100 + 1).over(running)
    return kept.select(
        "sector_name", "month", "monthly_return_pct", ((growth - 1) * 100).alias("cumulative_return_pct")
    ).orderBy("month", "sector_name")


def recent_cumulative_months(t: Tables, as_of: dt.date, months: int = 5) -> DataFrame:
    """The last ``months`` months of the cumulative sector series."""
    cumulative = sector_cumulative_returns(t, as_of)
    recent = reshape.latest_keys(cumulative, "month", months)
    return (
        cumulative.join(F.broadcast(recent), "month", "left_semi")
        .select("sector_name", "month", "cumulative_return_pct")
        .orderBy("month", "sector_name")
    )


def sector_return_matrix(t: Tables, as_of: dt.date) -> DataFrame:
    """Month by sector: one row per month, one column per sector name."""
    monthly = screens.sector_returns(t, as_of)
    return reshape.pivot_wide(monthly, "month", "sector_name", "monthly_return_pct").orderBy("month")


def sector_heatmap_matrix(t: Tables, as_of: dt.date) -> DataFrame:
    """Sector by month over complete months, rounded to one place, half to even."""
    monthly = reshape.complete_months(screens.sector_returns(t, as_of), "month", "sector_name")
    cells = monthly.select(
        "sector_name", F.date_format("month", "yyyy-MM").alias("month"), F.bround("monthly_return_pct", 1).alias("v")
    )
    return reshape.pivot_wide(cells, "sector_name", "month", "v").orderBy("sector_name")


def top_band_momentum(t: Tables, as_of: dt.date, n: int = 10) -> DataFrame:
    return screens.band_momentum_screen(t, as_of).limit(n)


def top_bounded_value(t: Tables, n: int = 10) -> DataFrame:
    return screens.bounded_value_screen(t).limit(n)


def top_latest_surprise(t: Tables, n: int = 10) -> DataFrame:
    return screens.latest_surprise(t).limit(n)
