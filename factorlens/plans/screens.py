"""The eleven factor screens.

Each function takes the stored :class:`Tables` (plus an ``as_of`` date where
the screen looks back from "today") and returns a lazy DataFrame in the
screen's own column order and sort order. Nothing is collected.

The order of the steps is part of each result: which filters run before a
window, and whether ranks and labels use rounded or unrounded values, differ
from screen to screen on purpose and are spelled out in each docstring.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlens.functions import (
    half_up,
    months_before,
    safe_ratio,
    surprise_label_five,
    surprise_label_four,
    to_double,
)
from factorlens.operators import timeseries as ts
from factorlens.operators.lineage import materialize
from factorlens.operators.lookups import with_security, with_ticker_and_sector
from factorlens.operators.ranking import ntile_over, rank_over, ranks_over
from factorlens.plans import factors
from factorlens.sources.tables import Tables


def rolling_volatility(t: Tables) -> DataFrame:
    """20-row annualised volatility of adjusted close on every price row.

    Every security is kept, with or without a sector. A security's first row
    is NULL; rows 2 to 19 use short frames.
    """
    return _volatility_by_ticker(with_security(factors.price_series(t.daily_prices), t.securities, "ticker"), "annualised_vol_pct")


def _volatility_by_ticker(prices: DataFrame, name: str) -> DataFrame:
    """Rolling volatility sorted by ticker and date with a single shuffle.

    Range-partitioning on ticker clusters each security for the window (the
    ticker is unique per security) and already orders the partitions for the
    final sort, so the window's sort doubles as the output order and Spark
    plans no second exchange.
    """
    stats = ts.rolling_stats(prices.repartitionByRange("ticker"), key="ticker")
    vol = ts.annualised_vol(F.col("rolling_mean"), F.col("rolling_stddev"))
    return stats.select("ticker", "date", to_double(vol).alias(name)).orderBy("ticker", "date")


def momentum_screen(t: Tables) -> DataFrame:
    """12-1 momentum at the latest month, ranked in sector and universe.

    Ranks are on the unrounded momentum, descending, with NULL ranked first;
    securities without a sector are dropped before ranking.
    """
    mom = materialize(
        with_ticker_and_sector(factors.latest_month_momentum(t.daily_prices), t.securities, t.sectors, "company_name")
    )
    order = [F.col("momentum_12_1").desc_nulls_first()]
    ranked = ranks_over(mom, order, {"sector_rank": ("sector_id",), "universe_rank": ()})
    return ranked.select(
        "ticker",
        "company_name",
        "sector_name",
        to_double(half_up(F.col("momentum_12_1") * 100, 2)).alias("momentum_pct"),
        "sector_rank",
        "universe_rank",
    ).orderBy("universe_rank", "ticker")


def value_screen(t: Tables) -> DataFrame:
    """P/E and P/B ranked in sector, with P/E quintiles.

    Ratios are rounded first; rows with rounded P/E <= 0 (or NULL) are
    dropped; then ranks (ascending, NULL last) and quintiles use the rounded
    ratios, quintile ties broken by ticker.
    """
    ratios = materialize(
        with_ticker_and_sector(
            factors.valuation_ratios(t.daily_prices, t.fundamentals), t.securities, t.sectors, "company_name"
        ).where(F.col("pe_ratio") > 0)
    )
    ranked = rank_over(ratios, [F.col("pe_ratio").asc_nulls_last()], "sector_pe_rank", by=["sector_id"])
    ranked = rank_over(ranked, [F.col("pb_ratio").asc_nulls_last()], "sector_pb_rank", by=["sector_id"])
    ranked = ntile_over(ranked, [F.col("pe_ratio").asc_nulls_last(), F.col("ticker").asc()], "pe_quintile", 5)
    return ranked.select(
        "ticker",
        "company_name",
        "sector_name",
        "fiscal_quarter",
        "current_price",
        to_double("pe_ratio").alias("pe_ratio"),
        to_double("pb_ratio").alias("pb_ratio"),
        "sector_pe_rank",
        "sector_pb_rank",
        "pe_quintile",
    ).orderBy(F.col("pe_ratio").asc_nulls_last(), "ticker")


def earnings_surprise(t: Tables) -> DataFrame:
    """Surprise per security and quarter with a trailing mean and a five-way label.

    Incomplete estimate rows are dropped before the trailing window. The label
    uses the percent rounded to 2 places; a zero estimate gives a NULL percent
    and so a ``large miss``.
    """
    rows = factors.trailing_surprise_rows(t.analyst_estimates).withColumn(
        "surprise_pct", half_up(safe_ratio("surprise_abs", F.abs("eps_estimate")) * 100, 2)
    )
    named = with_ticker_and_sector(rows, t.securities, t.sectors, "company_name")
    return named.select(
        "ticker",
        "company_name",
        "sector_name",
        "fiscal_quarter",
        "eps_estimate",
        "eps_actual",
        to_double("surprise_abs").alias("surprise_abs"),
        to_double("surprise_pct").alias("surprise_pct"),
        to_double("trailing_surprise").alias("trailing_4q_avg_surprise"),
        surprise_label_five("surprise_pct").alias("outcome"),
    ).orderBy(
        F.col("fiscal_quarter").desc(), F.abs("surprise_pct").desc_nulls_first(), F.col("ticker")
    )


def _attribution_sort(df: DataFrame) -> DataFrame:
    return df.orderBy(
        F.col("month").desc(), F.col("active_return_pct").desc_nulls_first(), F.col("sector_name")
    )


def sector_attribution(t: Tables, as_of: dt.date) -> DataFrame:
    """Monthly sector, universe, active and trailing returns for the last 13 months.

    Everything is computed over the whole history first, so the trailing
    12-month figure of the first output month still sees the year before it;
    only then are months before ``trunc(as_of - 12 months)`` cut.
    """
    history = factors.sector_monthly_attribution(t)
    cutoff = F.trunc(months_before(as_of, 12), "month")
    return _attribution_sort(history.where(F.col("month") >= cutoff))


def sector_attribution_history(t: Tables) -> DataFrame:
    """Sector attribution over every month with prices."""
    return _attribution_sort(factors.sector_monthly_attribution(t))


def composite_ranks(joined: DataFrame, t: Tables, by: Sequence[str] = ()) -> DataFrame:
    """Rank momentum, P/E and trailing surprise within ``by``, add the ranks up and rank the sums.

    Factor ranks are taken over every row of ``joined``; securities without a
    sector are dropped only before the composite rank.
    """
    ranked = rank_over(materialize(joined), [F.col("momentum_12_1").desc_nulls_first()], "momentum_rank", by)
    ranked = rank_over(ranked, [F.col("pe_ratio").asc_nulls_last()], "value_rank", by)
    ranked = rank_over(ranked, [F.col("trailing_4q_surprise").desc_nulls_first()], "earnings_rank", by)
    scored = ranked.withColumn(
        "composite_score", F.col("momentum_rank") + F.col("value_rank") + F.col("earnings_rank")
    )
    named = materialize(with_ticker_and_sector(scored, t.securities, t.sectors, "company_name"))
    return rank_over(named, [F.col("composite_score").asc_nulls_last()], "composite_rank", by)


def composite_factor_score(t: Tables) -> DataFrame:
    """Sum of momentum, value and earnings ranks, ranked again; lower is better.

    Factor ranks are taken over every security having all three factors,
    with or without a sector; securities without a sector are dropped only
    before the composite rank, so their factor ranks stay used.
    """
    mom = factors.latest_month_momentum(t.daily_prices).where(F.col("momentum_12_1").isNotNull())
    pe = (
        factors.latest_prices(t.daily_prices)
        .join(factors.latest_positive_eps(t.fundamentals), "security_id")
        .select("security_id", half_up(safe_ratio("current_price", "eps"), 2).alias("pe_ratio"))
    )
    earn = factors.latest_trailing_surprise(t.analyst_estimates).select("security_id", "trailing_4q_surprise")
    final = composite_ranks(mom.join(pe, "security_id").join(earn, "security_id"), t)
    return final.select(
        "ticker",
        "company_name",
        "sector_name",
        to_double(half_up(F.col("momentum_12_1") * 100, 2)).alias("momentum_pct"),
        to_double("pe_ratio").alias("pe_ratio"),
        "trailing_4q_surprise",
        "momentum_rank",
        "value_rank",
        "earnings_rank",
        F.col("composite_score").cast("long").alias("composite_score"),
        "composite_rank",
    ).orderBy("composite_rank", "ticker")


def watchlist_securities(securities: DataFrame, tickers: Sequence[str] | None = None, default_count: int = 5) -> DataFrame:
    """Securities of a watch list matched exactly on ticker.

    With no list, the ``default_count`` smallest stored tickers in code-point
    order (Spark compares strings by UTF-8 bytes, which is code-point order).
    """
    if tickers is not None:
        return securities.where(F.col("ticker").isin(list(tickers)))
    return securities.orderBy("ticker").limit(default_count)


def watchlist_volatility(
    t: Tables, as_of: dt.date, tickers: Sequence[str] | None = None
) -> DataFrame:
    """One year of 20-row volatility for a watch list.

    The one-year date filter runs *before* the window, so the window warms up
    afresh at the start of the year and the first kept row of each ticker is
    NULL.
    """
    watch = watchlist_securities(t.securities, tickers).select("security_id", "ticker")
    prices = factors.price_series(t.daily_prices).where(F.col("date") >= months_before(as_of, 12))
    # The watch list is bounded by the list given (or ``default_count``).
    kept = prices.join(F.broadcast(watch), "security_id", "inner")
    return _volatility_by_ticker(kept, "vol_pct")


def band_momentum_screen(t: Tables, as_of: dt.date) -> DataFrame:
    """Band momentum ranked in universe and sector.

    Ranks use the unrounded ratio, descending with NULL first; a zero base
    price gives a NULL ratio, which takes a rank and is then dropped. The
    latest month is not skipped.
    """
    named = materialize(with_ticker_and_sector(factors.band_momentum(t.daily_prices, as_of), t.securities, t.sectors))
    order = [F.col("band_ratio").desc_nulls_first()]
    ranked = ranks_over(named, order, {"universe_rank": (), "sector_rank": ("sector_id",)})
    return (
        ranked.where(F.col("band_ratio").isNotNull())
        .select(
            "ticker",
            "sector_name",
            to_double(half_up(F.col("band_ratio") * 100, 2)).alias("momentum_pct"),
            "universe_rank",
            "sector_rank",
        )
        .orderBy(F.col("momentum_pct").desc_nulls_last(), "ticker")
    )


def bounded_value_screen(t: Tables, low: float = 0, high: float = 100) -> DataFrame:
    """Value screen for unrounded P/E in [low, high], with quintiles.

    The bound and the quintiles use the unrounded P/E; rows without P/B are
    dropped only after the quintiles are assigned, which are not recomputed.
    """
    snap = factors.latest_prices(t.daily_prices).join(
        factors.latest_reported_fundamentals(t.fundamentals), "security_id"
    )
    named = with_ticker_and_sector(snap, t.securities, t.sectors).withColumn(
        "pe", safe_ratio("current_price", "eps")
    )
    kept = materialize(named.where(F.col("pe").between(F.lit(low), F.lit(high))))
    ranked = ntile_over(kept, [F.col("pe").asc_nulls_last(), F.col("ticker").asc()], "pe_quintile", 5)
    out = ranked.select(
        "ticker",
        "sector_name",
        to_double(half_up("pe", 1)).alias("pe_ratio"),
        to_double(half_up(safe_ratio("current_price", "book_value_per_share"), 2)).alias("pb_ratio"),
        "pe_quintile",
    )
    return out.where(F.col("pb_ratio").isNotNull()).orderBy(F.col("pe_ratio").asc_nulls_last(), "ticker")


def latest_surprise(t: Tables) -> DataFrame:
    """Each ticker's latest complete quarter with a four-way label.

    The label uses the unrounded fraction; a latest quarter with a zero
    estimate removes the ticker rather than falling back a quarter.
    """
    rows = factors.complete_estimates(t.analyst_estimates)
    latest = ts.latest_row(rows, "security_id", "fiscal_quarter", ["eps_estimate", "eps_actual"])
    fraction = safe_ratio(F.col("eps_actual") - F.col("eps_estimate"), F.abs("eps_estimate"))
    scored = latest.select(
        "security_id",
        "fiscal_quarter",
        to_double(half_up(fraction * 100, 1)).alias("surprise_pct"),
        surprise_label_four(fraction).alias("outcome"),
    )
    named = with_ticker_and_sector(scored, t.securities, t.sectors)
    return (
        named.where(F.col("surprise_pct").isNotNull())
        .select("ticker", "sector_name", "fiscal_quarter", "surprise_pct", "outcome")
        .orderBy("surprise_pct", "ticker")
    )


def sector_returns(t: Tables, as_of: dt.date) -> DataFrame:
    """Sector returns compounded from floored daily returns, about 13 months.

    Price rows before ``as_of - 14 months`` are cut before daily returns are
    taken; months starting before ``as_of - 13 months`` (not truncated to a
    month) are cut at the end.
    """
    out = factors.sector_compound_returns(
        t, since=months_before(as_of, 14), month_from=months_before(as_of, 13)
    )
    return out.select("sector_name", "month", "monthly_return_pct").orderBy("sector_name", "month")


def sector_compound_return_history(t: Tables) -> DataFrame:
    """Sector returns compounded from floored daily returns, every month."""
    out = factors.sector_compound_returns(t)
    return out.select("sector_name", "month", "monthly_return_pct").orderBy("sector_name", "month")
