"""Data-quality and factor-research views over the stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorlens.functions import half_up, safe_ratio, surprise_label_five, to_double
from factorlens.operators import timeseries as ts
from factorlens.operators.lineage import materialize
from factorlens.operators.lookups import with_security
from factorlens.operators.ranking import average_rank_over, rank_over
from factorlens.plans import factors, screens
from factorlens.sources.tables import Tables

# A Monday, from which weekdays are counted.
_MONDAY = dt.date(1970, 1, 5)


def weekdays_before(d: Column) -> Column:
    """Number of Monday-to-Friday days from 1970-01-05 up to, not including, ``d``."""
    days = F.datediff(d, F.lit(_MONDAY))
    return F.floor(days / 7) * 5 + F.least(F.pmod(days, F.lit(7)), F.lit(5))


def price_history_gaps(t: Tables, min_missing: int = 5) -> DataFrame:
    """Gaps of more than ``min_missing`` weekdays between consecutive stored prices.

    The screens count month rows, not calendar months, so a security with a
    gap of a month or more has its 1- and 12-month lookbacks shifted; this
    lists those gaps. Weekdays are counted without a holiday calendar.
    """
    prices = t.daily_prices.select("security_id", "date")
    prev = F.lag("date").over(ts.by_date())
    with_prev = prices.select("security_id", prev.alias("gap_start"), F.col("date").alias("gap_end"))
    missing = weekdays_before(F.col("gap_end")) - weekdays_before(F.date_add("gap_start", 1))
    gaps = with_prev.where(F.col("gap_start").isNotNull()).select(
        "security_id", "gap_start", "gap_end", missing.cast("int").alias("missing_weekdays")
    ).where(F.col("missing_weekdays") > min_missing)
    return (
        with_security(gaps, t.securities, "ticker")
        .select("ticker", "gap_start", "gap_end", "missing_weekdays")
        .orderBy("ticker", "gap_start")
    )


def momentum_information_coefficient(t: Tables) -> DataFrame:
    """Per month, the rank correlation of 12-1 momentum with the next month's return.

    The next month's return is the next month-end price over this one, less
    one, taken only when the security's next stored month is the next
    calendar month. The correlation is Pearson's on average ranks
    (Spearman's), over securities having both values; NULL when it is
    undefined (fewer than two securities or no spread).
    """
    month_ends = factors.month_end_prices(t.daily_prices)
    w = ts.by_date(order="month")
    nxt = F.lead("eom_price").over(w)
    nxt_month = F.lead("month").over(w)
    forward = month_ends.select(
        "security_id",
        "month",
        F.when(nxt_month == F.add_months("month", 1), F.try_divide(nxt, F.col("eom_price")) - 1)
        .cast("double")
        .alias("forward_return"),
    )
    momentum = factors.momentum_history(t.daily_prices).select(
        "security_id", "month", F.col("momentum_12_1").cast("double").alias("momentum")
    )
    pairs = materialize(
        momentum.join(forward, ["security_id", "month"]).where(
            F.col("momentum").isNotNull() & F.col("forward_return").isNotNull()
        )
    )
    ranked = average_rank_over(
        average_rank_over(pairs, "momentum", "momentum_rank", by=["month"]), "forward_return", "return_rank", by=["month"]
    )
    return (
        ranked.groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("securities"),
            F.corr("momentum_rank", "return_rank").alias("information_coefficient"),
        )
        .select("month", "securities", "information_coefficient")
        .orderBy("month")
    )


def composite_exposure_by_tier(t: Tables) -> DataFrame:
    """How the composite ranking spreads over sectors and market-cap tiers.

    Per sector and tier: the securities the composite screen ranks, their mean
    and best composite rank. A screen whose best names all sit in one tier is
    a size bet as much as a factor bet.
    """
    ranked = screens.composite_factor_score(t).select("ticker", "sector_name", "composite_rank")
    tiers = t.securities.select("ticker", "market_cap_tier")
    return (
        ranked.join(tiers, "ticker")
        .groupBy("sector_name", "market_cap_tier")
        .agg(
            F.count(F.lit(1)).alias("securities"),
            F.avg("composite_rank").alias("mean_composite_rank"),
            F.min("composite_rank").alias("best_composite_rank"),
        )
        .orderBy("sector_name", F.col("market_cap_tier").asc_nulls_last())
    )


def sector_rotation_signal(t: Tables, lookback: int = 3) -> DataFrame:
    """Sector momentum: trailing compounded sector return, its rank, and what followed.

    Per sector and month: the compounded equal-weighted sector return over the
    month and up to ``lookback - 1`` earlier month rows, its rank among the
    month's sectors (1 is strongest, NULL last), and the sector's return in
    the next calendar month when that month has a row. Percentages are
    rounded half away from zero to 3 places.
    """
    sector = factors.sector_month_returns(t)
    w = Window.partitionBy("sector_name").orderBy("month")
    trailing = F.exp(F.sum(factors.log_gross(F.col("sector_return"))).over(w.rowsBetween(-(lookback - 1), 0))) - 1
    nxt = F.when(F.lead("month").over(w) == F.add_months("month", 1), F.lead("sector_return").over(w))
    signals = sector.select("sector_name", "month", trailing.alias("trailing"), nxt.alias("next_return"))
    ranked = rank_over(signals, [F.col("trailing").desc_nulls_last()], "signal_rank", by=["month"])
    return ranked.select(
        "month",
        "sector_name",
        F.round(F.col("trailing") * 100, 3).alias("trailing_return_pct"),
        "signal_rank",
        to_double(F.round(F.col("next_return") * 100, 3)).alias("next_month_return_pct"),
    ).orderBy("month", "signal_rank", "sector_name")


def estimate_revision_trend(snapshots: DataFrame, securities: DataFrame) -> DataFrame:
    """How the consensus estimate of each quarter moved from batch to batch.

    Snapshots without an estimate are dropped, and a skipped batch is not
    filled, so a revision is against the last estimate there was. A quarter's
    revisions add up to its last ``total_revision``.
    """
    by_batch = Window.partitionBy("security_id", "fiscal_quarter").orderBy("batch_date")
    estimate = F.col("eps_estimate")
    before, first = F.lag(estimate).over(by_batch), F.first(estimate).over(by_batch)
    known = snapshots.where(estimate.isNotNull()).withColumns({"before": before, "first": first})
    revision = estimate - F.col("before")
    return (
        with_security(known, securities, "ticker")
        .select(
            "security_id",
            "ticker",
            "fiscal_quarter",
            "batch_date",
            "eps_estimate",
            to_double(revision).alias("revision"),
            to_double(half_up(safe_ratio(revision, F.abs("before")) * 100, 2)).alias("revision_pct"),
            to_double(estimate - F.col("first")).alias("total_revision"),
        )
        .orderBy("ticker", "fiscal_quarter", "batch_date")
    )


def earnings_drift(t: Tables, reports: DataFrame) -> DataFrame:
    """Mean return over the month after a quarter's report, by surprise label.

    The return runs from the first price after the report day to the last one
    within a month of it. Reports whose month is not over by the last stored
    price, or that have fewer than two prices in it, do not count.
    """
    surprises = factors.complete_estimates(t.analyst_estimates)
    pct = half_up(safe_ratio("surprise_abs", F.abs("eps_estimate")) * 100, 2)
    labelled = surprises.select("security_id", "fiscal_quarter", surprise_label_five(pct).alias("outcome"))
    dated = reports.where(F.col("report_date").isNotNull()).select("security_id", "fiscal_quarter", "report_date")
    until = F.add_months("report_date", 1)
    windows = labelled.join(dated, ["security_id", "fiscal_quarter"]).withColumn("until", until)
    windows = windows.where(F.col("until") <= t.daily_prices.agg(F.max("date")).scalar())
    prices = t.daily_prices.where(F.col("adj_close").isNotNull()).select("security_id", "date", "adj_close")
    # A window spans two or three calendar months, and meets only their prices.
    months = windows.withColumn("month", F.explode(F.sequence(F.trunc("report_date", "month"), F.trunc("until", "month"), F.expr("INTERVAL 1 MONTH"))))
    monthly = prices.withColumn("month", F.trunc("date", "month"))
    within = months.join(monthly, ["security_id", "month"]).where("date > report_date AND date <= until")
    held = within.groupBy("security_id", "fiscal_quarter", "outcome").agg(
        F.min_by("adj_close", "date").alias("start"), F.max_by("adj_close", "date").alias("end"), F.count_distinct("date").alias("days")
    )
    gain = F.col("end").cast("double") / F.col("start").cast("double") - 1
    counted = held.where("days > 1 AND start <> 0")
    return counted.groupBy("outcome").agg(F.count(F.lit(1)).alias("reports"), (F.avg(gain) * 100).alias("mean_return_pct")).orderBy("outcome")


def value_trap_screen(t: Tables) -> DataFrame:
    """Stocks in the cheapest fifth on P/E that just missed earnings badly and are not in the better half on momentum.

    The momentum screen ranks stocks without momentum first; the half is taken
    among the others. A stock missing from any of the three screens is left out.
    """
    cheap = screens.value_screen(t).where("pe_quintile = 1").select("ticker", "company_name", "sector_name", "pe_ratio")
    missed = screens.latest_surprise(t).where("outcome = 'large miss'").select("ticker", "fiscal_quarter", "surprise_pct")
    momentum = screens.momentum_screen(t)
    counts = momentum.agg(F.count("momentum_pct").alias("ranked"), F.count(F.lit(1)).alias("listed"))
    place = F.col("universe_rank") - (F.col("listed") - F.col("ranked"))
    weak = momentum.where(F.col("momentum_pct").isNotNull()).join(F.broadcast(counts)).where(place > F.col("ranked") / 2)
    return (
        cheap.join(missed, "ticker")
        .join(weak.select("ticker", "momentum_pct"), "ticker")
        .select("ticker", "company_name", "sector_name", "pe_ratio", "fiscal_quarter", "surprise_pct", "momentum_pct")
        .orderBy("pe_ratio", "ticker")
    )


def valuation_history(daily_prices: DataFrame, fundamentals: DataFrame, reports: DataFrame) -> DataFrame:
    """P/E and P/B of every price row from the latest quarter with an EPS published by then.

    ``pe_percentile`` is the share of the security's positive P/E ratios up to
    that date that are at most the row's own: low for a stock that is cheap
    against its own past. Later prices and reports change no earlier row.
    """
    quarter = F.struct("fiscal_quarter", "eps", "book_value_per_share").alias("known")
    published = fundamentals.where("eps IS NOT NULL").join(reports.where("report_date IS NOT NULL"), ["security_id", "fiscal_quarter"])
    published = published.select("security_id", F.col("report_date").alias("date"), quarter)
    priced = ts.with_latest_known(daily_prices.select("security_id", "date", "adj_close"), published, "known")
    pe, pb = (to_double(half_up(safe_ratio("adj_close", f"known.{c}"), 2)) for c in ("eps", "book_value_per_share"))
    ratios = priced.select("security_id", "date", "known.fiscal_quarter", pe.alias("pe_ratio"), pb.alias("pb_ratio"))
    positive = F.when(F.col("pe_ratio") > 0, F.col("pe_ratio"))
    past = F.collect_list(positive).over(ts.by_date().rowsBetween(Window.unboundedPreceding, 0))  # at most one per trading day
    share = F.size(F.filter("past", lambda x: x <= F.col("pe_ratio"))) / F.size("past")
    return ratios.withColumn("past", past).withColumn("pe_percentile", F.when(positive.isNotNull(), share)).drop("past")
