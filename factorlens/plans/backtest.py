"""The composite screen replayed month by month: what following it would have earned, and how much trading it takes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorlens.functions import half_up, safe_ratio, to_double
from factorlens.operators import timeseries as ts
from factorlens.operators.lineage import materialize
from factorlens.operators.ranking import ntile_over
from factorlens.plans import factors, screens
from factorlens.sources.tables import Tables

TRAILING_QUARTERS = 4
FACTORS = {"momentum": "momentum_rank", "value": "value_rank", "earnings": "earnings_rank"}
COLLINEAR = 1e-12  # determinant of the factors' correlations below which they cannot be told apart


def composite_history(t: Tables, reports: DataFrame) -> DataFrame:
    """The composite screen of every stored month, from what was known at the month's end.

    A quarter counts from its ``report_date`` in ``reports``, and never
    without one; securities and sectors are taken as stored now. ``fifth``
    cuts each month's tickers into five equal parts, 1 the best.
    """
    month_ends = factors.month_end_prices(t.daily_prices)
    momentum = ts.momentum_history(month_ends).where(F.col("momentum_12_1").isNotNull())
    priced = materialize(
        momentum.select("security_id", "month", "momentum_12_1").join(
            month_ends.select("security_id", "month", "eom_price"), ["security_id", "month"]
        )
    )
    dates = reports.select("security_id", "fiscal_quarter", "report_date")

    def known(quarters: DataFrame) -> DataFrame:
        """Each quarter once for every month at whose end it was published."""
        months = priced.select("security_id", "month")
        dated = quarters.join(dates, ["security_id", "fiscal_quarter"]).join(months, "security_id")
        return dated.where(F.col("report_date") <= F.last_day("month"))

    eps = known(t.fundamentals.where(F.col("eps") > 0)).groupBy("security_id", "month").agg(F.max_by("eps", "fiscal_quarter").alias("eps"))
    newest = Window.partitionBy("security_id", "month").orderBy(F.col("fiscal_quarter").desc())
    recent = known(factors.complete_estimates(t.analyst_estimates)).withColumn("age", F.row_number().over(newest))
    surprise = (
        recent.where(F.col("age") <= TRAILING_QUARTERS)
        .groupBy("security_id", "month")
        .agg(to_double(half_up(F.avg("surprise_abs"), 4)).alias("trailing_4q_surprise"))
    )
    joined = priced.join(eps, ["security_id", "month"]).join(surprise, ["security_id", "month"])
    valued = joined.withColumn("pe_ratio", half_up(safe_ratio("eom_price", "eps"), 2))
    ranked = screens.composite_ranks(valued, t, by=["month"])
    fifths = ntile_over(ranked, [F.col("composite_rank").asc(), F.col("ticker").asc()], "fifth", 5, by=["month"])
    return fifths.select("month", "security_id", "ticker", "sector_name", "eom_price", *FACTORS.values(), "composite_rank", F.col("fifth").cast("int").alias("fifth"))


def composite_turnover(t: Tables, reports: DataFrame) -> DataFrame:
    """Per month, the share of the composite's best fifth that was not in it the month before.

    Months whose preceding calendar month has no composite are left out.
    """
    top = composite_history(t, reports).where("fifth = 1").select("month", "security_id")
    before = top.select(F.add_months("month", 1).alias("month"), "security_id", F.lit(1).alias("stayed"))
    counts = top.join(before, ["month", "security_id"], "left").groupBy("month").agg(F.count(F.lit(1)).alias("names"), F.count("stayed").alias("stayed"))
    entered = F.col("names") - F.col("stayed")
    return (
        counts.join(before.select("month").distinct(), "month", "left_semi")
        .select("month", "names", entered.alias("entered"), (entered / F.col("names")).alias("turnover"))
        .orderBy("month")
    )


def held_returns(t: Tables, reports: DataFrame) -> DataFrame:
    """The composite's history with ``gain``, the return over the following month, of tickers that have one."""
    following = factors.month_end_prices(t.daily_prices).select(
        "security_id", F.add_months("month", -1).alias("month"), F.col("eom_price").alias("next_price")
    )
    price = F.when(F.col("eom_price") != 0, F.col("eom_price")).cast("double")
    held = composite_history(t, reports).join(following, ["security_id", "month"]).withColumn("gain", F.col("next_price").cast("double") / price - 1)
    return held.where(F.col("gain").isNotNull())


def composite_backtest(t: Tables, reports: DataFrame) -> DataFrame:
    """Return of each fifth of the composite over the month after its ranking, and compounded.

    A ticker counts if it has a price at the end of both months; trading
    costs are ignored. ``universe_return_pct`` is the mean over all tickers
    that count in the month.
    """
    fifths = held_returns(t, reports).groupBy("month", "fifth").agg(F.count("gain").alias("names"), F.sum("gain").alias("gains"))
    month = Window.partitionBy("month")
    so_far = Window.partitionBy("fifth").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    mean = F.col("gains") / F.col("names")
    return fifths.select(
        "month",
        "fifth",
        "names",
        (mean * 100).alias("return_pct"),
        (F.sum("gains").over(month) / F.sum("names").over(month) * 100).alias("universe_return_pct"),
        ((F.product(mean + 1).over(so_far) - 1) * 100).alias("cumulative_return_pct"),
    ).orderBy("month", "fifth")


def allocation_selection_attribution(t: Tables, reports: DataFrame) -> DataFrame:
    """What the best fifth gains on all tickers, split into the choice of sectors and of stocks within them.

    Allocation is the sector's extra weight times its lead on the benchmark of all
    tickers; selection is its weight times the lead of the chosen tickers on
    their sector. A month's parts add up to its active return.
    """
    best, month = F.col("fifth") == 1, Window.partitionBy("month")
    sums = held_returns(t, reports).groupBy("month", "sector_name").agg(
        F.count("*").alias("names"), F.sum("gain").alias("gains"), F.count_if(best).alias("chosen"), F.sum(F.when(best, F.col("gain"))).alias("chosen_gains")
    )
    of_month = sums.select("*", *(F.sum(c).over(month).alias(f"all_{c}") for c in ("names", "gains", "chosen"))).where("all_chosen > 0")
    mean = F.col("gains") / F.col("names")
    weighed = of_month.withColumns({"portfolio_weight": F.col("chosen") / F.col("all_chosen"), "benchmark_weight": F.col("names") / F.col("all_names")})
    allocation = (F.col("portfolio_weight") - F.col("benchmark_weight")) * (mean - F.col("all_gains") / F.col("all_names"))
    selection = F.when(F.col("chosen") > 0, F.col("portfolio_weight") * (F.col("chosen_gains") / F.col("chosen") - mean)).otherwise(0.0)
    return weighed.select(
        "month", "sector_name", "portfolio_weight", "benchmark_weight", (allocation * 100).alias("allocation_pct"), (selection * 100).alias("selection_pct")
    ).orderBy("month", "sector_name")


def factor_premia(t: Tables, reports: DataFrame) -> DataFrame:
    """What a standard deviation of each factor's rank earned in the next month with the other two held equal.

    Each month's returns are fitted to the three scores by least squares. The
    scores have unit deviation, so their covariances, which Spark sums up per
    month, are correlations, and the fit is the solution of three equations.
    """
    ranks = list(FACTORS.values())
    pairs = [(0, 1), (0, 2), (1, 2)]
    sums = held_returns(t, reports).groupBy("month").agg(
        F.count("*").alias("names"),
        *(F.stddev_samp(r).alias(f"sd{i}") for i, r in enumerate(ranks)),
        *(F.covar_samp(r, "gain").alias(f"gain{i}") for i, r in enumerate(ranks)),
        *(F.covar_samp(ranks[i], ranks[j]).alias(f"cov{i}{j}") for i, j in pairs),
    )
    scaled = sums.select(
        "month",
        "names",
        *((-safe_ratio(f"gain{i}", f"sd{i}")).alias(f"gain{i}") for i in range(3)),  # a low rank is a high score
        *(safe_ratio(F.col(f"cov{i}{j}"), F.col(f"sd{i}") * F.col(f"sd{j}")).alias(f"r{i}{j}") for i, j in pairs),
    )

    def r(i: int, j: int) -> Column:
        return F.col(f"r{min(i, j)}{max(i, j)}")

    def premium(i: int) -> Column:
        j, k = (x for x in range(3) if x != i)
        own = F.col(f"gain{i}") * (1 - r(j, k) * r(j, k))
        return (own + F.col(f"gain{j}") * (r(i, k) * r(j, k) - r(i, j)) + F.col(f"gain{k}") * (r(i, j) * r(j, k) - r(i, k))) / F.col("det") * 100

    det = 1 + 2 * r(0, 1) * r(0, 2) * r(1, 2) - sum(r(i, j) * r(i, j) for i, j in pairs)
    fitted = scaled.withColumn("det", det).where(F.col("det") > COLLINEAR)
    rows = fitted.select("month", "names", F.explode(F.create_map(*(x for i, name in enumerate(FACTORS) for x in (F.lit(name), premium(i))))).alias("factor", "premium_pct"))
    so_far = Window.partitionBy("factor").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    mean = F.avg("premium_pct").over(so_far)
    error = F.stddev_samp("premium_pct").over(so_far) / F.sqrt(F.count("premium_pct").over(so_far))
    return rows.select("month", "factor", "names", "premium_pct", mean.alias("mean_premium_pct"), safe_ratio(mean, error).alias("t_statistic")).orderBy("month", "factor")
