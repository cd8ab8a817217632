"""How securities move with the market, and portfolios that are weighted by their risk."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorlens.functions import month_start, months_before, safe_ratio
from factorlens.operators import timeseries as ts
from factorlens.plans import factors
from factorlens.sources.tables import Tables

MARKET = "QVX"
LEAST_PAIRS = 20


def yearly_pct(returns: Column) -> Column:
    """Annualised sample standard deviation of daily returns in percent; NULL for a single one."""
    return F.stddev_samp(returns) * math.sqrt(ts.TRADING_DAYS) * 100


def dated_returns(prices: DataFrame) -> DataFrame:
    """Non-NULL daily returns with the date they run from."""
    return ts.daily_returns(prices).withColumn("since", F.lag("date").over(ts.by_date())).where(F.col("daily_return").isNotNull())


def market_beta(t: Tables, as_of: dt.date, market: str = MARKET) -> DataFrame:
    """Slope, correlation and remaining volatility of each security's daily returns against those of ``market``.

    The year up to ``as_of`` counts. Returns are paired only if they run over
    the same dates, so a gap in either series pairs nothing; securities with
    fewer than 20 pairs are left out. Without any movement of the market
    there is no slope.
    """
    prices, names = factors.price_series(t.daily_prices), t.securities.select("security_id", "ticker")
    year = F.col("date").between(months_before(as_of, 12), F.lit(as_of))
    proxy = dated_returns(prices.join(names.where(F.col("ticker") == market), "security_id", "left_semi")).where(year)
    paired = dated_returns(prices).where(year).join(proxy.select("date", "since", F.col("daily_return").alias("market_return")), ["date", "since"])
    own, other, each = F.col("daily_return"), F.col("market_return"), Window.partitionBy("security_id")
    sloped = paired.withColumn("beta", safe_ratio(F.covar_samp(own, other).over(each), F.var_samp(other).over(each)))
    measured = sloped.groupBy("security_id").agg(
        F.count("*").alias("pairs"),
        F.first("beta").alias("beta"),
        safe_ratio(F.covar_samp(own, other), F.stddev_samp(own) * F.stddev_samp(other)).alias("correlation"),
        yearly_pct(own - F.col("beta") * other).alias("specific_vol_pct"),
    )
    named = measured.where(F.col("pairs") >= LEAST_PAIRS).join(names.where(F.col("ticker") != market), "security_id")
    return named.select("ticker", "pairs", "beta", "correlation", "specific_vol_pct").orderBy("ticker")


def volatility_weights(prices: DataFrame) -> DataFrame:
    """(security_id, month, weight): one over the volatility at the end of the month before.

    A security without a full window of price rows, or whose prices did not move, has no weight.
    """
    rolled = ts.rolling_stats(prices).withColumn("row", F.row_number().over(ts.by_date()))
    volatility = ts.annualised_vol(F.col("rolling_mean"), F.col("rolling_stddev")).cast("double")
    last = rolled.groupBy("security_id", month_start("date").alias("ended")).agg(F.max_by(volatility, "date").alias("volatility"), F.max("row").alias("rows"))
    weighted = last.where(F.col("rows") >= ts.ROLLING_ROWS).select("security_id", F.add_months("ended", 1).alias("month"), safe_ratio(F.lit(1.0), F.col("volatility")).alias("weight"))
    return weighted.where(F.col("weight").isNotNull())


def volatility_targeted_backtest(t: Tables) -> DataFrame:
    """Monthly return and volatility of all securities weighted against their volatility, beside equal weights.

    Weights are set at a month's end and hold for the next calendar month. On
    each date they are spread over the securities that have a return.
    """
    prices = factors.price_series(t.daily_prices)
    weights = volatility_weights(prices)
    daily = ts.daily_returns(prices).where(F.col("daily_return").isNotNull()).withColumn("month", month_start("date"))
    gain, weight = F.col("daily_return"), F.col("weight")
    dates = daily.join(weights, ["security_id", "month"]).groupBy("month", "date").agg((F.sum(gain * weight) / F.sum(weight)).alias("targeted"), F.avg(gain).alias("equal"))

    def held(returns: str) -> list[Column]:
        return [((F.product(F.col(returns) + 1) - 1) * 100).alias(f"{returns}_return_pct"), yearly_pct(F.col(returns)).alias(f"{returns}_vol_pct")]

    months = dates.groupBy("month").agg(*held("targeted"), *held("equal"))
    return weights.groupBy("month").agg(F.count("*").alias("names")).join(months, "month").orderBy("month")
