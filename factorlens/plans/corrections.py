"""Corrections of stored facts from a later batch, each written as a new version of its table.

The loader never changes a stored fact. These jobs do it on purpose and leave
the version they read untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorlens.functions import half_up
from factorlens.operators import timeseries as ts
from factorlens.plans import ingest
from factorlens.sources import schemas
from factorlens.sources.store import write_once
from factorlens.sources.tables import conform_table, table_path


def single_value(column: str) -> Column:
    """The one distinct non-NULL value of a group, or NULL if it has none or several."""
    return F.when(F.min(column) == F.max(column), F.max(column))


def _by_security(values: DataFrame, securities: DataFrame) -> DataFrame:
    return values.join(securities.select("security_id", F.col("ticker").alias("symbol")), "symbol").drop("symbol")


def readjust_stored_prices(daily_prices: DataFrame, securities: DataFrame, bars: DataFrame, root: str) -> DataFrame:
    """Put stored adjusted closes on the basis of the batch's bars, which splits and dividends have moved.

    A row's ratio is the batch's close over the stored one, where the batch
    has one close for that day and both are above 0. Other rows take the
    ratio of the security's next such row, else of the one before, else 1. A
    price that no longer fits its type fails the job.
    The new version of the table is ``root/daily_prices.parquet``; a second
    run on it changes nothing beyond rounding.
    """
    closes = ingest.normalize_price_bars(bars).groupBy("symbol", "date").agg(single_value("close").alias("vendor_close"))
    stored = F.col("adj_close").cast("double")
    own = F.when((F.col("vendor_close") > 0) & (F.col("adj_close") > 0), F.col("vendor_close").cast("double") / stored)
    matched = daily_prices.join(_by_security(closes, securities), ["security_id", "date"], "left").withColumn("own", own)
    later = F.first("own", ignorenulls=True).over(ts.by_date().rowsBetween(0, Window.unboundedFollowing))
    earlier = F.last("own", ignorenulls=True).over(ts.by_date().rowsBetween(Window.unboundedPreceding, 0))
    rated = write_once(matched.withColumn("ratio", F.coalesce(later, earlier, F.lit(1.0))).drop("own", "vendor_close"), table_path(root, "price_ratios"))
    adjusted = stored * F.col("ratio")
    rounded = half_up(adjusted, schemas.PRICE.scale)
    version = conform_table(rated.withColumn("adj_close", rounded), "daily_prices").select(*daily_prices.columns)
    write_once(version, table_path(root, "daily_prices"))
    return rated.select("security_id", "date", F.col("adj_close").alias("stored_adj_close"), "ratio", adjusted.alias("adj_close"))


def fill_reported_actuals(analyst_estimates: DataFrame, securities: DataFrame, earnings: DataFrame, root: str) -> DataFrame:
    """Fill the missing actual EPS of stored quarters from a batch that reports it.

    Quarters for which the batch has differing values stay NULL, and what is
    stored never changes. Returns the new version of the table, written as
    ``root/analyst_estimates.parquet``.
    """
    reported = ingest.normalize_earnings(earnings).groupBy("symbol", "fiscal_quarter").agg(single_value("eps_actual").alias("reported"))
    matched = analyst_estimates.join(_by_security(reported, securities), ["security_id", "fiscal_quarter"], "left")
    filled = matched.withColumn("eps_actual", F.coalesce("eps_actual", "reported")).select(*analyst_estimates.columns)
    return write_once(filled, table_path(root, "analyst_estimates"))
