"""Properties of the screens on the stored tables: order, partitioning and scale."""

import dataclasses
import math
import os

from pyspark.sql import functions as F

from factorlens.plans import factors, screens
from factorlens.sources.tables import Tables


def load(spark, data_dir):
    return Tables.load(spark, os.path.join(data_dir, "sf0.01"))


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


def test_input_order_and_partitioning_do_not_matter(spark, data_dir):
    t = load(spark, data_dir)
    shuffled = dataclasses.replace(
        t,
        daily_prices=t.daily_prices.repartition(7).orderBy(F.rand(3)),
        fundamentals=t.fundamentals.repartition(3),
        analyst_estimates=t.analyst_estimates.orderBy(F.rand(5)),
    )
    for screen in (screens.momentum_screen, screens.value_screen, screens.composite_factor_score, screens.earnings_surprise):
        assert as_set(screen(t)) == as_set(screen(shuffled))


def test_momentum_unchanged_when_prices_scale(spark, data_dir):
    t = load(spark, data_dir)
    doubled = dataclasses.replace(
        t, daily_prices=t.daily_prices.withColumn("adj_close", (F.col("adj_close") * 2).cast("decimal(12,4)"))
    )
    a = {r[0]: r[1] for r in factors.latest_month_momentum(t.daily_prices).collect()}
    b = {r[0]: r[1] for r in factors.latest_month_momentum(doubled.daily_prices).collect()}
    assert a == b


def test_active_returns_sum_to_zero_each_month(spark, data_dir):
    t = load(spark, data_dir)
    history = screens.sector_attribution_history(t)
    sums = history.groupBy("month").agg(F.sum("active_return_pct").alias("s"), F.count(F.lit(1)).alias("n"))
    for row in sums.collect():
        # Each figure is rounded to 3 places, so the sum is zero within n rounding steps.
        assert math.isclose(row["s"], 0.0, abs_tol=0.0005 * row["n"] + 1e-9)
