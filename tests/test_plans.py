"""Physical-plan checks: pruned scans, pushed filters, no Python UDFs, bounded windows."""

import datetime as dt
import os

from factorlens import jobs
from factorlens.plans import factors
from factorlens.sources.tables import Tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(text: str, table: str) -> list[str]:
    return [line for line in text.splitlines() if "FileScan" in line and f"{table}.parquet" in line]


def test_price_scans_read_only_needed_columns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    text = plan(jobs.rolling_volatility(spark, folder))
    (scan,) = scans(text, "daily_prices")
    assert "[security_id" in scan and "adj_close" in scan
    for unused in ("open#", "high#", "low#", "volume#"):
        assert unused not in scan


def test_date_bands_reach_the_scan(spark, data_dir):
    t = Tables.load(spark, os.path.join(data_dir, "sf0.001"))
    text = plan(factors.band_momentum(t.daily_prices, dt.date(2026, 9, 30)))
    assert any("PushedFilters" in s and "GreaterThanOrEqual(date" in s for s in scans(text, "daily_prices"))


def test_no_python_udfs_anywhere(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for name in ("rolling_volatility", "momentum_screen", "value_screen", "earnings_surprise",
                 "sector_attribution", "composite_factor_score", "sector_returns", "validate_landed_batch"):
        text = plan(getattr(jobs, name)(spark, folder))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_rolling_volatility_uses_one_shuffle(spark, data_dir):
    text = plan(jobs.rolling_volatility(spark, os.path.join(data_dir, "sf0.001")))
    shuffles = [line for line in text.splitlines() if "Exchange" in line and "Broadcast" not in line]
    assert len(shuffles) == 1 and "rangepartitioning(ticker" in shuffles[0]


def test_validation_reads_each_bar_once(spark, data_dir):
    text = plan(jobs.validate_landed_batch(spark, os.path.join(data_dir, "sf0.001")))
    assert len(scans(text, "price_bars")) == len(scans(text, "statements")) == len(scans(text, "earnings")) == 1
