"""Rule checks of the stored tables, the fact layout and the screen refresh (rows made up)."""

import datetime as dt
import os

from factorlens.plans import maintenance, screens
from tests.builders import tables


def test_every_rule_reports_each_violating_row(spark):
    t = tables(
        spark,
        sectors=[(1, "Tech", None), (1, "Banks", None), (3, "Tech", None), (4, "x" * 51, "i" * 101)],
        securities=[
            (1, "AAA", "Alpha", 1, "large"),
            (2, "AAA", None, 9, "huge"),
            (3, "LONGTICKER11", "n" * 101, None, None),
        ],
        prices=[(1, "2026-01-05", 1), (1, "2026-01-05", 1), (7, "2026-01-06", 1)],
        estimates=[(1, "2026-03-31", 1, 1)],
    )
    got = sorted(tuple(r) for r in maintenance.validate_stored_tables(t).collect())
    assert got == sorted(
        [
            ("sectors", "primary_key", "sector_id", "1"),
            ("sectors", "primary_key", "sector_id", "1"),
            ("sectors", "unique", "sector_name", "1"),
            ("sectors", "unique", "sector_name", "3"),
            ("sectors", "length", "sector_name", "4"),
            ("sectors", "length", "industry", "4"),
            ("securities", "unique", "ticker", "1"),
            ("securities", "unique", "ticker", "2"),
            ("securities", "not_null", "company_name", "2"),
            ("securities", "reference", "sector_id", "2"),
            ("securities", "tier", "market_cap_tier", "2"),
            ("securities", "length", "ticker", "3"),
            ("securities", "length", "company_name", "3"),
            ("daily_prices", "primary_key", "security_id,date", "1|2026-01-05"),
            ("daily_prices", "primary_key", "security_id,date", "1|2026-01-05"),
            ("daily_prices", "reference", "security_id", "7|2026-01-06"),
        ]
    )


def test_clean_tables_give_no_rows(spark):
    assert maintenance.validate_stored_tables(tables(spark, prices=[(1, "2026-01-05", 1)])).count() == 0


def test_fact_layout_keeps_rows_and_prunes_years(spark, scratch):
    t = tables(spark, prices=[(1, "2025-12-31", 1), (1, "2026-01-02", 2), (1, "2026-01-05", 3)],
               estimates=[(1, "2025-12-31", 1, 1)])
    counts = sorted(tuple(r) for r in maintenance.write_fact_layout(t, scratch).collect())
    assert counts == [("analyst_estimates", 2025, 1), ("daily_prices", 2025, 1), ("daily_prices", 2026, 2)]
    back = maintenance.read_fact_layout(spark, scratch, "daily_prices", start=dt.date(2026, 1, 1))
    assert sorted(r["date"] for r in back.collect()) == [dt.date(2026, 1, 2), dt.date(2026, 1, 5)]
    assert back.columns == t.daily_prices.columns
    assert "PartitionFilters: [isnotnull(year" in back._jdf.queryExecution().executedPlan().toString()


def test_refresh_writes_each_screen_in_order(spark, scratch, data_dir):
    from factorlens.sources.tables import Tables

    t = Tables.load(spark, os.path.join(data_dir, "sf0.001"))
    counts = {r[0]: r[1] for r in maintenance.refresh_all_screens(t, scratch, dt.date(2026, 9, 30)).collect()}
    assert set(counts) == set(maintenance.SCREENS)
    assert counts["rolling_volatility"] == t.daily_prices.count()
    written = spark.read.parquet(os.path.join(scratch, "momentum_screen")).collect()
    direct = screens.momentum_screen(t).collect()
    assert [tuple(r) for r in written] == [tuple(r) for r in direct]
