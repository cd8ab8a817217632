"""Stores fed from several landed folders, and what is kept up to date from them (all rows made up for the test)."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from factorlens import jobs
from factorlens.plans import maintenance, research, screens, volatility
from factorlens.sources import schemas
from factorlens.sources.store import open_store
from factorlens.sources.tables import read_wide_statements
from tests.builders import day, feeds, tables
from tests.test_load import base_tables, sorted_rows, write_tables


def write_feeds(batch, folder):
    for name, df in batch.as_dict().items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))


def month_of_bars(spark, ticker, month, close, days=25):
    bars = [(ticker, dt.datetime(2026, month, 1 + i), close, close, close, close + i, 10.0) for i in range(days)]
    return feeds(spark, profiles=[(ticker, ticker, "Tech", 5e9)], bars=bars)


def test_batches_of_two_folders_load_into_one_store(spark, scratch):
    """The second folder holds feeds only; the first one's prices are still seen."""
    first, second, place = (os.path.join(scratch, name) for name in ("first", "second", "store"))
    write_tables(base_tables(spark), first)
    write_feeds(month_of_bars(spark, "AAA", 10, 50.0), first)
    both = month_of_bars(spark, "AAA", 10, 70.0), month_of_bars(spark, "NEW", 11, 5.0)
    write_feeds(type(both[0])(**{name: df.unionByName(both[1].as_dict()[name]) for name, df in both[0].as_dict().items()}), second)
    jobs.load_market_batch(spark, first, as_of=dt.date(2026, 10, 31), location=place)
    status = jobs.load_market_batch(spark, second, as_of=dt.date(2026, 11, 30), location=place)
    assert {(r.symbol, r.prices_added) for r in status.collect()} == {("AAA", 0), ("NEW", 25)}
    stored = jobs.batch_store(spark, second, place).tables()
    keys = [(r.security_id, r.date) for r in stored.daily_prices.collect()]
    assert len(set(keys)) == len(keys) == 50 and min(r.close for r in stored.daily_prices.where("date = '2026-10-01'").collect()) == 100
    assert sorted(r.security_id for r in stored.securities.collect()) == [1, 2]
    seen = {r.ticker for r in jobs.rolling_volatility(spark, second, location=place).collect()}
    assert seen == {"AAA", "NEW"}
    late = jobs.watchlist_volatility(spark, second, as_of=dt.date(2026, 11, 30), location=place)
    assert late.agg(F.max("date")).first()[0] in (None, dt.date(2026, 11, 25))


def test_a_store_may_start_without_tables(spark, scratch):
    landed = os.path.join(scratch, "landed")
    write_feeds(month_of_bars(spark, "AAA", 10, 50.0), landed)
    jobs.load_market_batch(spark, landed, as_of=dt.date(2026, 10, 31), location=os.path.join(scratch, "store"))
    assert jobs.batch_store(spark, landed, os.path.join(scratch, "store")).table("daily_prices").count() == 25


def test_updated_volatility_equals_a_full_run(spark, scratch):
    """The batch fills a gap in a stored history, so stored rows after it change too."""
    prices = [(1, f"2026-09-{i:02d}", 100 + i * i % 7) for i in range(1, 29) if i != 12] + [(2, f"2026-09-{i:02d}", 50 + i) for i in range(1, 10)]
    write_tables(tables(spark, securities=[(1, "AAA", "Alpha", 1, None), (2, "BBB", "Beta", 1, None)], prices=prices), scratch)
    bars = [("AAA", dt.datetime(2026, 9, i), 1.0, 1.0, 1.0, 90.0, 1.0) for i in (11, 12, 29)]
    batch = feeds(spark, profiles=[("AAA", "Alpha", "Tech", None)], bars=bars)
    store = open_store(spark, os.path.join(scratch, "store"), scratch)
    changed = {(r.ticker, r.date.day): r.is_new for r in volatility.load_and_update(batch, store, dt.date(2026, 9, 30)).collect()}
    assert changed == {("AAA", i): i in (12, 29) for i in range(12, 30)}
    assert sorted_rows(volatility.stored_volatility(store)) == sorted_rows(screens.rolling_volatility(store.tables()))
    assert volatility.load_and_update(batch, store, dt.date(2026, 9, 30)).count() == 0


def test_screens_after_a_load_tell_how_ranks_moved(spark, scratch, data_dir):
    store = open_store(spark, os.path.join(scratch, "store"), os.path.join(data_dir, "sf0.001"))
    batch = jobs._feeds(spark, os.path.join(data_dir, "sf0.001"))
    first = maintenance.load_and_screen(batch, store, os.path.join(scratch, "one"), dt.date(2026, 12, 31)).collect()
    again = maintenance.load_and_screen(batch, store, os.path.join(scratch, "two"), dt.date(2026, 12, 31)).collect()
    assert {r.ticker: r.composite_rank for r in first if r.composite_rank} == {r.ticker: r.previous_rank for r in again}
    assert all(r.rank_gain == 0 for r in again)
    assert sorted(os.listdir(os.path.join(scratch, "two"))) == sorted(maintenance.SCREENS)


def test_valuation_history_uses_what_was_published(spark):
    """The second quarter is published on the third day; an older one that follows later does not replace it."""
    t = tables(
        spark,
        prices=[(1, "2026-05-01", 10), (1, "2026-05-04", 20), (1, "2026-05-05", 30), (1, "2026-05-06", 9), (1, "2026-05-07", None), (2, "2026-05-04", 5)],
        fundamentals=[(1, "2025-12-31", 2, 5), (1, "2026-03-31", 3, 0), (1, "2025-09-30", 1, 1), (1, "2026-06-30", None, 1), (2, "2026-03-31", -1, 1)],
    )
    published = [(1, "2025-12-31", "2026-05-04"), (1, "2026-03-31", "2026-05-05"), (1, "2025-09-30", "2026-05-06"), (1, "2026-06-30", "2026-05-01"), (2, "2026-03-31", "2026-05-01")]
    reports = spark.createDataFrame([(i, day(q), day(d)) for i, q, d in published], "security_id long, fiscal_quarter date, report_date date")
    found = {(r.security_id, r.date.day): tuple(r)[2:] for r in research.valuation_history(t.daily_prices, t.fundamentals, reports).collect()}
    assert found == {
        (1, 1): (None, None, None, None),
        (1, 4): (day("2025-12-31"), 10.0, 4.0, 1.0),
        (1, 5): (day("2026-03-31"), 10.0, None, 1.0),
        (1, 6): (day("2026-03-31"), 3.0, None, pytest.approx(1 / 3)),
        (1, 7): (day("2026-03-31"), None, None, None),
        (2, 4): (day("2026-03-31"), -5.0, 5.0, None),
    }


def test_wide_and_long_statements_give_the_same_rows(spark, scratch):
    """Two income sheets with different quarters and one balance sheet; an empty cell stays a row."""
    def sheet(statement, number, columns, rows):
        spark.createDataFrame(rows, "symbol string, line_item string, " + ", ".join(f"`{c}` double" for c in columns)).write.parquet(f"{scratch}/{statement}/{number}")

    sheet("income", "a", ["2026-06-30", "2026-03-31"], [("AAA", "Basic EPS", 1.0, None)])
    sheet("income", "b", ["2026-03-31"], [("BBB", "Basic EPS", 2.0)])
    sheet("balance", "a", ["2026-06-30"], [("AAA", "Total Assets", 9.0)])
    found = read_wide_statements(spark, scratch)
    assert found.schema.names == schemas.STATEMENTS.names
    assert sorted_rows(found) == sorted(
        [("AAA", "income", day("2026-06-30"), "Basic EPS", 1.0), ("AAA", "income", day("2026-03-31"), "Basic EPS", None), ("BBB", "income", day("2026-03-31"), "Basic EPS", 2.0), ("AAA", "balance", day("2026-06-30"), "Total Assets", 9.0)],
        key=repr,
    )
    assert read_wide_statements(spark, f"{scratch}/none").count() == 0


def test_adjusted_prices_that_do_not_fit_fail(spark, scratch):
    from factorlens.plans import corrections

    t = tables(spark, prices=[(1, "2026-05-04", 1), (1, "2026-05-01", 90_000_000)])
    bars = feeds(spark, bars=[("AAA", dt.datetime(2026, 5, 4), 1.0, 1.0, 1.0, 5000.0, 1.0)]).price_bars
    with pytest.raises(Exception, match="adj_close does not fit"):
        corrections.readjust_stored_prices(t.daily_prices, t.securities, bars, scratch).collect()
