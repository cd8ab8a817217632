"""Corrections of stored facts from a batch (all rows made up)."""

import datetime as dt

from factorlens.plans import corrections
from factorlens.sources import schemas
from tests.builders import D, feeds, tables


def bar(date: str, close, symbol="AAA"):
    return (symbol, dt.datetime.fromisoformat(date), None, None, None, close, None)


def test_prices_take_the_batch_basis(spark, scratch):
    prices = [(1, "2026-01-01", 90), (1, "2026-01-02", 100), (1, "2026-01-05", 0), (1, "2026-01-06", 110), (1, "2026-01-07", None), (2, "2026-01-02", 7)]
    t = tables(spark, securities=[(1, "AAA", "Alpha", 1, None), (2, "BBB", "Beta", 1, None)], prices=prices)
    bars = [bar("2026-01-02", 50.0), bar("2026-01-02", 50.0), bar("2026-01-05", 3.0), bar("2026-01-06", 27.5), bar("2026-01-07", 1.0), bar("2026-01-01", 1.0), bar("2026-01-01", 2.0), bar("2026-01-02", 1.0, "bbb")]
    batch = feeds(spark, bars=bars).price_bars
    found = corrections.readjust_stored_prices(t.daily_prices, t.securities, batch, f"{scratch}/one").orderBy("security_id", "date").collect()
    assert [(r.ratio, r.adj_close) for r in found] == [(0.5, 45.0), (0.5, 50.0), (0.25, 0.0), (0.25, 27.5), (0.25, None), (1.0, 7.0)]
    version = spark.read.schema(schemas.DAILY_PRICES).parquet(f"{scratch}/one/daily_prices.parquet")
    assert {r.date.day: r.close for r in version.where("security_id = 1").collect()}[2] == D("100.0000")
    again = corrections.readjust_stored_prices(version, t.securities, batch, f"{scratch}/two").orderBy("security_id", "date").collect()
    assert [r.adj_close for r in again] == [r.adj_close for r in found]


def test_missing_actuals_are_filled_once_reported(spark, scratch):
    quarters = ["2026-03-31", "2026-06-30", "2026-09-30", "2026-12-31"]
    t = tables(spark, estimates=[(1, quarters[0], 1, None), (1, quarters[1], None, None), (1, quarters[2], 1, 2), (1, quarters[3], 1, None)])
    sent = [("AAA", quarters[0], 9.0, 1.5), ("AAA", quarters[0], 8.0, 1.5), ("AAA", quarters[0], 8.0, None), ("AAA", quarters[1], 1.0, 1.0), ("AAA", quarters[1], 1.0, 2.0), ("AAA", quarters[2], 1.0, 3.0), ("aaa", quarters[3], 1.0, 1.0)]
    earnings = feeds(spark, earnings=sent).earnings
    filled = corrections.fill_reported_actuals(t.analyst_estimates, t.securities, earnings, f"{scratch}/one")
    rows = sorted(map(tuple, filled.collect()))
    assert [row[2:] for row in rows] == [(D(1), D("1.5")), (None, None), (D(1), D(2)), (D(1), None)]
    again = corrections.fill_reported_actuals(filled, t.securities, earnings, f"{scratch}/two")
    assert sorted(map(tuple, again.collect())) == rows
