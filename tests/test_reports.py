"""Sector views and their month bounds, worked out by hand. All prices are made up."""

import datetime as dt
import math

from factorlens.plans import reports, screens
from tests.builders import tables

AS_OF = dt.date(2026, 9, 30)
TWO_SECTORS = [(1, "AAA", "a", 1, None), (2, "BBB", "b", 2, None)]


def months(first: dt.date, n: int):
    """The first days of ``n`` months."""
    return [dt.date(first.year + (first.month - 1 + i) // 12, (first.month - 1 + i) % 12 + 1, 1) for i in range(n)]


def monthly_gains(sid: int, first: dt.date, gains: list[float]):
    """Two prices a month, 100 and 100 plus the month's gain."""
    return [row for m, g in zip(months(first, len(gains)), gains) for row in ((sid, str(m), 100), (sid, str(m.replace(day=20)), 100 + g))]


def test_attribution_covers_thirteen_months_and_compounds_twelve(spark):
    prices = monthly_gains(1, dt.date(2025, 1, 1), [1.0] * 21)
    got = screens.sector_attribution(tables(spark, prices=prices), AS_OF).collect()
    assert [r["month"] for r in got] == months(dt.date(2025, 9, 1), 13)[::-1]
    assert all(r[2] == 1.0 and r[4] == 0.0 for r in got)
    assert math.isclose(got[0][5], (1.01**12 - 1) * 100, abs_tol=0.01)


def test_sector_returns_cut_prices_at_fourteen_months_and_months_at_thirteen(spark):
    prices = [(1, "2025-08-29", 50), *((1, str(m), 100 + i) for i, m in enumerate(months(dt.date(2025, 9, 1), 13)))]
    got = screens.sector_returns(tables(spark, prices=prices), AS_OF).collect()
    assert [r["month"] for r in got] == months(dt.date(2025, 9, 1), 13)
    assert math.isclose(got[0]["monthly_return_pct"], 100.0) and math.isclose(got[1]["monthly_return_pct"], 1.0)
    # One day before the bound the August price is not read, and September has no earlier price to compare with.
    prices[0] = (1, "2025-07-29", 50)
    early = screens.sector_returns(tables(spark, prices=prices), AS_OF).collect()
    assert early[0]["monthly_return_pct"] != got[0]["monthly_return_pct"]


def test_sector_matrices(spark):
    prices = monthly_gains(1, dt.date(2026, 8, 1), [12.5, 4.0]) + monthly_gains(2, dt.date(2026, 8, 1), [3.0])
    t = tables(spark, securities=TWO_SECTORS, prices=prices)
    matrix = reports.sector_return_matrix(t, AS_OF)
    assert matrix.columns == ["month", "Banks", "Tech"]
    august, september = matrix.collect()
    assert math.isclose(august["Tech"], 12.5) and math.isclose(august["Banks"], 3.0)
    # From 112.5 to 100 and on to 104: the first return of a month starts at the last price before it.
    assert september["Banks"] is None and math.isclose(september["Tech"], (104 / 112.5 - 1) * 100)
    heat = reports.sector_heatmap_matrix(t, AS_OF)
    assert heat.columns == ["sector_name", "2026-08"]
    assert [tuple(r) for r in heat.collect()] == [("Banks", 3.0), ("Tech", 12.5)]
