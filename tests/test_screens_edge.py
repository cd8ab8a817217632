"""Edge cases of the screens on small hand-built tables (values made up)."""

import datetime as dt
import math

import pytest

from factorlens.plans import reports, screens
from tests.builders import day, month_ends, tables


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_rolling_volatility_short_frames(spark):
    t = tables(spark, prices=[(1, "2025-01-02", 100), (1, "2025-01-03", 102), (1, "2025-01-06", 101)])
    got = rows(screens.rolling_volatility(t))
    assert [r[2] for r in got] == [None, 22.23, 15.72]


def test_watchlist_window_starts_at_cutoff(spark):
    t = tables(spark, prices=[(1, "2025-01-02", 100), (1, "2025-01-03", 102), (1, "2025-01-06", 101)])
    got = rows(screens.watchlist_volatility(t, as_of=dt.date(2026, 1, 3), tickers=["AAA"]))
    assert [r[2] for r in got] == [None, 11.06]


def test_rolling_volatility_scale_invariant(spark):
    base = [(1, f"2025-01-{d:02d}", p) for d, p in zip(range(2, 30), [10, 11, 9, 12, 13, 12, 15, 14, 13, 16] * 3)]
    scaled = [(sid, d, p * 7) for sid, d, p in base]
    a = [r[2] for r in rows(screens.rolling_volatility(tables(spark, prices=base)))]
    b = [r[2] for r in rows(screens.rolling_volatility(tables(spark, prices=scaled)))]
    assert a == b


def test_momentum_null_ranks_first_and_missing_latest_month_absent(spark):
    secs = [(1, "AAA", "Alpha", 1, None), (2, "BBB", "Beta", 1, None), (3, "CCC", "Gamma", 1, None)]
    prices = month_ends("2025-01", [100 + i for i in range(13)], 1)
    prices += month_ends("2025-02", [100 + i for i in range(12)], 2)
    prices += month_ends("2025-01", [100 + i for i in range(12)], 3)  # ends a month early
    t = tables(spark, securities=secs, prices=prices)
    got = {r[0]: r for r in rows(screens.momentum_screen(t))}
    assert set(got) == {"AAA", "BBB"}
    assert got["AAA"][3] == 11.0 and got["AAA"][5] == 2
    assert got["BBB"][3] is None and got["BBB"][5] == 1
    comp = tables(spark, securities=secs, prices=prices)
    assert "BBB" not in [r[0] for r in rows(reports.factor_snapshot(comp)) if r[4] is not None]


def test_month_end_keeps_null_price(spark):
    t = tables(spark, prices=[(1, "2025-03-03", 100), (1, "2025-03-31", None)])
    (row,) = rows(reports.month_end_prices(t))
    assert row[2] == day("2025-03-31") and row[3] is None


def test_band_momentum_uses_highest_prices(spark):
    prices = [(1, "2024-01-02", 100), (1, "2024-01-31", 110), (1, "2024-12-02", 132), (1, "2024-12-31", 120)]
    got = rows(screens.band_momentum_screen(tables(spark, prices=prices), as_of=dt.date(2024, 12, 31)))
    assert got[0][2] == 20.0


def test_value_screen_rank_and_quintiles(spark):
    secs = [(i, f"T{i}", f"N{i}", 1, None) for i in range(1, 8)]
    prices = [(i, "2026-09-30", 100) for i in range(1, 8)]
    eps = [50, 40, 25, 20, 10, 5, 4]  # P/E 2, 2.5, 4, 5, 10, 20, 25
    bvps = [-100, 50, None, 10, 10, 10, 10]
    funds = [(i, "2026-06-30", e, b) for i, e, b in zip(range(1, 8), eps, bvps)]
    got = {r[0]: r for r in rows(screens.value_screen(tables(spark, securities=secs, prices=prices, fundamentals=funds)))}
    assert [got[f"T{i}"][9] for i in range(1, 8)] == [1, 1, 2, 2, 3, 4, 5]
    assert got["T1"][8] == 1 and got["T3"][8] == 7  # negative P/B cheapest, NULL last


def test_value_screen_falls_back_differently_from_composite(spark):
    funds = [(1, "2026-03-31", 2, 1), (1, "2026-06-30", -1, 1), (1, "2026-09-30", None, 1)]
    t = tables(spark, prices=[(1, "2026-09-30", 100)], fundamentals=funds)
    assert rows(screens.value_screen(t)) == []
    from factorlens.plans import factors

    (row,) = rows(factors.latest_positive_eps(t.fundamentals))
    assert float(row[2]) == 2.0


def test_bounded_value_uses_unrounded_bound(spark):
    secs = [(1, "AAA", "A", 1, None), (2, "BBB", "B", 1, None)]
    prices = [(1, "2026-09-30", 100), (2, "2026-09-30", 100.04)]
    funds = [(1, "2026-06-30", 1, 10), (2, "2026-06-30", 1, 10)]
    got = rows(screens.bounded_value_screen(tables(spark, securities=secs, prices=prices, fundamentals=funds)))
    assert [r[0] for r in got] == ["AAA"]


def test_earnings_labels_and_trailing_means(spark):
    est = [(1, f"2025-{m:02d}-28", 1, a) for m, a in zip((2, 5, 8, 11), (1.06, 1.05, 1.00, 0.96))]
    est.append((1, "2026-02-28", 1, 0.95))
    got = sorted(rows(screens.earnings_surprise(tables(spark, estimates=est))), key=lambda r: r[3])
    assert [r[9] for r in got] == ["large beat", "beat", "in-line", "miss", "large miss"]
    assert [r[8] for r in got] == [0.06, 0.055, 0.0367, 0.0175, -0.01]


@pytest.mark.parametrize(
    "est,act,five,four_pct,four",
    [
        (1, 1, "in-line", 0.0, "miss"),
        (10, 10.5004, "beat", 5.0, "large beat"),
        (-1, -0.9, "large beat", 10.0, "large beat"),
    ],
)
def test_five_and_four_way_labels(spark, est, act, five, four_pct, four):
    t = tables(spark, estimates=[(1, "2026-06-30", est, act)])
    (q4,) = rows(screens.earnings_surprise(t))
    (n4,) = rows(screens.latest_surprise(t))
    assert q4[9] == five
    assert n4[3] == four_pct and n4[4] == four


def test_zero_estimate(spark):
    t = tables(spark, estimates=[(1, "2026-06-30", 0, 0.1)])
    (q4,) = rows(screens.earnings_surprise(t))
    assert q4[7] is None and q4[9] == "large miss"
    assert rows(screens.latest_surprise(t)) == []


def test_sector_attribution_mean_of_means(spark):
    secs = [(1, "A1", "a", 1, None), (2, "A2", "b", 1, None), (3, "B1", "c", 2, None)]
    prices = [
        (1, "2026-09-01", 100), (1, "2026-09-30", 110),
        (2, "2026-09-01", 100), (2, "2026-09-30", 120),
        (3, "2026-09-01", 100), (3, "2026-09-30", 100),
    ]
    got = {r[0]: r for r in rows(screens.sector_attribution(tables(spark, securities=secs, prices=prices), dt.date(2026, 9, 30)))}
    assert got["Tech"][2:5] == (15.0, 7.5, 7.5)
    assert got["Banks"][2:5] == (0.0, 7.5, -7.5)


def test_intra_month_and_compounded_returns_differ(spark):
    prices = [(1, "2024-01-31", 100), (1, "2024-02-01", 110), (1, "2024-02-29", 121)]
    t = tables(spark, prices=prices)
    q5 = {r[1]: r for r in rows(screens.sector_attribution_history(t))}
    n5 = {r[1]: r for r in rows(screens.sector_compound_return_history(t))}
    assert q5[day("2024-02-01")][2] == 10.0
    assert math.isclose(n5[day("2024-02-01")][2], 21.0)


def test_sector_collapse_to_zero_raises(spark):
    t = tables(spark, prices=[(1, "2026-09-01", 100), (1, "2026-09-30", 0)])
    with pytest.raises(Exception):
        screens.sector_attribution(t, dt.date(2026, 9, 30)).collect()


def test_compound_floor(spark):
    t = tables(spark, prices=[(1, "2026-09-01", 100), (1, "2026-09-02", 0.5)])
    (row,) = rows(reports.compound_monthly_returns(t))
    assert math.isclose(row[2], -0.99)


def test_complete_months_before_running_product(spark):
    secs = [(1, "A1", "a", 1, None), (2, "B1", "b", 2, None)]
    prices = []
    for m, (pa, pb) in enumerate([(110, 100), (165, None), (148.5, 100)], start=8):
        prices.append((1, f"2026-{m:02d}-01", 100 if m == 8 else {9: 110, 10: 165}[m]))
        prices.append((1, f"2026-{m:02d}-28", pa))
        if pb is not None:
            prices.append((2, f"2026-{m:02d}-01", 100))
            prices.append((2, f"2026-{m:02d}-28", pb))
    t = tables(spark, securities=secs, prices=prices)
    got = [r for r in rows(reports.sector_cumulative_returns(t, as_of=dt.date(2026, 10, 31))) if r[0] == "Tech"]
    assert [r[1].month for r in got] == [8, 10]
    assert math.isclose(got[0][3], 10.0, abs_tol=1e-9) and math.isclose(got[1][3], -1.0, abs_tol=1e-9)


def test_composite_drops_unsectored_after_factor_ranks(spark):
    secs = [(1, "BEST", "b", None, None), (2, "MID", "m", 1, None), (3, "LOW", "l", 1, None)]
    prices = []
    for sid, growth in ((1, 3), (2, 2), (3, 1)):
        prices += month_ends("2025-09", [100 + growth * i for i in range(13)], sid)
    funds = [(1, "2026-06-30", 10, 1), (2, "2026-06-30", 5, 1), (3, "2026-06-30", 2, 1)]
    est = [(1, "2026-06-30", 1, 2), (2, "2026-06-30", 1, 1.5), (3, "2026-06-30", 1, 1.1)]
    got = rows(screens.composite_factor_score(tables(spark, securities=secs, prices=prices, fundamentals=funds, estimates=est)))
    assert [r[0] for r in got] == ["MID", "LOW"]
    assert got[0][6:9] == (2, 2, 2) and got[0][10] == 1
