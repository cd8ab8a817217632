"""The composite replayed over built months, against the composite screen itself (all rows made up)."""

import calendar
import datetime as dt
import math
import random

import numpy as np
import pytest

from factorlens.plans import backtest, screens
from factorlens.sources.tables import Tables
from tests.builders import day, month_ends, tables

QUARTERS = ["2025-03-31", "2025-06-30", "2025-09-30", "2025-12-31", "2026-03-31"]


@pytest.fixture(scope="module")
def market(spark):
    draw = random.Random(5)
    ids = range(1, 13)
    securities = [(i, f"T{i:02}", f"N{i}", None if i == 12 else 1 + i % 2, None) for i in ids]
    prices, fundamentals, estimates, reports = [], [], [], []
    for i in ids:
        values = [None if draw.random() < 0.05 else draw.randint(0 if i == 3 else 20, 90) for _ in range(15)]
        prices += [row for row in month_ends("2025-01", values, i) if draw.random() < 0.95]
        for q in QUARTERS:
            fundamentals.append((i, q, draw.choice([None, -1, 1, 2, 3]), 5))
            estimates.append((i, q, 1, draw.choice([None, 0.5, 1, 1.25, 2])))
            late = day(q) + dt.timedelta(days=draw.randint(15, 90))
            reports.append((i, day(q), None if draw.random() < 0.1 else late))
    t = tables(spark, securities=securities, prices=prices, fundamentals=fundamentals, estimates=estimates)
    return t, spark.createDataFrame(reports, "security_id long, fiscal_quarter date, report_date date")


def screened(t: Tables, reports, month: dt.date) -> list[str]:
    """Tickers of the composite screen run on the tables as they were at the end of ``month``."""
    end = month.replace(day=calendar.monthrange(month.year, month.month)[1])
    known = reports.where(reports.report_date <= end).select("security_id", "fiscal_quarter")
    then = Tables(
        t.sectors,
        t.securities,
        t.daily_prices.where(t.daily_prices.date <= end),
        t.fundamentals.join(known, ["security_id", "fiscal_quarter"]).select(t.fundamentals.columns),
        t.analyst_estimates.join(known, ["security_id", "fiscal_quarter"]).select(t.analyst_estimates.columns),
    )
    return [row.ticker for row in screens.composite_factor_score(then).collect()]


def following(month: dt.date) -> dt.date:
    return (month + dt.timedelta(days=32)).replace(day=1)


def test_history_equals_the_screen_of_each_month(market):
    t, reports = market
    found = {}
    for row in backtest.composite_history(t, reports).orderBy("month", "composite_rank", "ticker").collect():
        found.setdefault(row.month, []).append((row.ticker, row.fifth))
    assert len(found) == 3
    for month, rows in found.items():
        assert [ticker for ticker, _ in rows] == screened(t, reports, month)
        assert sum(fifth == 1 for _, fifth in rows) == math.ceil(len(rows) / 5)


def test_turnover_and_backtest_follow_from_the_history(market):
    t, reports = market
    fifths = {}
    for row in backtest.composite_history(t, reports).collect():
        fifths.setdefault((row.month, row.fifth), set()).add(row.ticker)
    prices = {(f"T{r.security_id:02}", r.date.replace(day=1)): r.adj_close for r in t.daily_prices.collect()}
    tops = {month: names for (month, fifth), names in fifths.items() if fifth == 1}
    turnover = [(following(m), len(tops[following(m)]), len(tops[following(m)] - names)) for m, names in sorted(tops.items()) if following(m) in tops]
    assert [tuple(row)[:3] for row in backtest.composite_turnover(t, reports).collect()] == turnover
    wanted, compounded = [], {}
    for (month, fifth), names in sorted(fifths.items()):
        pairs = [(prices.get((n, month)), prices.get((n, following(month)))) for n in names]
        gains = [float(b) / float(a) - 1 for a, b in pairs if a and b is not None]
        if gains:
            mean = sum(gains) / len(gains)
            compounded[fifth] = compounded.get(fifth, 1) * (1 + mean)
            wanted.append((month, fifth, len(gains), mean * 100, (compounded[fifth] - 1) * 100))
    got = backtest.composite_backtest(t, reports).collect()
    assert [(r.month, r.fifth, r.names) for r in got] == [w[:3] for w in wanted]
    assert [x for r in got for x in (r.return_pct, r.cumulative_return_pct)] == pytest.approx([x for w in wanted for x in w[3:]])
    for r in got:
        same = [x for x in got if x.month == r.month]
        assert r.universe_return_pct == pytest.approx(sum(x.names * x.return_pct for x in same) / sum(x.names for x in same))


def test_no_reports_no_composite(market):
    t, reports = market
    assert backtest.composite_turnover(t, reports.limit(0)).collect() == []
    assert backtest.composite_backtest(t, reports.limit(0)).collect() == []


def test_attribution_and_premia_follow_from_the_held_returns(market):
    t, reports = market
    held = {}
    for r in backtest.held_returns(t, reports).collect():
        held.setdefault(r.month, []).append(r)
    parts, active = backtest.allocation_selection_attribution(t, reports).collect(), {}
    for month, rows in held.items():
        best = [r for r in rows if r.fifth == 1]
        if best:
            active[month] = 100 * (np.mean([r.gain for r in best]) - np.mean([r.gain for r in rows]))
            for part in (p for p in parts if p.month == month):
                inside = [r for r in rows if r.sector_name == part.sector_name]
                chosen = [r.gain for r in inside if r.fifth == 1]
                lead = np.mean(chosen) - np.mean([r.gain for r in inside]) if chosen else 0
                assert (part.portfolio_weight, part.benchmark_weight) == (len(chosen) / len(best), len(inside) / len(rows))
                assert part.selection_pct == pytest.approx(100 * part.portfolio_weight * lead)
    assert {p.month for p in parts} == set(active)
    for month, gain in active.items():
        assert sum(p.allocation_pct + p.selection_pct for p in parts if p.month == month) == pytest.approx(gain)


def test_premia_equal_least_squares(spark, monkeypatch):
    """Made-up months; of three, one has too few names, one equal ranks and one a factor that repeats another."""
    rng, rows = np.random.default_rng(4), []
    for month, names in enumerate([12, 3, 9, 10, 11, 40], start=1):
        ranks = np.column_stack([rng.permutation(names) + 1 for _ in backtest.FACTORS])
        if month == 3:
            ranks[:, 1] = 1
        if month == 4:
            ranks[:, 2] = ranks[:, 0]
        rows += [(dt.date(2026, month, 1), *own, gain) for own, gain in zip(ranks.tolist(), rng.normal(0, 0.1, names).tolist(), strict=True)]
    held = spark.createDataFrame(rows, "month date, momentum_rank long, value_rank long, earnings_rank long, gain double")
    monkeypatch.setattr(backtest, "held_returns", lambda t, reports: held)
    wanted, so_far = {}, {name: [] for name in backtest.FACTORS}
    for month in (1, 5, 6):
        own = np.array([r[1:] for r in rows if r[0].month == month])
        scores = (own[:, :3].mean(axis=0) - own[:, :3]) / own[:, :3].std(axis=0, ddof=1)
        slopes = np.linalg.lstsq(np.column_stack([np.ones(len(own)), scores]), own[:, 3])[0][1:]
        for name, slope in zip(so_far, slopes, strict=True):
            so_far[name].append(100 * slope)
            n = len(so_far[name])
            t_value = np.mean(so_far[name]) / (np.std(so_far[name], ddof=1) / n**0.5) if n > 1 else None
            wanted[dt.date(2026, month, 1), name] = (len(own), 100 * slope, np.mean(so_far[name]), t_value)
    found = {(r.month, r.factor): tuple(r)[2:] for r in backtest.factor_premia(None, None).collect()}
    assert found.keys() == wanted.keys()
    for key, values in wanted.items():
        assert found[key] == pytest.approx(values)
