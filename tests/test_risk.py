"""Market betas and volatility weights over made-up prices, against numpy."""

import datetime as dt
import random

import numpy as np
import pytest

from factorlens.plans import risk
from tests.builders import tables

AS_OF = dt.date(2026, 4, 30)
NAMES = {1: "MKT", 2: "GAPS", 3: "FLAT", 4: "FEW", 5: "mkt", 6: "OLD"}


@pytest.fixture(scope="module")
def market(spark):
    """Prices with gaps and NULLs, one that never moves, one with few rows and one that ends before the year."""
    draw, prices = random.Random(3), []
    for i in NAMES:
        start = dt.date(2024, 12, 1) if i == 6 else dt.date(2026, 1, 5)
        for k in range(15 if i == 4 else 100):
            if i in (1, 3) or draw.random() < 0.95:
                value = 50 if i == 3 else None if draw.random() < 0.03 else draw.randint(80, 120)
                prices.append((i, str(start + dt.timedelta(days=k)), value))
    return tables(spark, securities=[(i, name, name, None, None) for i, name in NAMES.items()], prices=prices)


def returns(t):
    """{security: {(date before, date): return}} of the rows with a return, and {security: rows}."""
    rows, found = {}, {}
    for r in t.daily_prices.orderBy("date").collect():
        rows.setdefault(r.security_id, []).append((r.date, None if r.adj_close is None else float(r.adj_close)))
    for i, own in rows.items():
        found[i] = {(a, b): q / p - 1 for (a, p), (b, q) in zip(own, own[1:], strict=False) if p and q is not None}
    return found, rows


def test_beta_equals_a_fitted_line(market):
    gains, _ = returns(market)
    found = {r.ticker: tuple(r)[1:] for r in risk.market_beta(market, AS_OF, "MKT").collect()}
    assert set(found) == {"GAPS", "FLAT", "mkt"}
    for i in (2, 3, 5):
        spans = sorted(span for span in gains[i].keys() & gains[1].keys() if span[1] <= AS_OF)
        own, other = (np.array([gains[x][span] for span in spans]) for x in (i, 1))
        beta = np.polyfit(other, own, 1)[0]
        correlation = None if i == 3 else np.corrcoef(own, other)[0, 1]
        assert found[NAMES[i]] == pytest.approx((len(spans), beta, correlation, np.std(own - beta * other, ddof=1) * 252**0.5 * 100), abs=1e-12)
    still = {r.ticker: tuple(r)[2:] for r in risk.market_beta(market, AS_OF, "FLAT").collect()}
    assert still["MKT"] == (None, None, None)
    assert risk.market_beta(market, AS_OF, "none").collect() == []


def test_volatility_targeted_months_equal_numpy(market):
    gains, rows = returns(market)
    wanted = []
    for month in [dt.date(2025, m, 1) for m in range(1, 13)] + [dt.date(2026, m, 1) for m in range(1, 6)]:
        weights = {}
        for i, own in rows.items():
            known = [(d, p) for d, p in own if d < month]
            frame = [p for _, p in known[-20:] if p is not None]
            if len(known) >= 20 and (month - known[-1][0]).days <= 31 and known[-1][0].month == (month - dt.timedelta(days=1)).month:
                volatility = round(np.std(frame, ddof=1) / np.mean(frame) * 252**0.5 * 100, 2)
                if volatility:
                    weights[i] = 1 / volatility
        days = {}
        for i in weights:
            for (_, date), gain in gains[i].items():
                if date.replace(day=1) == month:
                    days.setdefault(date, []).append((gain, weights[i]))
        if days:
            both = [[np.average([g for g, _ in day], weights=[w for _, w in day]) for day in days.values()], [np.mean([g for g, _ in day]) for day in days.values()]]
            wanted.append((month, len(weights), *(x for r in both for x in ((np.prod(np.add(r, 1)) - 1) * 100, np.std(r, ddof=1) * 252**0.5 * 100))))
    found = [tuple(r) for r in risk.volatility_targeted_backtest(market).collect()]
    assert wanted and [r[:2] for r in found] == [w[:2] for w in wanted]
    assert [x for r in found for x in r[2:]] == pytest.approx([x for w in wanted for x in w[2:]])
