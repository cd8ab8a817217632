"""Small hand-built tables for edge-case tests. All values are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from factorlens.sources import schemas
from factorlens.sources.tables import Feeds, Tables


def D(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def tables(spark, sectors=None, securities=None, prices=(), fundamentals=(), estimates=()) -> Tables:
    sectors = sectors if sectors is not None else [(1, "Tech", None), (2, "Banks", None)]
    securities = securities if securities is not None else [(1, "AAA", "Alpha", 1, "large")]

    def price_row(r):
        sid, date, p = r
        v = D(p)
        return (sid, day(date), v, v, v, v, 100, v)

    def fund_row(r):
        sid, q, eps, bvps = r
        return (sid, day(q), None, None, None, None, None, D(eps), D(bvps))

    def est_row(r):
        sid, q, est, act = r
        return (sid, day(q), D(est), D(act))

    return Tables(
        sectors=spark.createDataFrame(sectors, schemas.SECTORS),
        securities=spark.createDataFrame(securities, schemas.SECURITIES),
        daily_prices=spark.createDataFrame([price_row(r) for r in prices], schemas.DAILY_PRICES),
        fundamentals=spark.createDataFrame([fund_row(r) for r in fundamentals], schemas.FUNDAMENTALS),
        analyst_estimates=spark.createDataFrame([est_row(r) for r in estimates], schemas.ANALYST_ESTIMATES),
    )


def feeds(spark, profiles=(), bars=(), statements=(), earnings=()) -> Feeds:
    return Feeds(
        profiles=spark.createDataFrame(list(profiles), schemas.PROFILES),
        price_bars=spark.createDataFrame(list(bars), schemas.PRICE_BARS),
        statements=spark.createDataFrame(list(statements), schemas.STATEMENTS),
        earnings=spark.createDataFrame(list(earnings), schemas.EARNINGS),
    )


def month_ends(first_month: str, values, sid: int = 1):
    """One price on the 15th of consecutive months starting at ``first_month`` (YYYY-MM)."""
    y, m = map(int, first_month.split("-"))
    rows = []
    for v in values:
        rows.append((sid, f"{y:04d}-{m:02d}-15", v))
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return rows
