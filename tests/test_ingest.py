"""Normalising and validating a landed batch (all rows made up for the test)."""

import datetime as dt
import math

from factorlens.plans import ingest
from tests.builders import feeds, tables

NAN = float("nan")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_market_cap_tiers(spark):
    caps = [None, NAN, 0.0, 1_999_999_999.0, 2e9, 1e10, -5.0]
    profiles = [(f"S{i}", "n", "s", c) for i, c in enumerate(caps)]
    got = {r[0]: r[3] for r in rows(ingest.normalize_profiles(feeds(spark, profiles=profiles).profiles))}
    assert [got[f"S{i}"] for i in range(len(caps))] == [None, "small", "small", "small", "mid", "large", "small"]


def test_profile_defaults(spark):
    profiles = [("AAA", None, "", 1.0), ("BBB", "", None, 1.0), ("CCC", " ", " x ", 1.0), (None, "n", "s", 1.0)]
    got = {r[0]: r[1:3] for r in rows(ingest.normalize_profiles(feeds(spark, profiles=profiles).profiles))}
    assert got == {"AAA": ("AAA", "Unknown"), "BBB": ("BBB", "Unknown"), "CCC": (" ", " x ")}


def test_price_bar_normalisation(spark):
    bars = [
        ("AAA", dt.datetime(2026, 1, 5, 16, 0), 1.23456, 2.0, 1.0, NAN, 2.9),
        ("AAA", dt.datetime(2026, 1, 5, 0, 0), None, None, None, None, None),
        (None, dt.datetime(2026, 1, 5), 1.0, 1.0, 1.0, 1.0, 1.0),
        ("AAA", None, 1.0, 1.0, 1.0, 1.0, 1.0),
    ]
    got = rows(ingest.normalize_price_bars(feeds(spark, bars=bars).price_bars))
    assert len(got) == 2
    first = [r for r in got if r[2] is not None][0]
    assert str(first[2]) == "1.2346" and first[5] is None and first[7] is None and first[6] == 2
    assert all(r[1] == dt.date(2026, 1, 5) for r in got)


def statement_rows(symbol, quarters, income=True, balance=(), shares_nan=()):
    out = []
    for q in quarters:
        if income:
            out += [(symbol, "income", q, "Total Revenue", 100.0), (symbol, "income", q, "Basic EPS", 1.5)]
    for q in balance:
        out += [
            (symbol, "balance", q, "Total Assets", 1000.0),
            (symbol, "balance", q, "Stockholders Equity", 500.0),
            (symbol, "balance", q, "Ordinary Shares Number", NAN if q in shares_nan else 100.0),
        ]
    return out


def test_align_drops_quarter_missing_from_balance_sheet(spark):
    q1, q2 = dt.date(2026, 3, 31), dt.date(2026, 6, 30)
    st = statement_rows("AAA", [q1, q2], balance=[q1])
    st += statement_rows("BBB", [q1, q2])
    st += statement_rows("CCC", [q1, q2], balance=[q1, q2], shares_nan=[q2])
    got = sorted((r[0], r[1]) for r in rows(ingest.align_statements(feeds(spark, statements=st).statements)))
    assert got == [("AAA", q1), ("BBB", q1), ("BBB", q2), ("CCC", q1)]
    bbb = [r for r in rows(ingest.align_statements(feeds(spark, statements=st).statements)) if r[0] == "BBB"][0]
    assert bbb[4] is None and bbb[6] is None and bbb[8] is None


def test_book_value_per_share(spark):
    q = dt.date(2026, 3, 31)
    st = []
    for sym, equity, shares in (("E0", 0.0, 10.0), ("NEG", -50.0, 10.0), ("S0", 50.0, 0.0)):
        st += [(sym, "income", q, "Basic EPS", 1.0), (sym, "balance", q, "Stockholders Equity", equity),
               (sym, "balance", q, "Ordinary Shares Number", shares)]
    got = {r[0]: r[8] for r in rows(ingest.align_statements(feeds(spark, statements=st).statements))}
    assert got["E0"] is None and float(got["NEG"]) == -5.0 and got["S0"] is None


def test_earnings_quarter_parsing(spark):
    earn = [("AAA", "2026-03-31", 1.0, NAN), ("AAA", "Q3 FY2026", 1.0, 1.0), ("AAA", "2026-02-30", 1.0, 1.0),
            ("AAA", "", 1.0, 1.0), ("AAA", None, 1.0, 1.0), ("AAA", "2026-03-31", 1.0, NAN)]
    got = rows(ingest.normalize_earnings(feeds(spark, earnings=earn).earnings))
    assert got == [("AAA", dt.date(2026, 3, 31), got[0][2], None)] and float(got[0][2]) == 1.0


def test_validation_rules(spark):
    q = dt.date(2026, 3, 31)
    f = feeds(
        spark,
        profiles=[("GOOD", "Good Co", "Tech", 1e9), ("LONGSYMBOL11", "x", "Tech", 1.0), ("LONGNAME", "n" * 101, "Tech", 1.0)],
        bars=[("GOOD", dt.datetime(2026, 1, 5), 1.0, 1.0, 1.0, 1.0, 1.0), ("ORPHAN", dt.datetime(2026, 1, 5), 1.0, 1.0, 1.0, 1.0, 1.0),
              (None, dt.datetime(2026, 1, 5), 1.0, 1.0, 1.0, 1.0, 1.0)],
        statements=[("GOOD", "income", q, "Basic EPS", 1e7)],
        earnings=[("LONGSYMBOL11", "2026-03-31", 1.0, 1.0)],
    )
    t = tables(spark)
    got = set(rows(ingest.validate_landed_batch(f, t.securities)))
    assert got == {
        ("LONGSYMBOL11", "profiles", "length"),
        ("LONGSYMBOL11", "earnings", "length"),
        ("LONGNAME", "profiles", "length"),
        ("ORPHAN", "price_bars", "no_security"),
        (None, "price_bars", "no_symbol"),
        ("GOOD", "statements", "range"),
    }


def test_price_revision_report(spark):
    f = feeds(spark, bars=[("AAA", dt.datetime(2025, 1, 2), 1.0, 1.0, 1.0, 50.0, 1.0),
                           ("AAA", dt.datetime(2025, 1, 3), 1.0, 1.0, 1.0, 100.0, 1.0)])
    t = tables(spark, prices=[(1, "2025-01-02", 100), (1, "2025-01-03", 100)])
    got = rows(ingest.ignored_price_revisions(f.price_bars, t.securities, t.daily_prices))
    assert len(got) == 1 and got[0][1] == dt.date(2025, 1, 2) and math.isclose(got[0][4], 0.5)


def test_summary_counts_every_row_and_finds_its_misfits(spark):
    batch = feeds(
        spark,
        profiles=[("AAA", "x" * 101, None, NAN), ("AAA", "y", None, 1.0), (None, None, None, None)],
        bars=[("AAA", dt.datetime(2026, 1, 2), 1.0, 1.0, 1.0, 1.0, 1.0), ("AAA", None, 1e12, 1.0, 1.0, 1.0, 1.0), ("BBB", dt.datetime(2026, 1, 2), 1e12, 1.0, 1.0, 1.0, 1.0)],
        statements=[("AAA", "income", dt.date(2026, 3, 31), "Basic EPS", 1e9), ("AAA", "balance", None, "Total Assets", 1.0), ("BBB", "income", dt.date(2026, 3, 31), "Basic EPS", 1e9)],
        earnings=[("AAA", "soon", 1e9, None), ("AAA", "2026-03-31", 1.0, NAN), ("BBB", "2026-03-31", 1e9, None)],
    )
    got = {(r.symbol, r.feed): (r.row_count, r.too_long, r.misfit) for r in ingest.summarize_feeds(batch).collect()}
    assert got == {
        ("AAA", "profiles"): (2, True, False),
        (None, "profiles"): (1, False, False),
        ("AAA", "price_bars"): (2, False, False),  # the bar that does not fit has no date and is never stored
        ("BBB", "price_bars"): (1, False, True),
        ("AAA", "statements"): (2, False, False),  # its quarter lacks a balance row and is never stored
        ("BBB", "statements"): (1, False, True),
        ("AAA", "earnings"): (2, False, False),
        ("BBB", "earnings"): (1, False, True),
    }
