"""Gap detection and the momentum information coefficient on built rows (made up)."""

import datetime as dt
import math

from pyspark.sql import functions as F

from factorlens.plans import research
from tests.builders import D, day, month_ends, tables


def test_weekdays_between_match_brute_force(spark):
    start = dt.date(2025, 12, 20)
    pairs = [(start + dt.timedelta(days=a), start + dt.timedelta(days=a + b)) for a in range(9) for b in range(1, 30)]
    df = spark.createDataFrame(pairs, "a date, b date")
    got = df.select(
        "a", "b", (research.weekdays_before(F.col("b")) - research.weekdays_before(F.date_add("a", 1))).alias("n")
    ).collect()
    for a, b, n in got:
        brute = sum(1 for k in range(1, (b - a).days) if (a + dt.timedelta(days=k)).weekday() < 5)
        assert n == brute


def test_gap_listed_only_when_long(spark):
    prices = [(1, "2026-01-02", 1), (1, "2026-01-05", 1), (1, "2026-01-14", 1), (1, "2026-03-02", 1)]
    got = [tuple(r) for r in research.price_history_gaps(tables(spark, prices=prices)).collect()]
    assert got == [("AAA", dt.date(2026, 1, 5), dt.date(2026, 1, 14), 6), ("AAA", dt.date(2026, 1, 14), dt.date(2026, 3, 2), 32)]


def test_information_coefficient_is_one_when_momentum_persists(spark):
    secs = [(i, f"T{i}", f"N{i}", 1, None) for i in range(1, 6)]
    prices = []
    for sid in range(1, 6):
        prices += month_ends("2025-01", [100 * (1 + 0.01 * sid) ** m for m in range(15)], sid)
    got = research.momentum_information_coefficient(tables(spark, securities=secs, prices=prices)).collect()
    assert len(got) == 2
    assert all(r["securities"] == 5 and math.isclose(r["information_coefficient"], 1.0) for r in got)


def test_estimate_revisions_skip_missing_batches(spark):
    """Made-up snapshots of one quarter; the second has no estimate and the last is of a zero before it."""
    values = [("2026-01-31", 1), ("2026-02-28", None), ("2026-03-31", 1.5), ("2026-04-30", 0), ("2026-05-31", -0.25)]
    rows = [(1, day("2026-06-30"), day(d), D(v)) for d, v in values]
    snapshots = spark.createDataFrame(rows, "security_id long, fiscal_quarter date, batch_date date, eps_estimate decimal(10,4)")
    got = [tuple(r)[5:] for r in research.estimate_revision_trend(snapshots, tables(spark).securities).collect()]
    assert got == [(None, None, 0.0), (0.5, 50.0, 0.5), (-1.5, -100.0, -1.0), (-0.25, None, -1.25)]


def test_earnings_drift_starts_after_the_report_day(spark):
    """Made-up reports: one counts, one is not over, one has a single price, one has no date."""
    quarters = ["2025-03-31", "2025-06-30", "2025-09-30", "2025-12-31"]
    t = tables(
        spark,
        prices=[(1, "2025-04-30", 50), (1, "2025-05-02", 100), (1, "2025-05-20", None), (1, "2025-05-30", 110), (1, "2025-05-31", 500), (1, "2025-08-05", 7), (1, "2025-11-20", 9)],
        estimates=[(1, q, 1, 1.01) for q in quarters],
    )
    reports = [(1, day(q), d and day(d)) for q, d in zip(quarters, ["2025-04-30", "2025-08-01", "2025-11-01", None])]
    got = research.earnings_drift(t, spark.createDataFrame(reports, "security_id long, fiscal_quarter date, report_date date")).collect()
    assert [(r[0], r[1], round(r[2], 6)) for r in got] == [("beat", 1, 10.0)]
