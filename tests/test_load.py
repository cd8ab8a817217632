"""Loading a batch into the versioned store (all batch rows made up for the test)."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from factorlens import jobs
from factorlens.plans import ingest, load
from factorlens.sources.store import Store
from factorlens.sources.tables import Feeds, Tables
from tests.builders import feeds, tables

AS_OF = dt.date(2026, 12, 31)


def write_tables(t: Tables, folder: str):
    for name, df in t.as_dict().items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def small_batch(spark):
    q = dt.date(2026, 9, 30)
    return feeds(
        spark,
        profiles=[("AAA", "Alpha Renamed", "Tech", None), ("NEW", "Newco", "Banks ", 5e9), ("BAD", "Bad", "Tech", 1.0)],
        bars=[
            ("AAA", dt.datetime(2026, 10, 1), 1.0, 1.0, 1.0, 99.0, 10.0),  # revises a stored price
            ("AAA", dt.datetime(2026, 10, 2), 1.0, 1.0, 1.0, 101.0, 10.0),
            ("AAA", dt.datetime(2026, 10, 2), 1.0, 1.0, 1.0, 101.0, 10.0),
            ("NEW", dt.datetime(2026, 10, 2, 16, 0), 5.0, 5.0, 5.0, 5.0, 10.0),
            ("NEW", dt.datetime(2024, 6, 3), 5.0, 5.0, 5.0, 5.0, 10.0),  # before the history window
            ("BAD", dt.datetime(2026, 10, 2), 1.0, 1.0, 1.0, 1.0, 1.0),
        ],
        statements=[("NEW", "income", q, "Basic EPS", 0.5), ("BAD", "income", q, "Basic EPS", 1e7)],
        earnings=[("AAA", "2026-06-30", 1.0, 1.5), ("NEW", "2026-09-30", 0.4, 0.5), ("NEW", "2026-09-30", 0.4, 0.5)],
    )


def base_tables(spark):
    return tables(
        spark,
        prices=[(1, "2026-10-01", 100)],
        estimates=[(1, "2026-06-30", 1.0, None)],
    )


def test_load_small_batch(spark, scratch):
    write_tables(base_tables(spark), scratch)
    store = Store(spark, os.path.join(scratch, "store"), scratch)
    status = {r[0]: tuple(r[1:]) for r in load.load_market_batch(small_batch(spark), store, AS_OF).collect()}
    assert status == {"AAA": ("loaded", 1, 0, 0), "NEW": ("loaded", 1, 1, 1), "BAD": ("rejected", 0, 0, 0)}
    t = store.tables()
    secs = {r["ticker"]: r for r in t.securities.collect()}
    assert secs["AAA"]["security_id"] == 1 and secs["AAA"]["company_name"] == "Alpha Renamed"
    assert secs["AAA"]["market_cap_tier"] is None  # a NULL in the batch overwrites
    assert secs["NEW"]["security_id"] == 2 and "BAD" not in secs
    sectors = {r["sector_name"]: r["sector_id"] for r in t.sectors.collect()}
    assert sectors["Banks "] == 3  # trailing space is a new name
    prices = {(r[0], r[1]): r[5] for r in t.daily_prices.collect()}
    assert float(prices[(1, dt.date(2026, 10, 1))]) == 100.0  # first write wins
    est = {(r[0], r[1]): r[3] for r in t.analyst_estimates.collect()}
    assert est[(1, dt.date(2026, 6, 30))] is None  # a stored NULL actual is never filled
    report = [tuple(r) for r in load.batch_quarantine_report(store, store.history()[-1][0]).collect()]
    assert report == [("BAD", "price_bars", 1, "range"), ("BAD", "profiles", 1, "range"), ("BAD", "statements", 1, "range")]


def test_loading_twice_equals_once(spark, scratch, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    batch = Feeds.load(spark, folder)
    once = Store(spark, os.path.join(scratch, "once"), folder)
    load.load_market_batch(batch, once, AS_OF)
    twice = Store(spark, os.path.join(scratch, "twice"), folder)
    load.load_market_batch(batch, twice, AS_OF)
    load.load_market_batch(batch, twice, AS_OF)
    # The same batch again under a later id adds nothing either.
    load.load_market_batch(batch, twice, AS_OF, batch_id="2026-12-31b")
    for name in Tables.__dataclass_fields__:
        assert sorted_rows(getattr(once.tables(), name)) == sorted_rows(getattr(twice.tables(), name))


def test_resume_after_stop_matches_one_run(spark, scratch, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    batch = Feeds.load(spark, folder)
    whole = Store(spark, os.path.join(scratch, "whole"), folder)
    load.load_market_batch(batch, whole, AS_OF)

    stopped = Store(spark, os.path.join(scratch, "stopped"), folder)
    batch_id = load.batch_id_for(batch, AS_OF)
    prior = stopped.tables()
    # A run that wrote the new sectors and half of the new prices, then stopped.
    profiles = ingest.normalize_profiles(batch.profiles)
    stopped.write_batch(load.upsert_sectors(prior.sectors, profiles), "sectors", batch_id)
    partial = whole.read_batch("daily_prices", batch_id, prior.daily_prices.schema).where(F.col("date") < "2026-01-01")
    partial.write.parquet(stopped.batch_path("daily_prices", batch_id))
    assert not stopped.is_committed(batch_id)
    # The rerun is a new attempt on the same store folder.
    rerun = Store(spark, stopped.root, folder)
    counts = {r[0]: r[1] for r in load.resume_interrupted_load(batch, rerun, AS_OF).collect()}

    for name in Tables.__dataclass_fields__:
        assert sorted_rows(getattr(whole.tables(), name)) == sorted_rows(getattr(stopped.tables(), name))
        assert counts[name] == getattr(whole.tables(), name).count()
    keys = stopped.tables().daily_prices.groupBy("security_id", "date").count().where("count > 1")
    assert keys.count() == 0


def test_compacted_store_is_a_new_base(spark, scratch, data_dir):
    from factorlens.sources.store import compact

    folder = os.path.join(data_dir, "sf0.001")
    store = Store(spark, os.path.join(scratch, "store"), folder)
    load.load_market_batch(Feeds.load(spark, folder), store, AS_OF)
    compacted = compact(store, os.path.join(scratch, "base"))
    for name in Tables.__dataclass_fields__:
        assert sorted_rows(getattr(compacted, name)) == sorted_rows(getattr(store.tables(), name))
    fresh = Store(spark, os.path.join(scratch, "store2"), os.path.join(scratch, "base"))
    assert fresh.tables().daily_prices.count() == store.tables().daily_prices.count()


def test_status_agrees_with_validation_and_deltas(spark, scratch, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    batch = Feeds.load(spark, folder)
    store = Store(spark, os.path.join(scratch, "store"), folder)
    status = {r["symbol"]: r for r in load.load_market_batch(batch, store, AS_OF).collect()}
    before = Tables.load(spark, folder)
    violations = ingest.validate_landed_batch(batch, before.securities)
    rejected = {r["symbol"] for r in violations.collect() if r["symbol"] is not None}
    assert {s for s, r in status.items() if r["status"] == "rejected"} == rejected
    after = store.tables()
    new_prices = after.daily_prices.join(before.daily_prices, ["security_id", "date"], "left_anti")
    per_ticker = {
        r["ticker"]: r["n"]
        for r in new_prices.join(after.securities, "security_id").groupBy("ticker").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    assert {s: r["prices_added"] for s, r in status.items() if r["prices_added"]} == per_ticker


def dated_batches(spark):
    """Two made-up batches of different dates that share a ticker and each bring a new one."""
    late = feeds(
        spark,
        profiles=[("AAA", "Alpha", "Tech", None), ("OLD", "Oldco", "Tech", 1e9)],
        bars=[("AAA", dt.datetime(2026, 10, 2), 1.0, 1.0, 1.0, 101.0, 10.0), ("OLD", dt.datetime(2026, 10, 2), 2.0, 2.0, 2.0, 2.0, 1.0)],
    )
    return (small_batch(spark), AS_OF), (late, dt.date(2026, 12, 30))


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_batches_in_any_order_keep_keys_and_ids_unique(spark, scratch, order):
    write_tables(base_tables(spark), scratch)
    store = Store(spark, os.path.join(scratch, "store"), scratch)
    batches = dated_batches(spark)
    for i in order:
        load.load_market_batch(batches[i][0], store, batches[i][1])
    ids = {r["ticker"]: r["security_id"] for r in store.tables().securities.collect()}
    assert ids == {"AAA": 1, **({"NEW": 2, "OLD": 3} if order == (0, 1) else {"OLD": 2, "NEW": 3})}
    prices = [(r["security_id"], r["date"]) for r in store.tables().daily_prices.collect()]
    assert sorted(prices) == [(1, dt.date(2026, 10, 1)), *((i, dt.date(2026, 10, 2)) for i in (1, 2, 3))]


def test_another_batch_of_one_date_is_loaded_and_the_same_one_is_not(spark, scratch):
    write_tables(base_tables(spark), scratch)
    store = Store(spark, os.path.join(scratch, "store"), scratch)
    (first, _), (second, _) = dated_batches(spark)
    for batch in (first, second, second, first):
        load.load_market_batch(batch, store, AS_OF)
    assert len(store.history()) == 2
    assert {r["ticker"] for r in store.tables().securities.collect()} == {"AAA", "NEW", "OLD"}


def test_jobs_load_chosen_tickers_into_a_named_store(spark, scratch, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    tickers = [r["ticker"] for r in Tables.load(spark, folder).securities.orderBy("security_id").limit(3).collect()]
    place, day = os.path.join(scratch, "named"), dt.date(2026, 11, 30)
    status = jobs.load_market_batch(spark, folder, as_of=day, location=place, tickers=tickers).collect()
    assert {r["symbol"] for r in status} <= set(tickers)
    # A later session names the same location and finds the batch there.
    again = spark.newSession()
    assert [b[:10] for b, _ in jobs.batch_store(again, folder, place).history()] == ["2026-11-30"]


def test_successive_batches_out_of_order_and_repeated(spark, scratch):
    write_tables(base_tables(spark), scratch)
    batch = small_batch(spark)
    early = Feeds(batch.profiles, batch.price_bars, batch.statements.limit(0), batch.earnings.limit(0))
    late = Feeds(batch.profiles, batch.price_bars.limit(0), batch.statements, batch.earnings)
    store = Store(spark, os.path.join(scratch, "store"), scratch)
    status = load.load_batches([(AS_OF, late), (dt.date(2026, 10, 31), early), (AS_OF, late)], store)
    loaded = {(r.load_number, r.symbol): (r.batch_date, r.status, r.prices_added, r.fundamentals_added, r.estimates_added) for r in status.collect()}
    assert loaded[1, "NEW"] == (AS_OF, "loaded", 0, 1, 1)
    assert loaded[2, "NEW"] == (dt.date(2026, 10, 31), "loaded", 1, 0, 0)
    assert loaded[3, "NEW"] == (AS_OF, "loaded", 0, 0, 0)
    assert loaded[1, "BAD"][1] == loaded[3, "BAD"][1] == "rejected" and loaded[2, "BAD"][1] == "loaded"
    t = store.tables()
    ids = [r.security_id for r in t.securities.collect()]
    keys = [(r.security_id, r.date) for r in t.daily_prices.collect()]
    assert len(set(ids)) == len(ids) == 3 and len(set(keys)) == len(keys)


def test_new_universe_starts_from_empty_tables(spark, scratch):
    listed = spark.createDataFrame([("NEW",), ("NEW",), ("BAD",), ("AAA",), ("GONE",), (None,)], "ticker string")
    found = load.load_new_universe(small_batch(spark), listed, scratch, AS_OF)
    assert sorted_rows(found) == [
        ("AAA", "loaded", 1, 2, 0, 1),
        ("BAD", "rejected", None, 0, 0, 0),
        ("GONE", "missing", None, 0, 0, 0),
        ("NEW", "loaded", 2, 1, 1, 1),
    ]
