"""Streaming loaders: split arrival, restart, and agreement with the batch result."""

import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from factorlens.plans import ingest
from factorlens.sources import schemas
from factorlens.sources.tables import Feeds, Tables
from factorlens.streaming import loaders
from tests.builders import day, feeds


def land_in_parts(src: str, feed: str, dest: str, parts: int, reverse: bool = False, prefix: str = "part") -> list[str]:
    """Split one feed file into ``parts`` files, as if they arrived over time."""
    table = pq.read_table(os.path.join(src, f"{feed}.parquet"))
    n = table.num_rows
    step = -(-n // parts)
    chunks = [table.slice(i, step) for i in range(0, n, step)]
    if reverse:
        chunks.reverse()
    os.makedirs(dest, exist_ok=True)
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(dest, f"{prefix}-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def keyed(df, keys):
    return sorted((tuple(r[k] for k in keys), tuple(r)) for r in df.collect())


def test_price_stream_restart_matches_one_pass(spark, scratch, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    t = Tables.load(spark, folder)
    landing = os.path.join(scratch, "landing")
    land_in_parts(folder, "price_bars", landing, 4, reverse=True)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    # First run sees only some files; the second run (a restart) the rest.
    first = loaders.stream_load_price_bars(spark, landing, t.securities, t.daily_prices, out, ck, files_per_trigger=1)
    first.count()
    # More files land after the first run (a resent copy of the feed).
    land_in_parts(folder, "price_bars", landing, 2, prefix="late")
    final = loaders.stream_load_price_bars(spark, landing, t.securities, t.daily_prices, out, ck, files_per_trigger=2)
    keys = ["security_id", "date"]
    assert final.groupBy(*keys).count().where("count > 1").count() == 0
    one_pass = loaders.stream_load_price_bars(
        spark, folder, t.securities, t.daily_prices, os.path.join(scratch, "o2"), os.path.join(scratch, "c2")
    )
    assert [k for k, _ in keyed(final, keys)] == [k for k, _ in keyed(one_pass, keys)]
    stored = {k: r for k, r in keyed(t.daily_prices, keys)}
    for k, r in keyed(final, keys):
        if k in stored:
            assert r == stored[k]


def test_statement_stream_is_independent_of_batching(spark, scratch, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    t = Tables.load(spark, folder)
    landing = os.path.join(scratch, "landing")
    land_in_parts(folder, "statements", landing, 5, reverse=True)
    split = loaders.stream_load_statements(
        spark, landing, t.securities, t.fundamentals, os.path.join(scratch, "o1"), os.path.join(scratch, "c1"),
        files_per_trigger=1,
    )
    whole = ingest.align_statements(Feeds.load(spark, folder).statements)
    ids = t.securities.select(F.col("ticker").alias("symbol"), "security_id")
    expected = t.fundamentals.unionByName(
        whole.join(ids, "symbol").drop("symbol").join(t.fundamentals, ["security_id", "fiscal_quarter"], "left_anti")
    )
    keys = ["security_id", "fiscal_quarter"]
    assert keyed(split, keys) == keyed(expected, keys)


def test_latest_price_stream_ignores_late_older_bars(spark, scratch, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    landing = os.path.join(scratch, "landing")
    land_in_parts(folder, "price_bars", landing, 3, reverse=True)
    got = {r[0]: r[1] for r in loaders.stream_latest_prices(
        spark, landing, os.path.join(scratch, "o"), os.path.join(scratch, "c"), files_per_trigger=1
    ).collect()}
    bars = ingest.normalize_price_bars(Feeds.load(spark, folder).price_bars)
    want = {r[0]: r[1] for r in bars.groupBy("symbol").agg(F.max("date")).collect()}
    assert got == want


def test_latest_prices_start_from_the_last_snapshot(spark, scratch, data_dir, monkeypatch):
    monkeypatch.setattr(loaders, "SNAPSHOT_EPOCHS", 2)
    folder = os.path.join(data_dir, "sf0.001")
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "o")
    land_in_parts(folder, "price_bars", landing, 5, reverse=True)
    got = loaders.stream_latest_prices(spark, landing, out, os.path.join(scratch, "c"), files_per_trigger=1)
    bars = ingest.normalize_price_bars(Feeds.load(spark, folder).price_bars)
    want = bars.groupBy("symbol").agg(F.max(F.struct("date", "close")).alias("latest")).select("symbol", "latest.*")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    read = {path.split(out)[1].split("/attempt")[0] for path in got.inputFiles()}
    assert read == {"/snapshots/upto=3", "/updates/epoch=4"}


def test_statements_are_read_from_the_buckets_of_a_micro_batch(spark, scratch):
    rows = [(f"S{n}", "income", day("2025-03-31"), "Basic EPS", float(n)) for n in range(200)]
    staged = feeds(spark, statements=rows).statements
    loaders._stage(staged, scratch, 0)
    loaders._stage(staged.where("symbol = 'S7'"), scratch, 1)
    bucket = staged.where("symbol = 'S7'").select(loaders._bucket()).first().bucket
    found = loaders._staged(spark, scratch, schemas.STATEMENTS, 1, [bucket])
    assert found.where("symbol = 'S7'").count() == 2
    assert found.select("symbol").distinct().count() < 20
    assert re.search(r"PartitionFilters: \[[^\]]*bucket", found._jdf.queryExecution().executedPlan().toString())


def test_earnings_stream_keeps_stored_rows(spark, scratch, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    t = Tables.load(spark, folder)
    landing = os.path.join(scratch, "landing")
    land_in_parts(folder, "earnings", landing, 3)
    got = loaders.stream_load_earnings(
        spark, landing, t.securities, t.analyst_estimates, os.path.join(scratch, "o"), os.path.join(scratch, "c"),
        files_per_trigger=1,
    )
    keys = ["security_id", "fiscal_quarter"]
    assert got.groupBy(*keys).count().where("count > 1").count() == 0
    stored = {k: r for k, r in keyed(t.analyst_estimates, keys)}
    loaded = dict(keyed(got, keys))
    assert all(loaded[k] == r for k, r in stored.items())


@pytest.mark.parametrize("feed", ["price_bars", "earnings", "statements"])
def test_streams_read_dataset_folders_like_files(spark, scratch, data_dir, feed):
    folder = os.path.join(data_dir, "sf0.001")
    spark.read.parquet(f"{folder}/{feed}.parquet").repartition(3).write.parquet(f"{scratch}/{feed}.parquet")
    t = Tables.load(spark, folder)
    load, stored = {
        "price_bars": (loaders.stream_load_price_bars, t.daily_prices),
        "earnings": (loaders.stream_load_earnings, t.analyst_estimates),
        "statements": (loaders.stream_load_statements, t.fundamentals),
    }[feed]
    keys = stored.columns[:2]
    whole, parts = (
        load(spark, source, t.securities, stored, f"{scratch}/{name}", f"{scratch}/{name}-progress")
        for name, source in (("file", folder), ("dataset", scratch))
    )
    assert whole.count() > stored.count()
    assert [k for k, _ in keyed(whole, keys)] == [k for k, _ in keyed(parts, keys)]
    with pytest.raises(FileNotFoundError):
        loaders.read_feed_stream(spark, scratch, "profiles")
