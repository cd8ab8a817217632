"""Loading one landed vendor batch into the stored tables.

The steps, all as Spark jobs over the whole batch at once:

1. validate every symbol and write the violations;
2. write the landed rows of rejected symbols to the quarantine, and drop
   them (whole, from every feed) from the batch;
3. write the new versions of ``sectors`` and then ``securities``
   (type-1 upsert on ticker, ids kept, new ids in code-point order);
4. append to each fact table only the keys it lacks (first write wins);
5. write the per-symbol status, which commits the batch.

Each step writes only folders of its own attempt and reads only what was
committed before (see :class:`factorlens.sources.store.Store`), so rerunning a
batch that stopped anywhere completes it exactly, and rerunning a committed
batch changes nothing. Batches may come in any order of their dates.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlens.functions import months_before
from factorlens.operators.lineage import materialize
from factorlens.operators.ranking import rank_over
from factorlens.plans import ingest
from factorlens.sources import schemas
from factorlens.sources.store import STATUS, STATUS_SCHEMA, Store, create_tables
from factorlens.sources.tables import Feeds, Tables

VIOLATIONS = "violations"
QUARANTINE = "quarantine"
ADDED = ("prices_added", "fundamentals_added", "estimates_added")


def summary_id(summary: DataFrame, as_of: dt.date) -> str:
    """The id of the batch that ``summary`` describes (see :func:`batch_id_for`)."""
    totals = summary.groupBy("feed").agg(F.sum("row_count").alias("rows"), F.sum("row_hash").alias("hash"))
    sums = {row.feed: (row.rows, row.hash) for row in totals.collect()}
    digests = [str(sums.get(name, (0, None))) for name in ingest.FEED_NAMES]
    return f"{as_of.isoformat()}-{hashlib.sha1(' '.join(digests).encode()).hexdigest()[:12]}"


def batch_id_for(feeds: Feeds, as_of: dt.date) -> str:
    """The batch's date and a digest of its rows: the same batch has the same id, another one of that date does not."""
    return summary_id(ingest.summarize_feeds(feeds), as_of)


def only_tickers(feeds: Feeds, tickers: DataFrame) -> Feeds:
    """The rows of a batch whose symbol is one of ``tickers`` (ticker)."""
    return Feeds(**{name: ingest.select_universe(getattr(feeds, name), tickers) for name in ingest.FEED_NAMES})


# Dimension upserts.


def assign_keys(new_keys: DataFrame, key: str, id_col: str, existing: DataFrame) -> DataFrame:
    """Ids ``max(existing) + 1, + 2, ...`` for new keys in ascending code-point order.

    The offset is an uncorrelated scalar subquery (one value); the numbering
    is a distributed ``row_number``.
    """
    numbered = rank_over(new_keys, [F.col(key).asc()], "__n", method="row_number")
    top = existing.agg(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    return numbered.select(key, (top + F.col("__n")).cast("long").alias(id_col))


def upsert_sectors(sectors: DataFrame, profiles: DataFrame) -> DataFrame:
    """Stored sectors plus every new sector name of the normalised profiles.

    Names are compared exactly (case and white space count). Running it again
    on its own output adds nothing.
    """
    names = profiles.select("sector_name").distinct()
    new = names.join(sectors.select("sector_name"), "sector_name", "left_anti")
    added = assign_keys(new, "sector_name", "sector_id", sectors).select(
        "sector_id", "sector_name", F.lit(None).cast("string").alias("industry")
    )
    return sectors.select("sector_id", "sector_name", "industry").unionByName(added)


def upsert_securities(securities: DataFrame, profiles: DataFrame, sectors: DataFrame) -> DataFrame:
    """Type-1 upsert of securities on ticker from normalised profiles.

    A stored ticker keeps its id and takes the new name, sector and tier,
    even NULL ones; a new ticker gets the next id. Tickers absent from the
    profiles stay as stored.
    """
    incoming = profiles.join(sectors.select("sector_name", "sector_id"), "sector_name", "left").select(
        F.col("symbol").alias("ticker"), "company_name", "sector_id", "market_cap_tier", F.lit(True).alias("__in")
    )
    stored = securities.select("security_id", "ticker", "company_name", "sector_id", "market_cap_tier")
    new_tickers = incoming.select("ticker").join(stored.select("ticker"), "ticker", "left_anti")
    new_ids = assign_keys(new_tickers, "ticker", "security_id", securities)
    s, i = stored.alias("s"), incoming.alias("i")
    merged = s.join(i, F.col("s.ticker") == F.col("i.ticker"), "full_outer")
    # Choose by whether an incoming row exists, not by coalesce: a NULL in
    # the batch overwrites the stored value.
    fresh = F.col("i.__in").isNotNull()
    ticker = F.coalesce(F.col("s.ticker"), F.col("i.ticker"))
    out = merged.select(
        F.col("s.security_id").alias("security_id"),
        ticker.alias("ticker"),
        F.when(fresh, F.col("i.company_name")).otherwise(F.col("s.company_name")).alias("company_name"),
        F.when(fresh, F.col("i.sector_id")).otherwise(F.col("s.sector_id")).alias("sector_id"),
        F.when(fresh, F.col("i.market_cap_tier")).otherwise(F.col("s.market_cap_tier")).alias("market_cap_tier"),
    )
    with_ids = out.join(new_ids.withColumnRenamed("security_id", "__new_id"), "ticker", "left")
    return with_ids.select(
        F.coalesce("security_id", "__new_id").alias("security_id"),
        "ticker",
        "company_name",
        "sector_id",
        "market_cap_tier",
    )


# Fact appends.


def _one_per_key(rows: DataFrame, key: Column, order: list[str]) -> DataFrame:
    """One whole landed row per symbol and ``key``: the least by the columns in ``order``, NULL first, then NaN.

    A ``min`` over a struct aggregates map-side, so a key sent many times (a
    re-sent history) is reduced before the shuffle.
    """
    kinds = dict(rows.dtypes)
    least = F.min(F.struct(*[ingest.nan_first(F.col(c)).alias(c) if kinds[c] == "double" else F.col(c) for c in order]))
    picked = rows.groupBy("symbol", key.alias("__key")).agg(least.alias("__row"))
    return picked.select("symbol", *[ingest.nan_last(F.col(f"__row.{c}")).alias(c) if kinds[c] == "double" else F.col(f"__row.{c}").alias(c) for c in order])


def _with_security_id(rows: DataFrame, securities: DataFrame) -> DataFrame:
    ids = securities.select(F.col("ticker").alias("symbol"), "security_id")
    return rows.join(ids, "symbol", "inner").drop("symbol")


def new_price_rows(
    bars: DataFrame, securities: DataFrame, stored: DataFrame, as_of: dt.date
) -> DataFrame:
    """Normalised bars of the history window whose (security_id, date) is not stored."""
    lo = months_before(as_of, ingest.HISTORY_MONTHS)
    # Collapse re-sent copies per (symbol, date) map-side first, so a symbol
    # sent many times is small before it meets the securities join; tickers
    # are unique, so this is the same as one row per (security_id, date).
    dated = ingest.limit_price_history(bars, as_of).where(F.col("symbol").isNotNull())
    one = _one_per_key(dated, F.to_date("ts"), ["ts", "open", "high", "low", "close", "volume"])
    candidates = _with_security_id(ingest.normalize_price_bars(one), securities)
    # Only stored rows inside the batch's date range can collide.
    existing = stored.where(F.col("date") >= lo).select("security_id", "date")
    fresh = candidates.join(existing, ["security_id", "date"], "left_anti")
    return fresh.select(*[f.name for f in schemas.DAILY_PRICES.fields])


def new_fundamental_rows(statements: DataFrame, securities: DataFrame, stored: DataFrame) -> DataFrame:
    rows = _with_security_id(ingest.align_statements(statements), securities)
    existing = stored.select("security_id", "fiscal_quarter")
    fresh = rows.join(existing, ["security_id", "fiscal_quarter"], "left_anti")
    return fresh.select(*[f.name for f in schemas.FUNDAMENTALS.fields])


def new_estimate_rows(earnings: DataFrame, securities: DataFrame, stored: DataFrame) -> DataFrame:
    one = _one_per_key(earnings.where(F.col("symbol").isNotNull()), F.col("quarter"), ["quarter", "eps_estimate", "eps_actual"])
    candidates = _with_security_id(ingest.normalize_earnings(one), securities)
    existing = stored.select("security_id", "fiscal_quarter")
    fresh = candidates.join(existing, ["security_id", "fiscal_quarter"], "left_anti")
    return fresh.select(*[f.name for f in schemas.ANALYST_ESTIMATES.fields])


def append_facts(existing: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The whole fact table after an append: stored rows unchanged plus new keys."""
    return existing.unionByName(new_rows)


# The batch.


def _added_per_symbol(delta: DataFrame, securities: DataFrame, name: str) -> DataFrame:
    ids = securities.select("security_id", F.col("ticker").alias("symbol"))
    return delta.join(ids, "security_id").groupBy("symbol").agg(F.count(F.lit(1)).alias(name))


def load_market_batch(feeds: Feeds, store: Store, as_of: dt.date, batch_id: str | None = None) -> DataFrame:
    """Load one batch into ``store`` and return its per-symbol status.

    A committed batch is not loaded again: its status is returned as written.
    A batch is known by ``batch_id``, or else by its date and rows. One summary
    of the feeds serves its id, its validation and its status.
    """
    if batch_id is not None and store.is_committed(batch_id):
        return store.read_batch(STATUS, batch_id, STATUS_SCHEMA)
    summary = materialize(ingest.summarize_feeds(feeds))
    batch_id = batch_id or summary_id(summary, as_of)
    if store.is_committed(batch_id):
        return store.read_batch(STATUS, batch_id, STATUS_SCHEMA)
    store = store.next_attempt()
    prior = store.tables()

    violations = store.write_batch(ingest.summary_violations(summary, prior.securities), VIOLATIONS, batch_id)
    rejected = ingest.rejected_symbols(violations)
    for feed, rows in ingest.held_rows(feeds, rejected).items():
        store.write_batch(rows, f"{QUARANTINE}/{feed}", batch_id)
    accepted = ingest.accepted_feeds(feeds, rejected)

    profiles = ingest.normalize_profiles(accepted.profiles)
    sectors = store.write_batch(upsert_sectors(prior.sectors, profiles), "sectors", batch_id)
    securities = store.write_batch(upsert_securities(prior.securities, profiles, sectors), "securities", batch_id)

    prices = store.write_batch(
        new_price_rows(accepted.price_bars, securities, prior.daily_prices, as_of), "daily_prices", batch_id
    )
    fundamentals = store.write_batch(
        new_fundamental_rows(accepted.statements, securities, prior.fundamentals), "fundamentals", batch_id
    )
    estimates = store.write_batch(
        new_estimate_rows(accepted.earnings, securities, prior.analyst_estimates), "analyst_estimates", batch_id
    )

    status = summary.where("symbol IS NOT NULL").select("symbol").distinct().join(rejected.withColumn("__rejected", F.lit(True)), "symbol", "left")
    for delta, name in zip((prices, fundamentals, estimates), ADDED, strict=True):
        status = status.join(_added_per_symbol(delta, securities, name), "symbol", "left")
    status = status.select(
        "symbol",
        F.when(F.col("__rejected"), "rejected").otherwise("loaded").alias("status"),
        *[
            F.when(F.col("__rejected"), F.lit(0)).otherwise(F.coalesce(F.col(c), F.lit(0))).cast("long").alias(c)
            for c in ADDED
        ],
    )
    return store.write_batch(status, STATUS, batch_id)


def load_batches(batches: Iterable[tuple[dt.date, Feeds]], store: Store) -> DataFrame:
    """Load dated batches one after another and return the status of each, numbered from 1.

    The dates may come in any order. A batch that the store already holds
    keeps its statuses and adds nothing, so its counts are 0.
    """
    parts = []
    for number, (as_of, feeds) in enumerate(batches, 1):
        batch_id = batch_id_for(feeds, as_of)
        repeated = store.is_committed(batch_id)
        status = load_market_batch(feeds, store, as_of, batch_id)
        added = [F.lit(0).cast("long").alias(c) if repeated else F.col(c) for c in ADDED]
        parts.append(status.select(F.lit(number).alias("load_number"), F.lit(as_of).alias("batch_date"), "symbol", "status", *added))
    return reduce(DataFrame.unionByName, parts)


def load_new_universe(feeds: Feeds, tickers: DataFrame, root: str, as_of: dt.date) -> DataFrame:
    """Set up a store under a new folder ``root`` with the batch's rows of ``tickers`` (ticker).

    Returns one row per distinct ticker: its outcome (``missing`` if no feed
    has a row for it), its new security_id and the rows stored for it.
    """
    spark = tickers.sparkSession
    base = os.path.join(root, "base")
    create_tables(spark, base)
    store = Store(spark, os.path.join(root, "store"), base)
    status = load_market_batch(only_tickers(feeds, tickers), store, as_of)
    ids = store.table("securities").select(F.col("ticker").alias("symbol"), "security_id")
    listed = tickers.select(F.col("ticker").alias("symbol")).where(F.col("symbol").isNotNull()).distinct()
    return (
        listed.join(status, "symbol", "left")
        .join(ids, "symbol", "left")
        .select("symbol", F.coalesce("status", F.lit("missing")).alias("status"), "security_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ADDED])
    )


def quarantined_rows(store: Store, batch_id: str) -> DataFrame:
    """Held-back rows of a batch as (symbol, feed), repeats counted."""
    parts = []
    for feed in ingest.FEED_NAMES:
        rows = store.read_batch(f"{QUARANTINE}/{feed}", batch_id, schemas.FEEDS[feed])
        parts.append(rows.select("symbol", F.lit(feed).alias("feed")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def batch_quarantine_report(store: Store, batch_id: str) -> DataFrame:
    """Rows held back per rejected symbol and feed, from the written quarantine."""
    violations = store.read_batch(VIOLATIONS, batch_id, ingest.VIOLATION_SCHEMA)
    return ingest.quarantine_report(quarantined_rows(store, batch_id), violations)


def table_counts(tables: Tables) -> DataFrame:
    """Row count of each stored table, one row per table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.as_dict().items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def resume_interrupted_load(feeds: Feeds, store: Store, as_of: dt.date, batch_id: str | None = None) -> DataFrame:
    """Finish a batch that stopped part-way and report the tables' row counts.

    What the stopped run left was never committed and is not read, so the
    result equals one uninterrupted run.
    """
    load_market_batch(feeds, store, as_of, batch_id)
    return table_counts(store.tables())

