"""Structured Streaming loaders for feeds that arrive as files over time.

Each loader reads a landed feed with ``readStream`` (declared schema, one or
more files per micro-batch) and writes through ``foreachBatch``. Exactly-once
results on restart come from two pieces:

* the checkpoint folder records which files each micro-batch read, so a
  restarted query replays an unfinished micro-batch with the same files and
  the same batch id;
* each micro-batch writes a new, write-once folder
  (``epoch=<id>/attempt=<a>``) and decides "new key?" against the stored
  table plus the complete folders of *earlier* epochs. A replayed epoch
  therefore writes the same rows again under a new attempt; readers take one
  complete attempt per epoch, so no key is counted twice and nothing is ever
  deleted.

The loaded table is the stored table plus one complete attempt of every
epoch (:func:`appended_table`).
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factorlens.plans import ingest
from factorlens.sources import schemas
from factorlens.sources.store import complete_attempts, is_file, new_attempt, path_exists, write_once

EPOCH = "epoch"
SNAPSHOT = "upto"
SNAPSHOT_EPOCHS = 16
# Staged statement rows lie in folders by a hash of their symbol. Another number needs a new output folder.
STAGING_BUCKETS = 64
STREAM_PRICE_FLOOR = dt.date(2024, 12, 31)


def read_feed_stream(spark: SparkSession, source: str, feed: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream a landed feed.

    ``source`` is either a folder that files of this feed land in, or a folder
    of tables that holds ``<feed>.parquet``, a file or a dataset folder, on any
    file system that Spark reads. A folder of tables without this feed is an
    error, as is a folder that does not exist.
    """
    reader = spark.readStream.schema(schemas.FEEDS[feed])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    single = os.path.join(source, f"{feed}.parquet")
    if path_exists(spark, single):
        if is_file(spark, single):
            return reader.option("pathGlobFilter", f"{feed}.parquet").parquet(source)
        return reader.parquet(single)
    others = [name for name in (*schemas.FEEDS, *schemas.STORED) if path_exists(spark, os.path.join(source, f"{name}.parquet"))]
    if others or not path_exists(spark, source):
        raise FileNotFoundError(f"no feed {feed} in {source}")
    return reader.parquet(source)


def _epoch_paths(spark: SparkSession, out: str, before: int | None = None) -> list[tuple[int, str]]:
    done = complete_attempts(spark, out, EPOCH)
    return sorted((int(e), p) for e, p in done.items() if before is None or int(e) < before)


def _epochs(spark: SparkSession, out: str, schema: T.StructType, before: int | None = None) -> DataFrame | None:
    """One complete attempt of every epoch below ``before``, as one DataFrame."""
    paths = [p for _, p in _epoch_paths(spark, out, before)]
    if not paths:
        return None
    return spark.read.schema(schema).parquet(*paths)


def _bucket() -> Column:
    return F.pmod(F.xxhash64("symbol"), F.lit(STAGING_BUCKETS)).cast("int").alias("bucket")


def _stage(batch: DataFrame, out: str, epoch: int) -> None:
    """Write a micro-batch's rows by bucket. Spark evens out the tasks, so a symbol with many rows fills several."""
    batch.select("*", _bucket()).hint("rebalance", "bucket").write.mode("errorifexists").partitionBy("bucket").parquet(_epoch_folder(out, epoch))


def _staged(spark: SparkSession, out: str, schema: T.StructType, upto: int, buckets: list[int]) -> DataFrame:
    """The rows staged up to and with epoch ``upto`` in ``buckets``; no other folder is read."""
    paths = [path for _, path in _epoch_paths(spark, out, before=upto + 1)]
    bucketed = T.StructType([*schema.fields, T.StructField("bucket", T.IntegerType())])
    rows = spark.read.schema(bucketed).option("basePath", out).parquet(*paths)
    return rows.where(F.col("bucket").isin(buckets)).select(*schema.names)


def _epoch_folder(out: str, epoch: int) -> str:
    return os.path.join(out, f"{EPOCH}={epoch}", f"attempt={new_attempt()}")


def appended_table(spark: SparkSession, stored: DataFrame, out: str, schema: T.StructType) -> DataFrame:
    """The stored rows plus every row the stream has appended under ``out``."""
    added = _epochs(spark, out, schema)
    return stored if added is None else stored.unionByName(added)


def _append_new_keys(
    spark: SparkSession,
    candidates: DataFrame,
    ids: DataFrame,
    stored: DataFrame,
    out: str,
    schema: T.StructType,
    keys: list[str],
    epoch: int,
) -> None:
    """Append one row per new key of ``candidates`` (keyed by symbol) as this epoch's folder.

    Copies collapse to one row per (symbol, key) map-side before the join
    that maps symbols to ``security_id``, so a hot symbol stays small. Only
    stored rows and earlier epochs' rows in the micro-batch's own date range
    are read, so the work does not grow with the history.
    """
    values = [f.name for f in schema.fields if f.name not in keys]
    by_symbol = ["symbol"] + [k for k in keys if k != "security_id"]
    one = (
        candidates.groupBy(*by_symbol)
        .agg(F.max(F.struct(*values)).alias("__row"))
        .select(*by_symbol, *[F.col(f"__row.{v}").alias(v) for v in values])
        .join(ids, "symbol")
        .drop("symbol")
    )
    day = next(k for k in keys if k != "security_id")
    first, last = candidates.agg(F.min(day), F.max(day)).first()
    in_range = F.col(day).between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    seen = stored.where(in_range).select(*keys)
    earlier = _epochs(spark, out, schema, before=epoch)
    if earlier is not None:
        seen = seen.unionByName(earlier.where(in_range).select(*keys))
    fresh = one.join(seen, keys, "left_anti").select(*[f.name for f in schema.fields])
    write_once(fresh, _epoch_folder(out, epoch))


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()
    query.awaitTermination()


def stream_load_price_bars(
    spark: SparkSession,
    source: str,
    securities: DataFrame,
    daily_prices: DataFrame,
    out: str,
    checkpoint: str,
    since: dt.date = STREAM_PRICE_FLOOR,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Append streamed bars to ``daily_prices`` where (security_id, date) is new.

    Bars are normalised, kept from ``since`` on, matched to ``security_id`` by
    exact ticker; unmatched bars and bars with a price outside the stored
    type are dropped, and a volume outside its type becomes NULL. Runs every
    available file, then returns the loaded table.
    """
    ids = securities.select(F.col("ticker").alias("symbol"), "security_id")

    def handle(batch: DataFrame, epoch: int) -> None:
        kept = batch.where(F.col("symbol").isNotNull() & F.col("ts").isNotNull() & ingest.prices_fit())
        rows = ingest.normalize_price_bars(kept).where(F.col("date") >= F.lit(since))
        _append_new_keys(spark, rows, ids, daily_prices, out, schemas.DAILY_PRICES, ["security_id", "date"], epoch)

    _run(read_feed_stream(spark, source, "price_bars", files_per_trigger), handle, checkpoint)
    return appended_table(spark, daily_prices, out, schemas.DAILY_PRICES)


def stream_load_earnings(
    spark: SparkSession,
    source: str,
    securities: DataFrame,
    analyst_estimates: DataFrame,
    out: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Append streamed earnings rows to ``analyst_estimates`` for new keys only.

    A stored row, even one with a NULL actual, never changes. Undated rows and
    rows with a value outside ``decimal(10,4)`` are dropped.
    """
    ids = securities.select(F.col("ticker").alias("symbol"), "security_id")
    per_share = schemas.PER_SHARE.simpleString()

    def handle(batch: DataFrame, epoch: int) -> None:
        parsed = ingest.parsed_earnings(batch)
        rows = parsed.where(ingest.earnings_fit(parsed)).select(
            "symbol",
            "fiscal_quarter",
            ingest.to_decimal(F.col("eps_estimate"), per_share).alias("eps_estimate"),
            ingest.to_decimal(F.col("eps_actual"), per_share).alias("eps_actual"),
        )
        _append_new_keys(
            spark, rows, ids, analyst_estimates, out, schemas.ANALYST_ESTIMATES, ["security_id", "fiscal_quarter"], epoch
        )

    _run(read_feed_stream(spark, source, "earnings", files_per_trigger), handle, checkpoint)
    return appended_table(spark, analyst_estimates, out, schemas.ANALYST_ESTIMATES)


def stream_load_statements(
    spark: SparkSession,
    source: str,
    securities: DataFrame,
    fundamentals: DataFrame,
    out: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Add aligned statement quarters to ``fundamentals`` for new keys only.

    Whether a quarter is kept, and its values, depend on every statement row
    of its symbol (balance items seen in any period, largest value of a
    cell), which may arrive in any later micro-batch. So each micro-batch
    stages its raw rows (``staged/epoch=<id>``) by a bucket of their symbol, then
    re-aligns the symbols it touched over all rows staged so far, reading only
    their buckets, and writes the quarters of these
    symbols only (``added/epoch=<id>``); a symbol left without any has one row
    without a quarter. Readers take each symbol's latest epoch, which is a pure
    function of all its rows, so the result does not depend on how the rows
    were split into micro-batches.
    """
    ids = securities.select(F.col("ticker").alias("symbol"), "security_id")
    staged_dir = os.path.join(out, "staged")
    added_dir = os.path.join(out, "added")
    stored_keys = fundamentals.select("security_id", "fiscal_quarter")
    added_schema = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("version", T.LongType()), *schemas.FUNDAMENTALS.fields])

    def handle(batch: DataFrame, epoch: int) -> None:
        named = batch.where(F.col("symbol").isNotNull())
        buckets = [row.bucket for row in named.select(_bucket()).distinct().collect()]
        if not buckets:
            return
        _stage(named, staged_dir, epoch)
        staged = _staged(spark, staged_dir, schemas.STATEMENTS, epoch, buckets)
        touched = named.select("symbol").distinct()
        aligned = ingest.align_statements(staged.join(touched, "symbol", "left_semi"))
        fresh = aligned.join(ids, "symbol").join(stored_keys, ["security_id", "fiscal_quarter"], "left_anti")
        version = touched.join(fresh, "symbol", "left").withColumn("version", F.lit(epoch).cast("long"))
        write_once(version.select(*[f.name for f in added_schema.fields]), _epoch_folder(added_dir, epoch))

    _run(read_feed_stream(spark, source, "statements", files_per_trigger), handle, checkpoint)
    versions = _epochs(spark, added_dir, added_schema)
    if versions is None:
        return fundamentals
    latest = versions.groupBy("symbol").agg(F.max("version").alias("version"))
    added = versions.join(latest, ["symbol", "version"]).where("security_id IS NOT NULL")
    return fundamentals.unionByName(added.drop("symbol", "version"))


def stream_latest_prices(spark: SparkSession, source: str, out: str, checkpoint: str, files_per_trigger: int | None = None) -> DataFrame:
    """Each symbol's latest bar date and close, kept as streaming state.

    A streaming ``groupBy(symbol)`` with ``max(struct(date, close))`` keeps one
    row per symbol in the state store; a late bar with an older date cannot
    win the ``max``, so it changes nothing. Each micro-batch writes the
    symbols it updated to ``updates/epoch=<id>``; the live table is, per
    symbol, the greatest of those rows. Every ``SNAPSHOT_EPOCHS`` micro-batches
    the live table is written as a snapshot, from which later reads start.
    """
    bars = read_feed_stream(spark, source, "price_bars", files_per_trigger)
    rows = ingest.normalize_price_bars(bars).select("symbol", "date", "close")
    latest = rows.groupBy("symbol").agg(F.max(F.struct("date", "close")).alias("latest"))
    updates_dir = os.path.join(out, "updates")

    def handle(batch: DataFrame, epoch: int) -> None:
        write_once(batch, _epoch_folder(updates_dir, epoch))
        if (epoch + 1) % SNAPSHOT_EPOCHS == 0:
            live = _greatest_updates(spark, out, upto=epoch)
            write_once(live, os.path.join(out, "snapshots", f"{SNAPSHOT}={epoch}", f"attempt={new_attempt()}"))

    query = (
        latest.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return live_latest_prices(spark, out)


LATEST_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("latest", T.StructType([T.StructField("date", T.DateType()), T.StructField("close", schemas.PRICE)])),
    ]
)


def _greatest_updates(spark: SparkSession, out: str, upto: int | None = None) -> DataFrame:
    """Each symbol's greatest update (of the epochs up to ``upto``), from the last snapshot and the updates after it."""
    snapshots = {int(epoch): path for epoch, path in complete_attempts(spark, os.path.join(out, "snapshots"), SNAPSHOT).items()}
    last = max((epoch for epoch in snapshots if upto is None or epoch < upto), default=-1)
    before = None if upto is None else upto + 1
    paths = [path for epoch, path in _epoch_paths(spark, os.path.join(out, "updates"), before) if epoch > last]
    paths += [snapshots[last]] if last >= 0 else []
    updates = spark.read.schema(LATEST_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], LATEST_SCHEMA)
    return updates.groupBy("symbol").agg(F.max("latest").alias("latest"))


def live_latest_prices(spark: SparkSession, out: str) -> DataFrame:
    """Each symbol's latest bar date and close in what the stream has written under ``out``."""
    return _greatest_updates(spark, out).select("symbol", F.col("latest.date").alias("latest_date"), F.col("latest.close").alias("close"))
