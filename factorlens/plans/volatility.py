"""A store's table of rolling volatility, brought up to date after each load.

The table is kept as versions of rows: the first holds the whole history, and
each batch adds the rows that it changed. A row changes only if its frame, the
row and the 19 before it, holds a price that the batch added. So an update
reads, of each security with new prices, the rows from the first new date on
and the 19 before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factorlens.functions import to_double
from factorlens.operators import timeseries as ts
from factorlens.plans import screens
from factorlens.plans.load import batch_id_for, load_market_batch
from factorlens.sources import schemas
from factorlens.sources.store import BATCH, Store, complete_attempts

TABLE = "rolling_volatility"
START = "start"
ROWS = T.StructType([T.StructField("ticker", T.StringType()), T.StructField("date", T.DateType()), T.StructField("annualised_vol_pct", T.DoubleType()), T.StructField("is_new", T.BooleanType())])


def affected_volatility(added: DataFrame, prices: DataFrame, securities: DataFrame) -> DataFrame:
    """The volatility of each row of ``prices`` whose frame holds a row of ``added``; ``is_new`` marks the added rows."""
    first = added.groupBy("security_id").agg(F.min("date").alias("first_new"))
    read = prices.select("security_id", "date", "adj_close").join(first, "security_id")
    back = F.row_number().over(Window.partitionBy("security_id").orderBy(F.desc("date")))
    carried = read.where("date < first_new").withColumn("back", back).where(F.col("back") < ts.ROLLING_ROWS).drop("back")
    rows = read.where("date >= first_new").unionByName(carried)
    marked = rows.join(added.select("security_id", "date", F.lit(True).alias("added")), ["security_id", "date"], "left")
    frame = ts.by_date().rowsBetween(1 - ts.ROLLING_ROWS, 0)
    rolled = ts.rolling_stats(marked).withColumn("touched", F.max("added").over(frame)).where("touched")
    volatility = ts.annualised_vol(F.col("rolling_mean"), F.col("rolling_stddev"))
    found = rolled.join(securities.select("security_id", "ticker"), "security_id")
    return found.select("ticker", "date", to_double(volatility).alias("annualised_vol_pct"), F.coalesce("added", F.lit(False)).alias("is_new"))


def _versions(store: Store) -> dict[str, str]:
    return complete_attempts(store.spark, store.path(TABLE), BATCH)


def update(store: Store) -> None:
    """Add the rows of every committed batch that the volatility table does not have yet.

    The first call writes the whole history. A call that stopped part-way is simply repeated.
    """
    versions, history = _versions(store), [batch for batch, _ in store.history()]
    if not versions:
        whole = screens.rolling_volatility(store.tables()).withColumn("is_new", F.lit(False))
        store.next_attempt().write_batch(whole, TABLE, history[-1] if history else START)
        return
    known = max((history.index(batch) for batch in versions if batch != START), default=-1)
    for batch in history[known + 1 :]:
        after = store.tables(upto=batch)
        added = store.read_batch("daily_prices", batch, schemas.DAILY_PRICES)
        store.next_attempt().write_batch(affected_volatility(added, after.daily_prices, after.securities), TABLE, batch)


def stored_volatility(store: Store) -> DataFrame:
    """ticker, date and annualised_vol_pct as of the last update: of each row the version of the latest batch."""
    place = {batch: i for i, (batch, _) in enumerate(store.history())} | {START: -1}
    parts = [store.spark.read.schema(ROWS).parquet(path).withColumn("version", F.lit(place[batch])) for batch, path in _versions(store).items()]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy("ticker", "date").agg(F.max_by("annualised_vol_pct", "version").alias("annualised_vol_pct"))


def load_and_update(feeds, store: Store, as_of: dt.date) -> DataFrame:
    """Load one batch and return the volatility rows that it changed, sorted; none if the store already held it."""
    update(store)
    batch = batch_id_for(feeds, as_of)
    held = store.is_committed(batch)
    load_market_batch(feeds, store, as_of, batch)
    update(store)
    changed = store.spark.createDataFrame([], ROWS) if held else store.spark.read.schema(ROWS).parquet(_versions(store)[batch])
    return changed.orderBy("ticker", "date")
