"""Table maintenance: rule checks, the fact-table layout and the screen refresh."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factorlens.plans import screens
from factorlens.plans.load import load_market_batch
from factorlens.sources import schemas
from factorlens.sources.store import Store
from factorlens.sources.tables import Feeds, Tables

VIOLATION_COLUMNS = ("table_name", "rule", "column_name", "key_text")


def _key_text(key: tuple[str, ...]) -> Column:
    """The key's values as text (dates ISO), joined by '|', NULL as empty."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in key])


def _tag(df: DataFrame, table: str, rule: str, column: str, key: tuple[str, ...]) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
        _key_text(key).alias("key_text"),
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_stored_tables(t: Tables) -> DataFrame:
    """Every violation of the stored tables' rules, one row per violating row.

    Duplicated keys are found by a ``groupBy`` count and fanned back out to
    one row per holder with ``explode(sequence(1, n))``, so no join back to
    the table is needed. NULL passes the reference, tier and length rules.
    """
    tables = t.as_dict()
    parts: list[DataFrame] = []
    for name, key in schemas.KEYS.items():
        dup = tables[name].groupBy(*key).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1)
        fanned = dup.withColumn("__i", F.explode(F.sequence(F.lit(1), F.col("__n").cast("int"))))
        parts.append(_tag(fanned, name, "primary_key", ",".join(key), key))
    for name, column in (("sectors", "sector_name"), ("securities", "ticker")):
        key = schemas.KEYS[name]
        rows = tables[name].where(F.col(column).isNotNull())
        dup = rows.groupBy(column).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1).select(column)
        parts.append(_tag(rows.join(dup, column, "left_semi"), name, "unique", column, key))
    not_null = {
        "sectors": ("sector_id", "sector_name"),
        "securities": ("security_id", "ticker", "company_name"),
        "daily_prices": ("security_id", "date"),
        "fundamentals": ("security_id", "fiscal_quarter"),
        "analyst_estimates": ("security_id", "fiscal_quarter"),
    }
    for name, columns in not_null.items():
        for column in columns:
            parts.append(
                _tag(tables[name].where(F.col(column).isNull()), name, "not_null", column, schemas.KEYS[name])
            )
    sector_ids = t.sectors.select("sector_id").where(F.col("sector_id").isNotNull()).distinct()
    orphans = t.securities.where(F.col("sector_id").isNotNull()).join(sector_ids, "sector_id", "left_anti")
    parts.append(_tag(orphans, "securities", "reference", "sector_id", schemas.KEYS["securities"]))
    security_ids = t.securities.select("security_id").where(F.col("security_id").isNotNull()).distinct()
    for name in ("daily_prices", "fundamentals", "analyst_estimates"):
        facts = tables[name].where(F.col("security_id").isNotNull()).join(security_ids, "security_id", "left_anti")
        parts.append(_tag(facts, name, "reference", "security_id", schemas.KEYS[name]))
    bad_tier = t.securities.where(F.col("market_cap_tier").isNotNull() & ~F.col("market_cap_tier").isin(*schemas.TIERS))
    parts.append(_tag(bad_tier, "securities", "tier", "market_cap_tier", schemas.KEYS["securities"]))
    for (name, column), limit in schemas.LENGTH_LIMITS.items():
        long_rows = tables[name].where(F.length(column) > limit)
        parts.append(_tag(long_rows, name, "length", column, schemas.KEYS[name]))
    return _union(parts)


# Fact layout.


def write_fact_layout(t: Tables, root: str) -> DataFrame:
    """Rewrite the fact tables under a new folder ``root``, split by year and sorted.

    Each table is range-partitioned on (year, security_id, date) so every
    task writes one contiguous, sorted slice, and ``partitionBy("year")``
    puts each year in its own folder: a reader that adds the year predicate
    (see :func:`read_fact_layout`) skips every other year's files. The rows
    and columns are exactly the input's. Returns the rows written per year,
    counted from what was written.
    """
    spark = t.daily_prices.sparkSession
    counts = []
    for name, date_col in schemas.FACT_DATE_COLUMN.items():
        df = getattr(t, name)
        laid = (
            df.withColumn("year", F.year(date_col))
            .repartitionByRange("year", "security_id", date_col)
            .sortWithinPartitions("year", "security_id", date_col)
        )
        path = os.path.join(root, name)
        laid.write.mode("errorifexists").partitionBy("year").parquet(path)
        written = spark.read.schema(_laid_schema(name)).parquet(path)
        counts.append(
            written.groupBy("year")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), F.col("year").cast("int").alias("year"), "row_count")
        )
    return _union(counts).orderBy("table_name", "year")


def _laid_schema(name: str) -> T.StructType:
    return T.StructType(list(schemas.STORED[name].fields) + [T.StructField("year", T.IntegerType())])


def read_fact_layout(
    spark: SparkSession, root: str, name: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Read a laid-out fact table, pruned to the years of ``[start, end]``."""
    date_col = schemas.FACT_DATE_COLUMN[name]
    df = spark.read.schema(_laid_schema(name)).parquet(os.path.join(root, name))
    if start is not None:
        df = df.where((F.col("year") >= start.year) & (F.col(date_col) >= F.lit(start)))
    if end is not None:
        df = df.where((F.col("year") <= end.year) & (F.col(date_col) <= F.lit(end)))
    return df.select(*[f.name for f in schemas.STORED[name].fields])


# Screen refresh.

SCREENS = (
    "rolling_volatility",
    "momentum_screen",
    "value_screen",
    "earnings_surprise",
    "sector_attribution",
    "composite_factor_score",
    "watchlist_volatility",
    "band_momentum_screen",
    "bounded_value_screen",
    "latest_surprise",
    "sector_returns",
)


def refresh_all_screens(t: Tables, root: str, as_of: dt.date) -> DataFrame:
    """Run the eleven screens on one version of the tables and write each
    under a new folder ``root``.

    ``t`` is resolved once: its file listings (and, for a versioned store, its
    committed batch ids) are fixed when the DataFrames were created, so every
    screen reads the same version. Each result is written in its own sort
    order (a global sort writes ordered part files). Returns rows written per
    screen, counted from what was written.
    """
    spark = t.daily_prices.sparkSession
    with_as_of = {"sector_attribution", "watchlist_volatility", "band_momentum_screen", "sector_returns"}
    counts = []
    for name in SCREENS:
        fn = getattr(screens, name)
        result = fn(t, as_of) if name in with_as_of else fn(t)
        path = os.path.join(root, name)
        result.write.mode("errorifexists").parquet(path)
        counts.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("screen"), "row_count"
            )
        )
    return _union(counts)


def load_and_screen(feeds: Feeds, store: Store, root: str, as_of: dt.date) -> DataFrame:
    """Load one batch, write the eleven screens of the store as loaded under ``root``, and compare the composite ranking.

    One row per ticker ranked before or after the load; ``rank_gain`` is
    positive for a rise and NULL where a ticker is ranked only once. A batch
    the store already holds changes no rank.
    """
    before = store.tables()
    load_market_batch(feeds, store, as_of)
    refresh_all_screens(store.tables(), root, as_of)
    after = store.spark.read.parquet(os.path.join(root, "composite_factor_score")).select("ticker", "composite_rank")
    previous = screens.composite_factor_score(before).select("ticker", F.col("composite_rank").alias("previous_rank"))
    ranks = previous.join(after, "ticker", "full_outer").select("ticker", "previous_rank", "composite_rank")
    return ranks.withColumn("rank_gain", F.col("previous_rank") - F.col("composite_rank")).orderBy(F.col("composite_rank").asc_nulls_last(), "ticker")
