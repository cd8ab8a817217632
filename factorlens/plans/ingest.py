"""Normalising and validating one landed vendor batch.

Every function here is a pure DataFrame transform; nothing is written. The
writing side (new table versions, appends, quarantine, status) is in
:mod:`factorlens.plans.load`.

Landed feeds are dirty: every field nullable, NaN in doubles, repeated
rows, re-sent histories. Two rules keep the transforms safe at scale:

* Collapsing steps are ``groupBy`` aggregates, which combine map-side, so a
  symbol whose history is re-sent many times (one proxy may hold a tenth of
  all bars) is reduced before any shuffle instead of landing in one task.
* No value is inferred: the declared schema types every column, and casts
  that could overflow use ``try_cast`` and are reported as violations.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factorlens.functions import book_value_per_share, half_up, market_cap_tier, months_before, nan_to_null
from factorlens.sources import schemas
from factorlens.sources.tables import Feeds

HISTORY_MONTHS = 24
UNKNOWN_SECTOR = "Unknown"

# The six statement line items the project stores: (statement, vendor line
# item, output column).
STATEMENT_ITEMS = [
    ("income", "Total Revenue", "total_revenue"),
    ("income", "Net Income", "net_income"),
    ("income", "Basic EPS", "basic_eps"),
    ("balance", "Total Assets", "total_assets"),
    ("balance", "Stockholders Equity", "stockholders_equity"),
    ("balance", "Ordinary Shares Number", "ordinary_shares"),
]
BALANCE_ITEMS = [item for stmt, item, _ in STATEMENT_ITEMS if stmt == "balance"]
SHARES_ITEM = "Ordinary Shares Number"

FEED_NAMES = ("profiles", "price_bars", "statements", "earnings")
VIOLATION_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("symbol", "feed", "rule")])
LONG_BIGINT = 9.223372036854775807e18


def _blank_to_null(c: Column) -> Column:
    """NULL for NULL or the empty string; white space alone is kept."""
    return F.when(c != F.lit(""), c)


def _fits(value: Column, dtype: str) -> Column:
    """Whether a double fits the stored type once rounded or truncated to it.

    NULL and NaN fit (NaN is stored as NULL).
    """
    v = nan_to_null(value)
    if dtype == "bigint":
        fitted = F.when(F.abs(v) < F.lit(LONG_BIGINT), v)
    else:
        scale = int(dtype.split(",")[1].rstrip(")"))
        fitted = F.round(v, scale).try_cast(dtype)
    return v.isNull() | fitted.isNotNull()


def nan_first(value: Column) -> Column:
    """The value with NaN before all numbers; ``nan_last`` turns it back. Landed infinities fit no type and are rejected."""
    return F.when(F.isnan(value), F.lit(float("-inf"))).otherwise(value)


def nan_last(value: Column) -> Column:
    return F.when(value == float("-inf"), F.lit(float("nan"))).otherwise(value)


def to_decimal(value: Column, dtype: str) -> Column:
    """Round half away from zero to the type's scale and cast; NULL for NULL,
    NaN or a value that does not fit."""
    scale = int(dtype.split(",")[1].rstrip(")"))
    return half_up(nan_to_null(value), scale).try_cast(dtype)


def to_bigint(value: Column) -> Column:
    """Truncate toward zero; NULL for NULL, NaN or out of range."""
    return nan_to_null(value).try_cast("bigint")


# Profiles.


def _one_profile(profiles: DataFrame, *totals: Column) -> DataFrame:
    """One normalised row per symbol, NULL included, with the aggregates ``totals`` of its landed rows."""
    row = F.min(F.struct("long_name", "sector", nan_first(F.col("market_cap")).alias("market_cap")))
    return (
        profiles.groupBy("symbol")
        .agg(row.alias("p"), *totals)
        .select(
            "*",
            F.coalesce(_blank_to_null(F.col("p.long_name")), F.col("symbol")).alias("company_name"),
            F.coalesce(_blank_to_null(F.col("p.sector")), F.lit(UNKNOWN_SECTOR)).alias("sector_name"),
            market_cap_tier(nan_last(F.col("p.market_cap"))).alias("market_cap_tier"),
        )
    )


def normalize_profiles(profiles: DataFrame) -> DataFrame:
    """One row per non-NULL symbol with a default name and sector and a tier.

    Of a symbol's differing rows the least by name, then sector, then market
    cap counts as sent, NULL first, then NaN.
    """
    return _one_profile(profiles.where(F.col("symbol").isNotNull())).drop("p")


# Price bars.


def normalize_price_bars(bars: DataFrame) -> DataFrame:
    """Typed daily rows: the bar's own calendar date, NaN to NULL, 4 places.

    ``ts`` is a timestamp without time zone, so its date is the date as
    written and no session zone can shift it. Repeated bars stay repeated;
    bars whose every measure is NULL are kept.
    """
    price = schemas.PRICE.simpleString()
    close = to_decimal(F.col("close"), price)
    return bars.where(F.col("symbol").isNotNull() & F.col("ts").isNotNull()).select(
        "symbol",
        F.to_date("ts").alias("date"),
        to_decimal(F.col("open"), price).alias("open"),
        to_decimal(F.col("high"), price).alias("high"),
        to_decimal(F.col("low"), price).alias("low"),
        close.alias("close"),
        to_bigint(F.col("volume")).alias("volume"),
        close.alias("adj_close"),
    )


def prices_fit() -> Column:
    """Whether the four prices of a landed bar fit their stored type."""
    price = schemas.PRICE.simpleString()
    first, *others = (_fits(F.col(c), price) for c in ("open", "high", "low", "close"))
    for fits in others:
        first = first & fits
    return first


def bars_fit(bars: DataFrame) -> Column:
    """Whether every measure of a landed bar fits its stored type."""
    return prices_fit() & _fits(F.col("volume"), "bigint")


def select_universe(feed: DataFrame, tickers: DataFrame) -> DataFrame:
    """Keep the feed rows whose symbol equals a listed ticker exactly.

    ``tickers`` is a one-column DataFrame of ``ticker``. It is a semi join,
    so the feed's rows come back unchanged, repeats included; Spark
    broadcasts the list when its measured size allows.
    """
    listed = tickers.select(F.col("ticker").alias("symbol")).where(F.col("symbol").isNotNull())
    return feed.join(listed, "symbol", "left_semi")


def sector_tickers(securities: DataFrame, sector_id: int) -> DataFrame:
    return securities.where(F.col("sector_id") == sector_id).select("ticker")


def limit_price_history(bars: DataFrame, as_of: dt.date, months: int = HISTORY_MONTHS) -> DataFrame:
    """Bars dated on or after ``as_of - months`` (clamped); no upper bound."""
    return bars.where(F.to_date("ts") >= months_before(as_of, months))


# Statements.


def _statement_periods(statements: DataFrame, *totals: Column) -> DataFrame:
    """One row per (symbol, period_end), NULLs included: the six line items and what its rows hold.

    Conditional aggregates over the fixed item list do the pivot in one
    partial-aggregating pass; ``totals`` are further aggregates of the rows.
    """
    value = nan_to_null(F.col("value"))
    balance = F.col("statement") == "balance"
    cells = [
        F.max(F.when((F.col("statement") == stmt) & (F.col("line_item") == item), value)).alias(name)
        for stmt, item, name in STATEMENT_ITEMS
    ]
    held = {
        "has_income": F.col("statement") == "income",
        "has_balance": balance,
        "has_balance_items": balance & F.col("line_item").isin(BALANCE_ITEMS),
        "has_share_item": balance & (F.col("line_item") == SHARES_ITEM),
    }
    flags = [F.coalesce(F.max(rows), F.lit(False)).alias(name) for name, rows in held.items()]
    return statements.groupBy("symbol", "period_end").agg(*cells, *flags, *totals)


def pivot_statements(statements: DataFrame) -> DataFrame:
    """One row per (symbol, period_end) with the six stored line items.

    A cell is the largest non-NaN value of that item for the symbol and
    period. ``has_income`` and ``has_balance`` record whether either
    statement has any row for the period.
    """
    dated = statements.where(F.col("symbol").isNotNull() & F.col("period_end").isNotNull())
    return (
        _statement_periods(dated)
        .select("symbol", "period_end", *[name for _, _, name in STATEMENT_ITEMS], "has_income", "has_balance")
        .where(F.col("has_income") | F.col("has_balance"))
    )


def _judged_quarters(periods: DataFrame) -> DataFrame:
    """The ``periods`` as quarters, still as doubles, and whether each is ``kept``.

    What a symbol's other periods hold is looked up in a window over its
    periods, of which there are no more than calendar dates.
    """
    symbol = Window.partitionBy("symbol")
    has_items, has_shares = (F.max(flag).over(symbol) for flag in ("has_balance_items", "has_share_item"))
    dated = F.col("period_end").isNotNull() & F.col("has_income")
    shares = F.col("ordinary_shares").try_cast("bigint")
    return periods.select(
        "*",
        (dated & ~(has_items & ~F.col("has_balance")) & ~(has_shares & F.col("ordinary_shares").isNull())).alias("kept"),
        F.col("period_end").alias("fiscal_quarter"),
        F.col("total_revenue").alias("revenue"),
        F.col("stockholders_equity").alias("total_equity"),
        F.col("ordinary_shares").alias("shares"),
        F.col("basic_eps").alias("eps"),
        book_value_per_share(F.col("stockholders_equity"), shares).alias("bvps"),
    )


def aligned_quarters(statements: DataFrame) -> DataFrame:
    """Quarters kept from the income statement, still as doubles.

    Income quarters drive. A quarter is dropped when the symbol has any
    balance item but no balance row for that period, or when the symbol has
    the share-count item and that quarter's share cell is NULL. A symbol with
    no balance items keeps its quarters with NULL balance fields.
    """
    judged = _judged_quarters(_statement_periods(statements.where(F.col("symbol").isNotNull())))
    return judged.where("kept").select("symbol", "fiscal_quarter", *[name for name, _ in _STATEMENT_TYPES])


_AMOUNT = schemas.AMOUNT.simpleString()
_PER_SHARE = schemas.PER_SHARE.simpleString()
_STATEMENT_TYPES = [
    ("revenue", _AMOUNT),
    ("net_income", _AMOUNT),
    ("total_assets", _AMOUNT),
    ("total_equity", _AMOUNT),
    ("shares", "bigint"),
    ("eps", _PER_SHARE),
    ("bvps", _PER_SHARE),
]


def _all(conds: Sequence[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def aligned_fit(quarters: DataFrame) -> Column:
    return _all([_fits(F.col(c), t) for c, t in _STATEMENT_TYPES])


def typed_fundamentals(quarters: DataFrame) -> DataFrame:
    """Aligned quarters cast to the stored fundamentals types."""
    return quarters.select(
        "symbol",
        "fiscal_quarter",
        to_decimal(F.col("revenue"), _AMOUNT).alias("revenue"),
        to_decimal(F.col("net_income"), _AMOUNT).alias("net_income"),
        to_decimal(F.col("total_assets"), _AMOUNT).alias("total_assets"),
        to_decimal(F.col("total_equity"), _AMOUNT).alias("total_equity"),
        to_bigint(F.col("shares")).alias("shares_outstanding"),
        to_decimal(F.col("eps"), _PER_SHARE).alias("eps"),
        to_decimal(F.col("bvps"), _PER_SHARE).alias("book_value_per_share"),
    )


def _without_symbols(df: DataFrame, bad: DataFrame) -> DataFrame:
    return df.join(bad, "symbol", "left_anti")


def align_statements(statements: DataFrame) -> DataFrame:
    """Fundamentals rows from one batch of statements, one per kept quarter.

    Symbols with any kept value outside its stored type are left out whole.
    """
    quarters = aligned_quarters(statements)
    fits = F.min(aligned_fit(quarters)).over(Window.partitionBy("symbol"))
    return typed_fundamentals(quarters.withColumn("fits", fits).where("fits"))


# Earnings.


def earnings_quarter() -> Column:
    """The quarter of a landed earnings row as a date; NULL unless it is a strict ISO date."""
    iso = F.col("quarter").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(iso, F.try_to_date(F.col("quarter"), "yyyy-MM-dd"))


def parsed_earnings(earnings: DataFrame) -> DataFrame:
    """Distinct landed rows with a strict ISO quarter date; values still doubles."""
    return (
        earnings.where(F.col("symbol").isNotNull())
        .distinct()
        .select("symbol", earnings_quarter().alias("fiscal_quarter"), "eps_estimate", "eps_actual")
        .where(F.col("fiscal_quarter").isNotNull())
    )


def earnings_fit(rows: DataFrame) -> Column:
    return _fits(F.col("eps_estimate"), _PER_SHARE) & _fits(F.col("eps_actual"), _PER_SHARE)


def normalize_earnings(earnings: DataFrame) -> DataFrame:
    """Typed estimate rows: undated rows dropped, NaN to NULL, 4 places.

    Exact repeated rows count once; symbols with a value outside
    ``decimal(10,4)`` are left out whole.
    """
    rows = parsed_earnings(earnings)
    bad = rows.where(~earnings_fit(rows)).select("symbol").distinct()
    return _without_symbols(rows, bad).select(
        "symbol",
        "fiscal_quarter",
        to_decimal(F.col("eps_estimate"), _PER_SHARE).alias("eps_estimate"),
        to_decimal(F.col("eps_actual"), _PER_SHARE).alias("eps_actual"),
    )


# Validation of the batch.


def summarize_feeds(feeds: Feeds) -> DataFrame:
    """What a batch holds: one row per symbol, NULL included, and feed, from one pass over each feed.

    ``row_count`` and ``row_hash`` (the sum of the rows' hashes) identify the
    batch; ``too_long`` says that a profile's name or sector exceeds its
    stored length, ``misfit`` that a value does not fit its stored type.
    """
    limit = schemas.LENGTH_LIMITS

    def totals(feed: DataFrame) -> tuple[Column, Column]:
        return F.count(F.lit(1)).alias("row_count"), F.sum(F.xxhash64(*feed.columns).cast("decimal(38,0)")).alias("row_hash")

    def any_row(condition: Column, name: str) -> Column:
        return F.coalesce(F.max(condition), F.lit(False)).alias(name)

    bars, earnings = feeds.price_bars, feeds.earnings
    quarters = _judged_quarters(_statement_periods(feeds.statements, *totals(feeds.statements)))
    too_long = (F.length("company_name") > limit[("securities", "company_name")]) | (F.length("sector_name") > limit[("sectors", "sector_name")])
    found = {
        "profiles": _one_profile(feeds.profiles, *totals(feeds.profiles)).withColumn("too_long", F.coalesce(too_long, F.lit(False))),
        "price_bars": bars.groupBy("symbol").agg(*totals(bars), any_row(F.col("ts").isNotNull() & ~bars_fit(bars), "misfit")),
        "statements": quarters.groupBy("symbol").agg(
            F.sum("row_count").alias("row_count"), F.sum("row_hash").alias("row_hash"), any_row(F.col("kept") & ~aligned_fit(quarters), "misfit")
        ),
        "earnings": earnings.groupBy("symbol").agg(*totals(earnings), any_row(earnings_quarter().isNotNull() & ~earnings_fit(earnings), "misfit")),
    }
    parts = [
        part.select("symbol", F.lit(feed).alias("feed"), "row_count", "row_hash", *[F.col(c) if c in part.columns else F.lit(False).alias(c) for c in ("too_long", "misfit")])
        for feed, part in found.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def summary_violations(summary: DataFrame, securities: DataFrame) -> DataFrame:
    """The rule violations of a batch (see :func:`validate_landed_batch`) from its summary alone."""
    known = summary.where("feed = 'profiles' AND symbol IS NOT NULL").select("symbol").unionByName(securities.select(F.col("ticker").alias("symbol")))
    judged = summary.join(known.distinct().withColumn("known", F.lit(True)), "symbol", "left")
    named = F.col("symbol").isNotNull()
    rules = {
        "length": (F.length("symbol") > schemas.LENGTH_LIMITS[("securities", "ticker")]) | (named & F.col("too_long")),
        "range": named & F.col("misfit"),
        "no_security": named & F.col("known").isNull(),
        "no_symbol": ~named,
    }
    broken = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in rules.items()]))
    return judged.select("symbol", "feed", F.explode(broken).alias("rule"))


def validate_landed_batch(feeds: Feeds, securities: DataFrame) -> DataFrame:
    """Each symbol's rule violations per feed; any row here rejects the symbol.

    Rules: ``length`` (symbol over 10 characters, in every feed it appears
    in; company name over 100 or sector name over 50 after defaulting, in
    profiles), ``range`` (a value that does not fit its stored type),
    ``no_security`` (no profile and no stored ticker, in every feed it
    appears in) and ``no_symbol`` (rows whose symbol is NULL).
    """
    return summary_violations(summarize_feeds(feeds), securities)


def rejected_symbols(violations: DataFrame) -> DataFrame:
    """Distinct non-NULL symbols with at least one violation."""
    return violations.where(F.col("symbol").isNotNull()).select("symbol").distinct()


def quarantine_report(held: DataFrame, violations: DataFrame) -> DataFrame:
    """Rows held back per rejected symbol and feed, with the symbol's rules.

    ``held`` has one row per held-back landed row: ``symbol`` and ``feed``.
    """
    rules = (
        violations.where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(F.array_join(F.array_sort(F.collect_set("rule")), ",").alias("rules"))
    )
    counts = held.groupBy("symbol", "feed").agg(F.count(F.lit(1)).alias("rows_held"))
    return counts.join(rules, "symbol", "inner").select("symbol", "feed", "rows_held", "rules").orderBy(
        "symbol", "feed"
    )


def held_rows(feeds: Feeds, rejected: DataFrame) -> dict[str, DataFrame]:
    """Each feed's landed rows of rejected symbols, unchanged."""
    return {name: getattr(feeds, name).join(rejected, "symbol", "left_semi") for name in FEED_NAMES}


def accepted_feeds(feeds: Feeds, rejected: DataFrame) -> Feeds:
    """The batch without any row of a rejected symbol (NULL symbols go too)."""
    kept = {
        name: getattr(feeds, name).where(F.col("symbol").isNotNull()).join(rejected, "symbol", "left_anti")
        for name in FEED_NAMES
    }
    return Feeds(**kept)


# Revisions the first-write-wins load leaves out.


def ignored_price_revisions(bars: DataFrame, securities: DataFrame, daily_prices: DataFrame) -> DataFrame:
    """Batch bars whose stored (security_id, date) has a different close.

    Bars are first reduced to distinct (symbol, date, close), which collapses
    re-sent copies map-side before the join with the stored prices.
    """
    closes = normalize_price_bars(bars).select("symbol", "date", F.col("close").alias("batch_close")).distinct()
    ids = securities.select(F.col("ticker").alias("symbol"), "security_id", "ticker")
    stored = daily_prices.select("security_id", "date", F.col("close").alias("stored_close"))
    joined = closes.join(ids, "symbol").join(stored, ["security_id", "date"])
    differs = ~F.col("batch_close").eqNullSafe(F.col("stored_close"))
    return joined.where(differs).select(
        "ticker",
        "date",
        "batch_close",
        "stored_close",
        F.try_divide("batch_close", "stored_close").cast("double").alias("ratio"),
    )


def ignored_restatements(statements: DataFrame, securities: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Batch quarters already stored whose EPS or revenue differ (NULL-safe)."""
    aligned = align_statements(statements).select(
        "symbol", "fiscal_quarter", F.col("eps").alias("batch_eps"), F.col("revenue").alias("batch_revenue")
    )
    ids = securities.select(F.col("ticker").alias("symbol"), "security_id", "ticker")
    stored = fundamentals.select(
        "security_id", "fiscal_quarter", F.col("eps").alias("stored_eps"), F.col("revenue").alias("stored_revenue")
    )
    joined = aligned.join(ids, "symbol").join(stored, ["security_id", "fiscal_quarter"])
    differs = ~F.col("batch_eps").eqNullSafe(F.col("stored_eps")) | ~F.col("batch_revenue").eqNullSafe(
        F.col("stored_revenue")
    )
    return joined.where(differs).select(
        "ticker", "fiscal_quarter", "stored_eps", "batch_eps", "stored_revenue", "batch_revenue"
    )
