"""Named jobs: each takes a Spark session and a folder of tables.

These are the entry points a scheduler or an interactive session calls. Each reads the
stored tables (and, for loader jobs, the landed feeds) from ``folder`` and
returns the result as a DataFrame. Most run when the caller acts on it; the
ranked screens, the loads and the streams run Spark jobs while they are built.
The eleven screens take the ``location`` of a store to read what was loaded
there, and those that look back from a day take it as ``as_of``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from factorlens.plans import backtest, corrections, ingest, load, maintenance, reports, research, risk, screens, volatility
from factorlens.streaming import loaders
from factorlens.session import folder_key, work_dir
from factorlens.sources.store import Store, new_attempt, open_store
from factorlens.sources.tables import Feeds, Tables

AS_OF = dt.date(2026, 9, 30)
BATCH_AS_OF = dt.date(2026, 12, 31)


def _tables(spark: SparkSession, folder: str, location: str | None = None) -> Tables:
    """The tables in ``folder``, or those of the store at ``location`` after all batches it holds."""
    return open_store(spark, location, folder).tables() if location else Tables.load(spark, folder)


# Screens.


def rolling_volatility(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """20-row annualised volatility of adjusted close on every stored price row."""
    return screens.rolling_volatility(_tables(spark, folder, location))


def momentum_screen(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """12-1 month momentum at the latest month, ranked within sector and across the universe."""
    return screens.momentum_screen(_tables(spark, folder, location))


def value_screen(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """P/E and P/B from the latest price and latest reported quarter, sector ranks and P/E quintiles."""
    return screens.value_screen(_tables(spark, folder, location))


def earnings_surprise(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """EPS surprise per security and quarter, trailing four-quarter mean and five-way label."""
    return screens.earnings_surprise(_tables(spark, folder, location))


def sector_attribution(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, location: str | None = None) -> DataFrame:
    """Sector against universe returns, active and trailing 12-month returns, last 13 months."""
    return screens.sector_attribution(_tables(spark, folder, location), as_of)


def composite_factor_score(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Momentum, value and earnings ranks summed and ranked again; lower is better."""
    return screens.composite_factor_score(_tables(spark, folder, location))


def watchlist_volatility(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, location: str | None = None) -> DataFrame:
    """One year of rolling volatility for a watch list, the window restarting at the cut-off."""
    return screens.watchlist_volatility(_tables(spark, folder, location), as_of)


def band_momentum_screen(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, location: str | None = None) -> DataFrame:
    """Highest price of the last month over the highest of a band a year ago, ranked."""
    return screens.band_momentum_screen(_tables(spark, folder, location), as_of)


def bounded_value_screen(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Value screen for unrounded P/E between 0 and 100, with P/E quintiles."""
    return screens.bounded_value_screen(_tables(spark, folder, location))


def latest_surprise(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Each ticker's latest complete earnings quarter with a four-way label."""
    return screens.latest_surprise(_tables(spark, folder, location))


def sector_returns(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, location: str | None = None) -> DataFrame:
    """Sector returns compounded from floored daily returns over about 13 months."""
    return screens.sector_returns(_tables(spark, folder, location), as_of)


def sector_attribution_history(spark: SparkSession, folder: str) -> DataFrame:
    """Sector attribution for every month with prices."""
    return screens.sector_attribution_history(_tables(spark, folder))


def sector_compound_return_history(spark: SparkSession, folder: str) -> DataFrame:
    """Sector returns compounded from floored daily returns for every month."""
    return screens.sector_compound_return_history(_tables(spark, folder))


# Factor tables and report views.


def rolling_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    """20-row rolling mean, standard deviation and count of non-NULL prices."""
    return reports.rolling_price_stats(_tables(spark, folder))


def month_end_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Price on each security's last stored date of every month."""
    return reports.month_end_prices(_tables(spark, folder))


def intra_month_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Within-month return: last stored price over the first, less one."""
    return reports.intra_month_returns(_tables(spark, folder))


def daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Return of each stored price against the security's previous stored row."""
    return reports.daily_returns(_tables(spark, folder))


def compound_monthly_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly returns compounded from floored daily returns."""
    return reports.compound_monthly_returns(_tables(spark, folder))


def momentum_history(spark: SparkSession, folder: str) -> DataFrame:
    """12-1 momentum for every security and stored month."""
    return reports.momentum_history(_tables(spark, folder))


def latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Price on each security's latest stored date, even if NULL."""
    return reports.latest_prices(_tables(spark, folder))


def latest_reported_fundamentals(spark: SparkSession, folder: str) -> DataFrame:
    """Latest quarter with a reported EPS, with EPS and book value per share."""
    return reports.latest_reported_fundamentals(_tables(spark, folder))


def latest_positive_eps(spark: SparkSession, folder: str) -> DataFrame:
    """Latest quarter with a positive EPS."""
    return reports.latest_positive_eps(_tables(spark, folder))


def valuation_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """P/E and P/B before any screen's filters."""
    return reports.valuation_ratios(_tables(spark, folder))


def latest_trailing_surprise(spark: SparkSession, folder: str) -> DataFrame:
    """Mean EPS surprise over each security's latest four complete quarters."""
    return reports.latest_trailing_surprise(_tables(spark, folder))


def latest_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling volatility on each security's latest stored date."""
    return reports.latest_volatility(_tables(spark, folder))


def factor_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """One row per security with its latest volatility, momentum, valuation and surprise."""
    return reports.factor_snapshot(_tables(spark, folder))


def surprise_momentum_crosscheck(spark: SparkSession, folder: str) -> DataFrame:
    """Latest earnings surprise beside band momentum, per ticker in both."""
    return reports.surprise_momentum_crosscheck(_tables(spark, folder), AS_OF)


def sector_cumulative_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Running compounded sector return over the months every sector has."""
    return reports.sector_cumulative_returns(_tables(spark, folder), AS_OF)


def recent_cumulative_months(spark: SparkSession, folder: str) -> DataFrame:
    """The last five months of the cumulative sector returns."""
    return reports.recent_cumulative_months(_tables(spark, folder), AS_OF)


def sector_return_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Month-by-sector matrix of monthly sector returns."""
    return reports.sector_return_matrix(_tables(spark, folder), AS_OF)


def sector_heatmap_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Sector-by-month matrix over complete months, one place, half to even."""
    return reports.sector_heatmap_matrix(_tables(spark, folder), AS_OF)


def top_band_momentum(spark: SparkSession, folder: str) -> DataFrame:
    """The ten strongest names of the band momentum screen."""
    return reports.top_band_momentum(_tables(spark, folder), AS_OF)


def top_bounded_value(spark: SparkSession, folder: str) -> DataFrame:
    """The ten cheapest names of the bounded value screen."""
    return reports.top_bounded_value(_tables(spark, folder))


def top_latest_surprise(spark: SparkSession, folder: str) -> DataFrame:
    """The ten weakest latest earnings surprises."""
    return reports.top_latest_surprise(_tables(spark, folder))


# Landed batch: normalising and checking (pure, nothing written).


def _feeds(spark: SparkSession, folder: str) -> Feeds:
    return Feeds.load(spark, folder)


def normalize_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One cleaned profile per symbol with default name, sector and a market-cap tier."""
    return ingest.normalize_profiles(_feeds(spark, folder).profiles)


def normalize_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Landed bars as typed daily rows."""
    return ingest.normalize_price_bars(_feeds(spark, folder).price_bars)


def pivot_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Long statement rows pivoted to the six stored line items per symbol and period."""
    return ingest.pivot_statements(_feeds(spark, folder).statements)


def align_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly fundamentals rows built from a batch's statements."""
    return ingest.align_statements(_feeds(spark, folder).statements)


def normalize_earnings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed estimate rows with a strictly parsed quarter date."""
    return ingest.normalize_earnings(_feeds(spark, folder).earnings)


def select_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Bars of the universe; by default every stored ticker of sector 2."""
    universe = ingest.sector_tickers(_tables(spark, folder).securities, 2)
    return ingest.select_universe(_feeds(spark, folder).price_bars, universe)


def limit_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Bars within the 24-month history window before the batch date."""
    return ingest.limit_price_history(_feeds(spark, folder).price_bars, BATCH_AS_OF)


def ignored_price_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Batch bars whose stored price differs, which first-write-wins leaves out."""
    t = _tables(spark, folder)
    return ingest.ignored_price_revisions(_feeds(spark, folder).price_bars, t.securities, t.daily_prices)


def ignored_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Batch quarters whose stored EPS or revenue differs, which the load leaves out."""
    t = _tables(spark, folder)
    return ingest.ignored_restatements(_feeds(spark, folder).statements, t.securities, t.fundamentals)


def validate_landed_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's rule violations, which decide its rejection."""
    return ingest.validate_landed_batch(_feeds(spark, folder), _tables(spark, folder).securities)


def validate_stored_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every violation of the stored tables' keys, references, tiers and lengths."""
    return maintenance.validate_stored_tables(_tables(spark, folder))


# Landed batch: loading into a versioned store.


def batch_store(spark: SparkSession, folder: str, location: str | None = None) -> Store:
    """The versioned store that batches landed in ``folder`` load into.

    ``location`` is the store's own folder; name one to go on with the store
    in later sessions and with batches from other folders. A new store starts
    from the tables in ``folder``. Without a location it belongs to this run.
    """
    return open_store(spark, location or work_dir(spark, "store", folder_key(folder)), folder)


def _loaded(
    spark: SparkSession,
    folder: str,
    as_of: dt.date = BATCH_AS_OF,
    location: str | None = None,
    tickers: list[str] | None = None,
) -> tuple[Store, str]:
    store, feeds = batch_store(spark, folder, location), _feeds(spark, folder)
    if tickers is not None:
        feeds = load.only_tickers(feeds, spark.createDataFrame([(ticker,) for ticker in tickers], "ticker string"))
    batch_id = load.batch_id_for(feeds, as_of)
    load.load_market_batch(feeds, store, as_of, batch_id)
    return store, batch_id


def load_market_batch(
    spark: SparkSession,
    folder: str,
    as_of: dt.date = BATCH_AS_OF,
    location: str | None = None,
    tickers: list[str] | None = None,
) -> DataFrame:
    """Load the landed batch of the date ``as_of``, or its rows of ``tickers``, and report each symbol's outcome."""
    store, batch_id = _loaded(spark, folder, as_of, location, tickers)
    return store.read_batch("load_status", batch_id, load.STATUS_SCHEMA)


def load_new_universe(spark: SparkSession, folder: str) -> DataFrame:
    """A new store with only the universe's tickers; by default every stored ticker of sector 2."""
    universe = ingest.sector_tickers(_tables(spark, folder).securities, 2)
    root = work_dir(spark, "universe", folder_key(folder), new_attempt())
    return load.load_new_universe(_feeds(spark, folder), universe, root, BATCH_AS_OF)


def load_and_screen(spark: SparkSession, folder: str, as_of: dt.date = BATCH_AS_OF, location: str | None = None) -> DataFrame:
    """Load the landed batch, write the eleven screens of the store as loaded, and report how the composite ranking moved."""
    store = batch_store(spark, folder, location or work_dir(spark, "screened", folder_key(folder), new_attempt()))
    return maintenance.load_and_screen(_feeds(spark, folder), store, work_dir(spark, "screens", folder_key(folder), new_attempt()), as_of)


def update_stored_volatility(spark: SparkSession, folder: str, as_of: dt.date = BATCH_AS_OF, location: str | None = None) -> DataFrame:
    """Load the landed batch and bring the store's volatility table up to date; returns the rows that this changed."""
    store = batch_store(spark, folder, location or work_dir(spark, "volatility", folder_key(folder), new_attempt()))
    return volatility.load_and_update(_feeds(spark, folder), store, as_of)


def readjust_stored_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Stored adjusted closes put on the batch's split and dividend basis."""
    t, root = _tables(spark, folder), work_dir(spark, "readjusted", folder_key(folder), new_attempt())
    return corrections.readjust_stored_prices(t.daily_prices, t.securities, _feeds(spark, folder).price_bars, root)


def fill_reported_actuals(spark: SparkSession, folder: str) -> DataFrame:
    """Missing actual EPS of stored estimates filled from the batch."""
    t, root = _tables(spark, folder), work_dir(spark, "filled", folder_key(folder), new_attempt())
    return corrections.fill_reported_actuals(t.analyst_estimates, t.securities, _feeds(spark, folder).earnings, root)


def resume_interrupted_load(
    spark: SparkSession, folder: str, as_of: dt.date = BATCH_AS_OF, location: str | None = None
) -> DataFrame:
    """Finish the batch whatever a stopped run left in ``location``, and report table sizes."""
    return load.resume_interrupted_load(_feeds(spark, folder), batch_store(spark, folder, location), as_of)


def quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows held back per rejected symbol and feed."""
    store, batch_id = _loaded(spark, folder)
    return load.batch_quarantine_report(store, batch_id)


def upsert_sectors(spark: SparkSession, folder: str) -> DataFrame:
    """The sectors table after the batch: new names get new ids."""
    store, batch_id = _loaded(spark, folder)
    return store.table("sectors", upto=batch_id)


def upsert_securities(spark: SparkSession, folder: str) -> DataFrame:
    """The securities table after the batch's type-1 upsert on ticker."""
    store, batch_id = _loaded(spark, folder)
    return store.table("securities", upto=batch_id)


def load_daily_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The daily prices after the batch: only new (security, date) keys added."""
    store, batch_id = _loaded(spark, folder)
    return store.table("daily_prices", upto=batch_id)


def load_fundamentals(spark: SparkSession, folder: str) -> DataFrame:
    """The fundamentals after the batch: only new quarters added."""
    store, batch_id = _loaded(spark, folder)
    return store.table("fundamentals", upto=batch_id)


def load_analyst_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """The analyst estimates after the batch: only new quarters added."""
    store, batch_id = _loaded(spark, folder)
    return store.table("analyst_estimates", upto=batch_id)


# Maintenance.


def write_fact_layout(spark: SparkSession, folder: str) -> DataFrame:
    """The fact tables rewritten by year and sorted; rows written per year."""
    out = work_dir(spark, "layout", folder_key(folder), new_attempt())
    return maintenance.write_fact_layout(_tables(spark, folder), out)


def refresh_all_screens(spark: SparkSession, folder: str) -> DataFrame:
    """The eleven screens run on one version of the tables and written; rows per screen."""
    out = work_dir(spark, "screens", folder_key(folder), new_attempt())
    return maintenance.refresh_all_screens(_tables(spark, folder), out, AS_OF)


# Streams: each reads its feed from ``folder`` as a stream and keeps its
# progress in a checkpoint, so running the job again resumes, never repeats.


def _stream_dirs(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    base = work_dir(spark, "streams", folder_key(folder), name)
    return base + "/out", base + "/checkpoint"


def stream_load_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Bars read as a stream into daily prices, new keys only."""
    t = _tables(spark, folder)
    out, checkpoint = _stream_dirs(spark, folder, "price_bars")
    return loaders.stream_load_price_bars(spark, folder, t.securities, t.daily_prices, out, checkpoint)


def stream_load_earnings(spark: SparkSession, folder: str) -> DataFrame:
    """Earnings read as a stream into analyst estimates, new keys only."""
    t = _tables(spark, folder)
    out, checkpoint = _stream_dirs(spark, folder, "earnings")
    return loaders.stream_load_earnings(spark, folder, t.securities, t.analyst_estimates, out, checkpoint)


def stream_load_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Statements read as a stream into fundamentals, new quarters only."""
    t = _tables(spark, folder)
    out, checkpoint = _stream_dirs(spark, folder, "statements")
    return loaders.stream_load_statements(spark, folder, t.securities, t.fundamentals, out, checkpoint)


def stream_latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Live latest bar date and close per symbol from the streamed bars."""
    out, checkpoint = _stream_dirs(spark, folder, "latest_prices")
    return loaders.stream_latest_prices(spark, folder, out, checkpoint)


# Data quality and factor research.


def price_history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps of more than five weekdays between a security's stored prices."""
    return research.price_history_gaps(_tables(spark, folder))


def momentum_information_coefficient(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly rank correlation of 12-1 momentum with the next month's return."""
    return research.momentum_information_coefficient(_tables(spark, folder))


def composite_exposure_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Composite ranking spread over sectors and market-cap tiers."""
    return research.composite_exposure_by_tier(_tables(spark, folder))


def sector_rotation_signal(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 3-month sector return, its rank in the month, and the next month's return."""
    return research.sector_rotation_signal(_tables(spark, folder))


def estimate_revision_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Changes of the consensus estimate of each quarter from batch to batch."""
    snapshots = spark.read.parquet(f"{folder}/estimate_snapshots.parquet")
    return research.estimate_revision_trend(snapshots, _tables(spark, folder).securities)


def earnings_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Mean return over the month after a report, by earnings-surprise label."""
    return research.earnings_drift(_tables(spark, folder), _reports(spark, folder))


def value_trap_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Cheap stocks with a bad earnings miss and no recovery of the price."""
    return research.value_trap_screen(_tables(spark, folder))


def _reports(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/earnings_reports.parquet")


def composite_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Share of new names in the composite's best fifth, month by month."""
    return backtest.composite_turnover(_tables(spark, folder), _reports(spark, folder))


def composite_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Next month's return of each fifth of the composite, over all months."""
    return backtest.composite_backtest(_tables(spark, folder), _reports(spark, folder))


def valuation_history(spark: SparkSession, folder: str) -> DataFrame:
    """P/E and P/B on every trading date from the results published by then, and how the P/E compares with the security's past."""
    t = _tables(spark, folder)
    return research.valuation_history(t.daily_prices, t.fundamentals, _reports(spark, folder))


def allocation_selection_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """The best fifth's active return, split into sector allocation and stock selection."""
    return backtest.allocation_selection_attribution(_tables(spark, folder), _reports(spark, folder))


def factor_premia(spark: SparkSession, folder: str) -> DataFrame:
    """What each factor of the composite earns with the other two held equal."""
    return backtest.factor_premia(_tables(spark, folder), _reports(spark, folder))


def market_beta(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, market: str = risk.MARKET) -> DataFrame:
    """Each security's sensitivity to the market, and the volatility that it does not explain."""
    return risk.market_beta(_tables(spark, folder), as_of, market)


def volatility_targeted_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """All securities weighted against their volatility, beside equal weights, month by month."""
    return risk.volatility_targeted_backtest(_tables(spark, folder))
