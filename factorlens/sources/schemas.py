"""Declared schemas of the stored tables and of the landed vendor feeds.

Every read goes through one of these, so a file with a drifted type fails at
the scan instead of silently changing a screen's arithmetic.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(12, 4)
AMOUNT = T.DecimalType(18, 2)
PER_SHARE = T.DecimalType(10, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SECTORS = _schema(
    ("sector_id", T.LongType()),
    ("sector_name", T.StringType()),
    ("industry", T.StringType()),
)

SECURITIES = _schema(
    ("security_id", T.LongType()),
    ("ticker", T.StringType()),
    ("company_name", T.StringType()),
    ("sector_id", T.LongType()),
    ("market_cap_tier", T.StringType()),
)

DAILY_PRICES = _schema(
    ("security_id", T.LongType()),
    ("date", T.DateType()),
    ("open", PRICE),
    ("high", PRICE),
    ("low", PRICE),
    ("close", PRICE),
    ("volume", T.LongType()),
    ("adj_close", PRICE),
)

FUNDAMENTALS = _schema(
    ("security_id", T.LongType()),
    ("fiscal_quarter", T.DateType()),
    ("revenue", AMOUNT),
    ("net_income", AMOUNT),
    ("total_assets", AMOUNT),
    ("total_equity", AMOUNT),
    ("shares_outstanding", T.LongType()),
    ("eps", PER_SHARE),
    ("book_value_per_share", PER_SHARE),
)

ANALYST_ESTIMATES = _schema(
    ("security_id", T.LongType()),
    ("fiscal_quarter", T.DateType()),
    ("eps_estimate", PER_SHARE),
    ("eps_actual", PER_SHARE),
)

PROFILES = _schema(
    ("symbol", T.StringType()),
    ("long_name", T.StringType()),
    ("sector", T.StringType()),
    ("market_cap", T.DoubleType()),
)

PRICE_BARS = _schema(
    ("symbol", T.StringType()),
    ("ts", T.TimestampNTZType()),
    ("open", T.DoubleType()),
    ("high", T.DoubleType()),
    ("low", T.DoubleType()),
    ("close", T.DoubleType()),
    ("volume", T.DoubleType()),
)

STATEMENTS = _schema(
    ("symbol", T.StringType()),
    ("statement", T.StringType()),
    ("period_end", T.DateType()),
    ("line_item", T.StringType()),
    ("value", T.DoubleType()),
)

EARNINGS = _schema(
    ("symbol", T.StringType()),
    ("quarter", T.StringType()),
    ("eps_estimate", T.DoubleType()),
    ("eps_actual", T.DoubleType()),
)

STORED = {
    "sectors": SECTORS,
    "securities": SECURITIES,
    "daily_prices": DAILY_PRICES,
    "fundamentals": FUNDAMENTALS,
    "analyst_estimates": ANALYST_ESTIMATES,
}

FEEDS = {
    "profiles": PROFILES,
    "price_bars": PRICE_BARS,
    "statements": STATEMENTS,
    "earnings": EARNINGS,
}

# Primary keys of the stored tables.
KEYS = {
    "sectors": ("sector_id",),
    "securities": ("security_id",),
    "daily_prices": ("security_id", "date"),
    "fundamentals": ("security_id", "fiscal_quarter"),
    "analyst_estimates": ("security_id", "fiscal_quarter"),
}

# Date column each fact table is laid out by.
FACT_DATE_COLUMN = {
    "daily_prices": "date",
    "fundamentals": "fiscal_quarter",
    "analyst_estimates": "fiscal_quarter",
}

# Text length limits of the stored tables, in characters.
LENGTH_LIMITS = {
    ("sectors", "sector_name"): 50,
    ("sectors", "industry"): 100,
    ("securities", "ticker"): 10,
    ("securities", "company_name"): 100,
}

TIERS = ("large", "mid", "small")
