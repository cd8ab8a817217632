"""Scalar column functions.

Conventions that matter for exact results:

* Ratios use ``try_divide`` so a zero divisor gives NULL rather than an
  error under ANSI mode.
* Rounding is half away from zero (``F.round``). Screens keep decimals exact
  and round the decimal, then cast to double last.
* NaN never reaches a stored table: ``nan_to_null`` maps it to NULL.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(a: ColumnOrName, b: ColumnOrName) -> Column:
    """``a / b`` with NULL for a NULL operand or a zero divisor."""
    return F.try_divide(_col(a), _col(b))


def ratio(a: ColumnOrName, b: ColumnOrName) -> Column:
    """``a / b - 1`` with NULL for a NULL operand or a zero divisor."""
    return safe_ratio(a, b) - F.lit(1)


def half_up(c: ColumnOrName, places: int) -> Column:
    """Round half away from zero to ``places`` decimals."""
    return F.round(_col(c), places)


def to_double(c: ColumnOrName) -> Column:
    return _col(c).cast("double")


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN becomes NULL; every other value, NULL included, is kept."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def market_cap_tier(cap: ColumnOrName) -> Column:
    """Tier of a market capitalisation in currency units.

    NULL stays NULL; 1e10 or more is ``large``; 2e9 or more is ``mid``; all
    else is ``small``, including zero, negative caps and NaN. NaN is tested
    first because Spark orders NaN above every number.
    """
    cap = _col(cap)
    return (
        F.when(cap.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(cap), F.lit("small"))
        .when(cap >= F.lit(1e10), F.lit("large"))
        .when(cap >= F.lit(2e9), F.lit("mid"))
        .otherwise(F.lit("small"))
    )


def month_start(d: ColumnOrName) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(d), "month")


def months_before(as_of: str | dt.date | Column, months: int) -> Column:
    """``as_of`` less ``months`` calendar months, clamped to the month's end."""
    base = as_of if isinstance(as_of, Column) else F.lit(str(as_of)).cast("date")
    return F.add_months(base, -months)


def surprise_label_five(pct: ColumnOrName) -> Column:
    """Five-way label of a surprise percent already rounded to 2 places.

    > 5 large beat; > 0 beat; = 0 in-line; > -5 miss; otherwise, NULL
    included, large miss. A NULL comparison falls through every branch.
    """
    pct = _col(pct)
    return (
        F.when(pct > 5, "large beat")
        .when(pct > 0, "beat")
        .when(pct == 0, "in-line")
        .when(pct > -5, "miss")
        .otherwise("large miss")
    )


def surprise_label_four(fraction: ColumnOrName) -> Column:
    """Four-way label of an unrounded surprise fraction.

    > 0.05 large beat; > 0 beat; > -0.05 miss (exactly 0 is a miss);
    otherwise large miss.
    """
    fraction = _col(fraction)
    return (
        F.when(fraction > F.lit(Decimal("0.05")), "large beat")
        .when(fraction > 0, "beat")
        .when(fraction > F.lit(Decimal("-0.05")), "miss")
        .otherwise("large miss")
    )


def book_value_per_share(equity: ColumnOrName, shares: ColumnOrName) -> Column:
    """Equity over shares; NULL when either is NULL or zero. Negative equity is kept."""
    equity, shares = _col(equity), _col(shares)
    return F.when((equity != 0) & (shares != 0), F.try_divide(equity, shares))
