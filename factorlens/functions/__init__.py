"""Column expressions shared by the screens and the loader.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from factorlens.functions.columns import (
    book_value_per_share,
    half_up,
    market_cap_tier,
    month_start,
    months_before,
    nan_to_null,
    ratio,
    safe_ratio,
    surprise_label_five,
    surprise_label_four,
    to_double,
)

__all__ = [
    "book_value_per_share",
    "half_up",
    "market_cap_tier",
    "month_start",
    "months_before",
    "nan_to_null",
    "ratio",
    "safe_ratio",
    "surprise_label_five",
    "surprise_label_four",
    "to_double",
]
