"""Reusable DataFrame operators: per-security time series, distributed ranks,
dimension lookups and result reshaping."""
