"""Screens, factor tables, reports, batch loading and maintenance jobs, built on the operators."""
