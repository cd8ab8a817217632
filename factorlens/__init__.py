"""factorlens: equity factor analytics on Spark DataFrames.

Loads landed vendor batches (profiles, daily bars, quarterly statements and
earnings) into five stored tables, and computes factor screens over them:
rolling volatility, momentum, valuation ratios, earnings surprise, sector
return attribution and a composite factor rank.
"""
