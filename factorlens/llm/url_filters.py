"""URL filters with dated lists.

A block list changes: hosts are listed, released and listed again. Whether a
page may be used depends on the list as it was when the page was fetched. The
dated entries become intervals of validity, and each capture is joined to the
intervals of its host and of the domains above it as of its own time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

HOST = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]+)"
CAPTURE = ["page_id", "url", "fetched_at"]
ACTIONS = ["release", "allow", "block"]


def host_of(url: Column) -> Column:
    """The host of a URL in lower case, without a closing dot; empty if there is none."""
    return F.lower(F.rtrim(F.regexp_extract(F.coalesce(url, F.lit("")), HOST, 1), F.lit(".")))


def domains_of(host: Column) -> Column:
    """The host and all domains above it, the host first."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def validity(entries: DataFrame) -> DataFrame:
    """(domain, spans) from dated ``entries`` (domain, action, listed_at).

    An entry holds until the next one for its domain; ``release`` ends it.
    Of several entries of one domain and time, block outdoes allow, and both
    outdo release. Entries without a domain, time or known action are left
    out. ``spans`` is as long as the history of the one domain.
    """
    rank = F.array_position(F.array(*map(F.lit, ACTIONS)), F.lower("action"))
    domain = F.lower(F.rtrim(F.trim("domain"), F.lit(".")))
    known = entries.select(domain.alias("domain"), "listed_at", rank.alias("rank")).where("domain <> '' AND listed_at IS NOT NULL AND rank > 0")
    steps = known.groupBy("domain", "listed_at").agg(F.max("rank").alias("rank"))
    until = F.lead("listed_at").over(W.partitionBy("domain").orderBy("listed_at"))
    spans = steps.withColumn("until", until).where("rank > 1").groupBy("domain")
    return spans.agg(F.collect_list(F.struct("listed_at", "until", "rank")).alias("spans"))


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """page_id, url, fetched_at, host, matched, action and kept for each capture (page_id, url, fetched_at).

    Of the entries in force when the page was fetched, that of the longest
    domain decides. A capture without one is kept, also if its URL has no
    host or its time is NULL. Each capture of a page has its own verdict;
    repeated rows of one capture are returned once. Each domain has one row of intervals, so
    a host with any share of the captures meets one row and is spread freely.
    """
    read = captures.select(*CAPTURE, host_of(F.col("url")).alias("host"))
    looked_up = read.select("*", F.explode(domains_of(F.col("host"))).alias("domain"))
    in_force = F.expr("get(filter(spans, s -> s.listed_at <= fetched_at AND (s.until IS NULL OR fetched_at < s.until)), 0).rank")
    joined = looked_up.join(validity(entries), "domain", "left").withColumn("rank", in_force)
    match = F.when(F.col("rank").isNotNull(), F.struct(F.length("domain").alias("length"), "rank", "domain"))
    best = joined.groupBy(*CAPTURE).agg(F.max("host").alias("host"), F.max(match).alias("best"))
    action = F.coalesce(*(F.when(F.col("best.rank") == i, action) for i, action in enumerate(ACTIONS, start=1)))
    return best.select(*CAPTURE, "host", F.col("best.domain").alias("matched"), action.alias("action"), (F.coalesce("best.rank", F.lit(0)) < 3).alias("kept"))
