"""Held-out accuracy of the classifiers, and the URL filters against plain Python."""

import datetime as dt
import os
import random

import pytest

from factorlens.llm import language_id, quality_classifier, toxicity
from factorlens.llm.url_filters import filter_captures


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.mark.parametrize("scores, label, least", [(quality_classifier.quality_scores, "quality", 0.95), (toxicity.toxicity_scores, "toxic", 0.9)])
def test_held_out_labels(spark, folder, scores, label, least):
    known = spark.read.parquet(f"{folder}/labels.parquet").selectExpr("doc_id", f"{label} AS label").dropna()
    found = scores(spark, folder).where("held_out").join(known, "doc_id").collect()
    assert len(found) > 50
    assert sum(r.predicted == r.label for r in found) >= least * len(found)


def test_held_out_languages(spark, folder):
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").dropna()
    found = language_id.document_languages(spark, folder).where("held_out").join(known, "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 0.98 * len(found)


def test_url_filters_equal_brute_force(spark):
    """Made-up captures and entries with ties, repeats, pages fetched several times, missing values and dotted, upper-case hosts."""
    rng = random.Random(3)

    def day() -> dt.datetime:
        return dt.datetime(2025, 1, 1) + dt.timedelta(days=rng.randrange(12))

    hosts = ["a.example.com", "b.a.example.com", "example.com", "example.org", "EXAMPLE.org.", "com"]
    entries = [(rng.choice(hosts), rng.choice(["block", "allow", "release", "Block", "?"]), day()) for _ in range(40)] + [(None, "block", day()), ("example.com", "block", None)]
    captures = [(i % 50 or None, f"https://u@{rng.choice(hosts)}:80/x?y", day()) for i in range(200)] + [(900, None, day()), (901, "no url", day()), (902, "http://example.com", None)]
    found = filter_captures(spark.createDataFrame(captures * 2, "page_id long, url string, fetched_at timestamp"), spark.createDataFrame(entries, "domain string, action string, listed_at timestamp")).collect()
    rank = {"release": 1, "allow": 2, "block": 3}

    def verdict(url, at):
        host = url.split("@")[1].split(":")[0].lower().rstrip(".") if url and "@" in url else ("example.com" if url == "http://example.com" else "")
        labels = host.split(".")
        for i in range(len(labels)):
            domain = ".".join(labels[i:])
            past = [(t, rank[a.lower()]) for d, a, t in entries if d and t and at and a.lower() in rank and d.lower().rstrip(".") == domain and t <= at]
            if past and max(past)[1] > 1:
                return domain, max(past)[1] < 3
        return None, True

    assert {(r.page_id, r.url, r.fetched_at): (r.matched, r.kept) for r in found} == {(i, url, at): verdict(url, at) for i, url, at in captures}
    assert len(found) == len(set(captures))
