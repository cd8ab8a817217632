"""Column functions against plain-Python definitions on random values."""

import math
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from factorlens.functions import market_cap_tier, surprise_label_five, surprise_label_four


def tier(cap):
    if cap is None:
        return None
    if math.isnan(cap):
        return "small"
    if cap >= 1e10:
        return "large"
    if cap >= 2e9:
        return "mid"
    return "small"


caps = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True), st.sampled_from([0.0, 2e9, 1e10, -1.0]))


@settings(max_examples=5, deadline=None)
@given(st.lists(caps, min_size=1, max_size=40))
def test_market_cap_tier_matches_definition(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "cap double")
    got = [r[0] for r in df.select(market_cap_tier("cap")).collect()]
    assert got == [tier(v) for v in values]


def test_labels_at_their_edges(spark):
    pcts = [5.01, 5.0, 0.01, 0.0, -0.01, -4.99, -5.0, None]
    df = spark.createDataFrame([(None if p is None else Decimal(str(p)),) for p in pcts], "p decimal(10,2)")
    five = [r[0] for r in df.select(surprise_label_five("p")).collect()]
    assert five == ["large beat", "beat", "beat", "in-line", "miss", "miss", "large miss", "large miss"]
    fractions = [0.0501, 0.05, 0.0001, 0.0, -0.0499, -0.05, None]
    df = spark.createDataFrame([(None if f is None else Decimal(str(f)),) for f in fractions], "f decimal(10,4)")
    four = [r[0] for r in df.select(surprise_label_four("f")).collect()]
    assert four == ["large beat", "beat", "beat", "miss", "miss", "large miss", "large miss"]
