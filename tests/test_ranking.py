"""The distributed rank and ntile agree with a brute-force computation."""

import random

from pyspark.sql import functions as F

from factorlens.operators.ranking import average_rank_over, ntile_over, rank_over, ranks_over


def brute_rank(values, desc_nulls_first=True):
    def key(v):
        return (0, 0) if v is None else (1, -v)

    ordered = sorted(values, key=key)
    return {v: 1 + sum(1 for w in ordered if key(w) < key(v)) for v in values}


def sample(n, seed, hot_group=None):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        group = hot_group if hot_group is not None and i % 3 == 0 else rnd.randint(1, 5)
        value = None if rnd.random() < 0.1 else rnd.randint(0, 40)  # many ties and NULLs
        rows.append((i, group, value))
    return rows


def test_rank_matches_brute_force_with_ties_nulls_and_a_hot_group(spark):
    data = sample(600, 7, hot_group=3)
    df = spark.createDataFrame(data, "id long, grp long, v long").repartition(7)
    got = {
        r["id"]: (r["universe"], r["in_group"])
        for r in rank_over(
            rank_over(df, [F.col("v").desc_nulls_first()], "universe"),
            [F.col("v").desc_nulls_first()],
            "in_group",
            by=["grp"],
        ).collect()
    }
    universe = brute_rank([v for _, _, v in data])
    for i, g, v in data:
        in_group = brute_rank([w for _, h, w in data if h == g])
        assert got[i] == (universe[v], in_group[v])


def test_row_number_and_ntile_match_definition(spark):
    for n in (1, 4, 5, 7, 23, 101):
        data = [(i, (i * 37) % 11) for i in range(n)]
        df = spark.createDataFrame(data, "id long, v long")
        order = [F.col("v").asc(), F.col("id").asc()]
        got = {r["id"]: (r["rn"], r["q"]) for r in ntile_over(rank_over(df, order, "rn", method="row_number"), order, "q", 5).collect()}
        ordered = sorted(data, key=lambda r: (r[1], r[0]))
        small, extra = divmod(n, 5)
        expected_bucket = []
        for b in range(5):
            expected_bucket += [b + 1] * (small + (1 if b < extra else 0))
        for pos, (i, _) in enumerate(ordered):
            assert got[i] == (pos + 1, expected_bucket[pos])


def test_global_rank_moves_only_slice_counts_to_one_partition(spark):
    df = spark.range(100).withColumn("v", F.col("id") % 7)
    plan = rank_over(df, [F.col("v").desc()], "r")._jdf.queryExecution().executedPlan().toString()
    lines = [line.strip() for line in plan.splitlines()]
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only the per-slice row counts (one row per task) meet in one partition.
            assert "HashAggregate(keys=[__slice" in lines[i + 1]


def test_shared_slices_give_the_same_ranks(spark):
    data = sample(500, 11, hot_group=2)
    df = spark.createDataFrame(data, "id long, grp long, v long").repartition(5)
    order = [F.col("v").desc_nulls_first()]
    both = {r["id"]: (r["u"], r["g"]) for r in ranks_over(df, order, {"u": (), "g": ("grp",)}).collect()}
    universe = brute_rank([v for _, _, v in data])
    for i, g, v in data:
        in_group = brute_rank([w for _, h, w in data if h == g])
        assert both[i] == (universe[v], in_group[v])


def test_average_rank_matches_definition(spark):
    data = sample(400, 13, hot_group=4)
    rows = [(i, g, v) for i, g, v in data if v is not None]
    df = spark.createDataFrame(rows, "id long, grp long, v long").repartition(6)
    got = {r["id"]: r["a"] for r in average_rank_over(df, "v", "a", by=["grp"]).collect()}
    for i, g, v in rows:
        values = [w for _, h, w in rows if h == g]
        below = sum(1 for w in values if w < v)
        ties = sum(1 for w in values if w == v)
        assert got[i] == below + (ties + 1) / 2
