"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from factorlens.llm.tables import stored

LINKS_AT_ONCE = 1 << 18


def least_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(id, smallest id that the links lead to) for every id of the links (a, b) but the smallest ones themselves, by id."""
    ids, at = np.unique(np.concatenate((a, b)), return_inverse=True)
    x, y = at[: len(a)], at[len(a) :]
    least = np.arange(len(ids))
    while len(x):
        np.minimum.at(least, np.maximum(least[x], least[y]), np.minimum(least[x], least[y]))
        while (least[least] != least).any():
            least = least[least]
        apart = least[x] != least[y]
        x, y = x[apart], y[apart]
    others = np.flatnonzero(least != np.arange(len(ids)))
    return ids[others], ids[least[others]]


def shortened(links: DataFrame) -> DataFrame:
    """``links`` (a, b) with those that a task sees together replaced by links to the smallest id they lead to.

    Where the rows come sorted by a, each a has one link left in the task: that
    of the last one is held back until the links that follow are known.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            waiting.append(tuple(batch.column(k).to_numpy() for k in (0, 1)))
            rows += batch.num_rows
            if rows >= LINKS_AT_ONCE:
                last = waiting[-1][0][-1:]
                a, b = least_links(*map(np.concatenate, zip(*waiting, strict=True)))
                held = a == last
                yield pa.RecordBatch.from_arrays([pa.array(a[~held]), pa.array(b[~held])], ["a", "b"])
                waiting, rows = [(a[held], b[held])], 0
        if waiting:
            a, b = least_links(*map(np.concatenate, zip(*waiting, strict=True)))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return links.select("a", "b").mapInArrow(run, "a long, b long")


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b): the smallest id that can be reached.

    Each task first shortens the links it reads. Then each round moves every link
    from its smaller id to the least neighbour of that, and brings the links of each larger id
    together to shorten them again. It ends when only stars around their smallest ids are
    left, after a number of rounds that grows with the logarithm of the longest path.
    The least neighbours are written before they are joined: so the join of a hot centre's
    links reads both sides from a shuffle, and Spark can split it over many tasks.
    """
    links = links.where("a <> b")
    while True:
        links, seen = stored(shortened(links)), Observation()
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("least"), F.max("b").alias("most"))
        near = near.select("id", F.least("id", "least").alias("component"), F.expr("least < id AND most <> least").alias("open"))
        near = stored(near.observe(seen, F.count_if("open").alias("open")))
        if not seen.get["open"]:
            return near.select("id", "component")
        moved = links.join(near.select(F.col("id").alias("b"), "component"), "b").select("a", F.col("component").alias("b"))
        links = shortened(moved.repartition("a").sortWithinPartitions("a"))
