"""Near-duplicates by a chosen-path set similarity join.

A document is the set of its word shingles. In each of several independent
trees, documents branch at every node by the shingle that is least under a
hash seeded by the path so far, so similar sets tend to stay together. The
documents that reach the same small node are compared with each other on
their whole sets. A node that is still large, such as that of texts that share
a licence, branches on until its parts are small. The number of trees follows
from the recall wanted for pairs that are just similar enough.

Only what decides the result moves: equal sets are one member of the tree,
nodes with the same members in several trees are compared once, and a node's
links are reported as its connected groups and not as pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlens.llm import cells
from factorlens.llm.cells import cells_apart, first_cells, link_cells, members_apart, parts_of, placed_sets
from factorlens.llm.components import connected_components
from factorlens.llm.shingles import SET_KEYS, SHINGLE_WORDS, Shingles, least_shingles, named_groups, whole_sets
from factorlens.llm.tables import sifted, stored
from factorlens.llm.texts import STEP, mixed, text_blocks

SIMILAR_PERCENT = 80
DEPTH = 3
RECALL = 0.99999
FURTHER_LEVELS = 5


def trees_for(recall: float, depth: int = DEPTH, percent: int = SIMILAR_PERCENT) -> int:
    """Trees after which a pair of just the similarity ``percent`` has shared a node with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - (percent / 100) ** depth))


def sketch(documents: DataFrame, trees: int, depth: int, words: int) -> DataFrame:
    """A number of its own, doc_id, the keys of the set and the nodes reached, for each row of ``documents`` (doc_id, text)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            shingles = Shingles(block.column("text"), words)
            nodes = np.full(block.num_rows, None, dtype=object)
            nodes[shingles.filled] = list(shingles.paths(trees, depth).astype(np.int64))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), *shingles.set_keys(), pa.array(nodes, pa.list_(pa.int64()))], ["doc_id", *SET_KEYS, "nodes"])

    found = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_shingles long, key1 long, key2 long, nodes array<long>")
    return stored(found.withColumn("id", F.monotonically_increasing_id()))


def linked_groups(ids: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(id, first id of its group) for the documents of a node that are linked to others of it.

    ``hashes`` holds the sets one after another. Starting from one document,
    its overlaps with all others come from the lists of documents by shingle;
    the search goes on from those it is linked with.
    """
    n = len(ids)
    number, distinct = pd.factorize(hashes)
    own = np.repeat(np.arange(n), sizes)
    order = np.argsort(number, kind="stable")
    holders, held = own[order], np.bincount(number, minlength=len(distinct))
    first, begin = np.cumsum(held) - held, np.cumsum(sizes) - sizes
    group = np.full(n, -1)
    for start in range(n):
        if group[start] >= 0:
            continue
        group[start], waiting = start, [start]
        while waiting:
            x = waiting.pop()
            mine = number[begin[x] : begin[x] + sizes[x]]
            counts = held[mine]
            ends = np.cumsum(counts)
            shared = np.bincount(holders[np.arange(int(ends[-1])) + np.repeat(first[mine] - (ends - counts), counts)], minlength=n)
            near = np.flatnonzero((100 * shared >= percent * (sizes[x] + sizes - shared)) & (group < 0))
            group[near] = start
            waiting += near.tolist()
    others = np.flatnonzero(group != np.arange(n))
    return ids[others], ids[group[others]]


def tree_nodes(reached: DataFrame) -> DataFrame:
    """(node, id, parts) of the nodes in ``reached`` (node, id, n_shingles) with two members or more, one for each combination of members.

    Most nodes have one member only, whose rows a filter leaves out before the join.
    """
    nodes = reached.groupBy("node").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"), F.min("id").alias("lead"), F.bit_xor(F.xxhash64("id")).alias("mark"))
    once = nodes.where("n > 1").groupBy("n", "shingles", "lead", "mark").agg(F.min("node").alias("node"))
    once = stored(once.select("node", parts_of("n", "shingles").alias("parts")))
    return stored(sifted(reached, F.col("node"), once, F.col("node")).join(once, "node").select("node", "id", "parts"))


def branch(members: DataFrame, sets: DataFrame) -> DataFrame:
    """(node, id, n_shingles): the next nodes of ``members`` (node, id) by the least shingles of their ``sets``.

    Every other node branches twice. So of two documents of similarity 0.8
    that share a node, 88 in a hundred do so again at the next level, while
    the members of a node of dissimilar texts spread faster than they double.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            shingles, path = batch.column("shingles"), batch.column("node").to_numpy().astype(np.uint64)
            sizes, hashes = np.diff(shingles.offsets.to_numpy()), shingles.flatten().to_numpy().astype(np.uint64)
            for number, again in enumerate((np.ones(len(path), dtype=bool), path % np.uint64(2) == 0)):
                node = least_shingles(hashes, np.cumsum(sizes) - sizes, sizes, mixed(path + np.uint64(number) * STEP))
                found = [pa.array(node.astype(np.int64)), batch.column("id"), pa.array(sizes.astype(np.int64))]
                yield pa.RecordBatch.from_arrays(found, ["node", "id", "n_shingles"]).filter(pa.array(again))

    return members.join(sets, "id").select("node", "id", "shingles").mapInArrow(run, "node long, id long, n_shingles long")


def similar_groups(members: DataFrame, sets: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """(id, component) of the ``sets`` (id, cells, shingles) that are linked to others within the nodes ``members`` (node, id, parts).

    Large nodes are compared in parts first, which joins a group of near copies. The few members that
    this leaves apart then meet every part. Where they are many, as among texts that share
    a passage, the node branches on; what is large even at the last level is compared part against part.
    """
    linker = partial(linked_groups, percent=percent)
    links, large = link_cells(placed_sets(sets), sets, linker), members.where("parts > 1")
    if large.isEmpty():
        return connected_components(links)
    apart = members_apart(large, connected_components(links))
    links = links.unionByName(link_cells(cells_apart(apart.where(F.col("strangers") <= cells.CELL_MEMBERS)), sets, linker))
    large = apart.where(F.col("strangers") > cells.CELL_MEMBERS)
    for _ in range(FURTHER_LEVELS):
        if large.isEmpty():
            return connected_components(links)
        members = tree_nodes(stored(branch(large.select("node", "id"), sets)))
        links, large = links.unionByName(link_cells(first_cells(members), sets, linker)), members.where("parts > 1")
    apart = members_apart(large, connected_components(links))
    return connected_components(links.unionByName(link_cells(cells_apart(apart), sets, linker)))


def near_duplicate_groups(documents: DataFrame, recall: float = RECALL, depth: int = DEPTH, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for each row of ``documents`` (doc_id, text).

    Documents are linked when their sets of shingles of ``words`` words have a
    Jaccard similarity of 0.8 or more; ``component_id`` is the smallest doc_id
    that links lead to, and that document is kept. NULL texts and texts without
    words have no shingles and are linked with nothing. Repeated rows are
    returned as often as they came. A row without a doc_id is linked like any
    other, and kept only if no row of its group has one.
    """
    sketched = sketch(documents, trees_for(recall, depth), depth, words)
    filled = sketched.where("n_shingles > 0")
    sets = stored(filled.groupBy(*SET_KEYS).agg(F.min("id").alias("id"), F.min("doc_id").alias("doc_id"), F.first("nodes").alias("nodes")))
    members = tree_nodes(sets.select("id", "n_shingles", F.explode("nodes").alias("node")))
    placed = first_cells(members).groupBy("id").agg(F.collect_list("cell").alias("cells"))
    wanted = sets.join(placed, "id").select("id", "doc_id", "cells", *SET_KEYS)
    groups = similar_groups(members, whole_sets(documents, stored(wanted), words))
    return named_groups(sketched, sets, groups).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group the near-duplicates among all documents by their four-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), words=4)
