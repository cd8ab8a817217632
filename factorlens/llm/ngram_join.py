"""Joins documents whose word n-grams have a high Jaccard similarity, by T-occurrence search.

Two sets of similarity p differ in at most a known number of elements, which
their sizes give. If all elements are dealt by hash to one part more than
that, similar sets agree in a whole part. So each document names its parts,
and only documents that have a part in common are searched. This loses no link.

Within such a group, a document asks for all others that share at least T of
its n-grams, T following from its size. Each n-gram has an inverted list of
the documents that hold it. DivideSkip sets the T - 1 longest lists aside, merges
the short ones with a heap, skips what can no longer reach T, and looks the
candidates left up in the long lists by binary search.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlens.llm import cells
from factorlens.llm.cells import cells_apart, first_cells, link_cells, members_apart, parts_of, placed_sets
from factorlens.llm.components import connected_components
from factorlens.llm.shingles import SET_KEYS, Shingles, named_groups, whole_sets
from factorlens.llm.tables import sifted, stored
from factorlens.llm.texts import STEP, mixed, text_blocks

NGRAM_WORDS = 3
SIMILAR_PERCENT = 90
CLASS_GROWTH = 1.5
FEW_CELLS = 4


@lru_cache(maxsize=4)
def size_classes(longest: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The least set size of each class, and by how many elements the similar sets of a pair in it may differ.

    A pair belongs to the class of its smaller set; the larger one is of the same class or the next.
    """
    least = [1]
    while least[-1] <= longest:
        least.append(max(int(least[-1] * CLASS_GROWTH), 100 * (least[-1] - 1) // percent + 1, least[-1] + 1))
    least.append(max(int(least[-1] * CLASS_GROWTH), least[-1] + 1))
    starts = np.array(least)
    return starts[:-1], (starts[1:] - 1) * (100 - percent) // percent


def part_names(shingles: Shingles, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The names of the parts of each text's set one after another, and how many each text has.

    A name is a hash of the part's elements. There are some parts more than a
    similar pair's differences can reach, so a set with no more empty parts than
    that need not name these: it agrees with each similar set in a part that is
    not empty. Sets so small that only equal ones are similar have no parts.
    """
    sizes = shingles.counts
    least, differing = size_classes(1 << int(sizes.max(initial=1)).bit_length(), percent)
    spare = 1 + differing // 50
    parts = np.where(differing > 0, differing + 1 + spare, 0)
    own = np.searchsorted(least, np.maximum(sizes, 1), side="right") - 1
    classes = np.stack([own, np.maximum(own - 1, 0)])
    number = parts[classes]
    number[0, sizes == 0] = 0
    number[1, (own == 0) | (percent * sizes > 100 * (least[own] - 1))] = 0
    begin = np.cumsum(number.T.ravel()).reshape(-1, 2).T - number
    total = int(number.sum())
    sums, filled = np.zeros(total, dtype=np.uint64), np.zeros(total, dtype=bool)
    element, place = mixed(shingles.hashes ^ STEP), mixed(shingles.hashes + np.uint64(1)) >> np.uint64(1)
    for k in (0, 1):
        held = number[k, shingles.row] > 0
        row = shingles.row[held]
        part = begin[k, row] + (place[held] % number[k, row].astype(np.uint64)).astype(np.int64)
        np.add.at(sums, part, element[held])
        filled[part] = True
    text = np.repeat(np.arange(len(sizes)), number.sum(axis=0))
    second = np.arange(total) >= begin[1, text]
    at = np.arange(total) - np.where(second, begin[1, text], begin[0, text])
    label = np.where(second, classes[1, text], classes[0, text]).astype(np.uint64) << np.uint64(40) | at.astype(np.uint64)
    empty = np.bincount((2 * text + second)[~filled], minlength=2 * len(sizes))
    named = filled | (empty > spare[classes].T.ravel())[2 * text + second]
    return mixed(sums + mixed(label)).astype(np.int64)[named], np.bincount(text[named], minlength=len(sizes))


class InvertedLists:
    """The documents of a group by n-gram, as sorted lists one after another."""

    def __init__(self, hashes: np.ndarray, sizes: np.ndarray):
        number, distinct = pd.factorize(hashes)
        order = np.argsort(number, kind="stable")
        self.sizes, self.distinct, self.listed = sizes, len(distinct), len(sizes)
        self.grams = np.split(number, np.cumsum(sizes)[:-1])
        self._list(number[order], np.repeat(np.arange(len(sizes)), sizes)[order])

    def _list(self, gram: np.ndarray, holders: np.ndarray) -> None:
        self.gram, self.holders = gram, holders
        self.lengths = np.bincount(gram, minlength=self.distinct)
        self.begins = np.cumsum(self.lengths) - self.lengths

    def keep(self, wanted: np.ndarray, count: int) -> None:
        """Leave only the ``count`` documents marked in ``wanted`` in the lists, once they are fewer than half of those listed."""
        if 2 * count < self.listed:
            held = wanted[self.holders]
            self._list(self.gram[held], self.holders[held])
            self.listed = count

    def similar(self, x: int, wanted: np.ndarray, percent: int) -> np.ndarray:
        """The documents marked in ``wanted`` whose similarity to ``x`` is ``percent`` or more.

        As many of the longest lists are set aside as a similar document can
        do without, so each is in one of the short lists at least.
        """
        size, grams = self.sizes[x], self.grams[x]
        aside = -(-percent * size // 100) - 1  # one less than the smallest overlap with any partner
        grams = grams[np.argsort(self.lengths[grams], kind="stable")]
        lists = [self.holders[a : a + n] for a, n in zip(self.begins[grams].tolist(), self.lengths[grams].tolist(), strict=True)]
        met = Counter(heapq.merge(*(own.tolist() for own in lists[: size - aside])))
        found, count = np.fromiter(met.keys(), np.int64, len(met)), np.fromiter(met.values(), np.int64, len(met))
        least = np.where(wanted[found], -(-percent * (size + self.sizes[found]) // (100 + percent)), size + 1)
        for left, own in zip(range(aside, 0, -1), lists[size - aside :], strict=True):
            possible = count + left >= least
            found, count, least = found[possible], count[possible], least[possible]
            if not len(found):
                break
            if len(own):
                count = count + (own[np.minimum(np.searchsorted(own, found), len(own) - 1)] == found)
        return found[count >= least]


def linked_documents(ids: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(id, id it was reached from) for the documents of a group that are linked to others of it.

    A document that was reached is no longer looked for, so a group of many
    near copies is found once and not once for each of them.
    """
    lists, wanted, left, found = InvertedLists(hashes, sizes), np.ones(len(ids), dtype=bool), len(ids), []
    for start in range(len(ids)):
        if not wanted[start]:
            continue
        wanted[start], left, waiting = False, left - 1, [start]
        while waiting and left:
            x = waiting.pop()
            lists.keep(wanted, left)
            reached = lists.similar(x, wanted, percent)
            wanted[reached], left = False, left - len(reached)
            waiting += reached.tolist()
            found += [(y, x) for y in reached.tolist()]
    pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
    return ids[pairs[:, 0]], ids[pairs[:, 1]]


def sketch(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """A number of its own, doc_id, the keys of the n-gram set and the names of its parts, for each row of ``documents``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            shingles = Shingles(block.column("text"), words)
            names, counts = part_names(shingles, percent)
            parts = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))).astype(np.int32)), pa.array(names))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), *shingles.set_keys(), parts], ["doc_id", *SET_KEYS, "parts"])

    found = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_shingles long, key1 long, key2 long, parts array<long>")
    return stored(found.withColumn("id", F.monotonically_increasing_id()))


def sharing_sets(sets: DataFrame) -> DataFrame:
    """(node, id, n_shingles, lead, parts) of the sets that agree in a part, one node for each combination of members; its lead is the least."""
    named = sets.select("id", "n_shingles", F.explode("parts").alias("node"))
    shared = named.groupBy("node").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"), F.min("id").alias("lead"), F.bit_xor(F.xxhash64("id")).alias("mark"))
    once = shared.where("n > 1").groupBy("n", "shingles", "lead", "mark").agg(F.min("node").alias("node"))
    once = stored(once.select("node", "lead", parts_of("n", "shingles").alias("parts")))
    return stored(sifted(named, F.col("node"), once, F.col("node")).join(once, "node"))


def clusters(members: DataFrame) -> DataFrame:
    """(node, id, parts): the ``members`` in the clusters that their common parts connect, so that each set is in one node only."""
    found = connected_components(members.select(F.col("id").alias("a"), F.col("lead").alias("b"))).withColumnRenamed("component", "node")
    sized = stored(found.join(members.select("id", "n_shingles").distinct(), "id"))
    return sized.join(stored(sized.groupBy("node").agg(parts_of("count(*)", "sum(n_shingles)").alias("parts"))), "node")


def link_similar(documents: DataFrame, words: int = NGRAM_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id for each row of ``documents`` (doc_id, text).

    Documents are linked when their sets of ``words``-word n-grams have a
    Jaccard similarity of ``percent`` in a hundred or more; A-Z count as lower
    case, and a text of fewer words is one n-gram. ``component_id`` is the
    smallest doc_id that links lead to. NULL texts and texts without words are
    linked with nothing. Repeated rows are returned as often as they came. A
    row without a doc_id is linked like any other, but gives no component its id.

    Documents are searched for within the cluster that common parts connect. A
    cluster too large for one task is cut up. The documents this leaves apart
    then meet the whole cluster, or, where they are many, those that they agree with in a part.
    """
    sketched = sketch(documents, words, percent)
    sets = sketched.where("n_shingles > 0").groupBy(*SET_KEYS).agg(F.min("id").alias("id"), F.min("doc_id").alias("doc_id"), F.first("parts").alias("parts"))
    sets = stored(sets)
    members = sharing_sets(sets)
    cut = stored(clusters(members).select("node", "id", "parts"))
    placed = first_cells(cut).select("id", F.array("cell").alias("cells"))
    wanted = sets.join(placed, "id").select("id", "doc_id", "cells", *SET_KEYS)
    whole, linker = whole_sets(documents, stored(wanted), words), partial(linked_documents, percent=percent)
    links = link_cells(placed_sets(whole), whole, linker)
    groups, large = connected_components(links), cut.where("parts > 1")
    if not large.isEmpty():
        apart, few = members_apart(large, groups), F.col("strangers") <= FEW_CELLS * cells.CELL_MEMBERS
        links = links.unionByName(link_cells(cells_apart(apart.where(few)), whole, linker))
        scattered = stored(apart.where(~few).select("id"))
        if not scattered.isEmpty():
            apart = members_apart(members.join(scattered, "id").select("node", "id", "parts"), groups)
            links = links.unionByName(link_cells(cells_apart(apart), whole, linker))
        groups = connected_components(links)
    return named_groups(sketched, sets, groups)


def linked_by_ngrams(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose three-word n-grams are nine tenths the same."""
    return link_similar(spark.read.parquet(f"{folder}/documents.parquet"))
