"""Sets of word shingles of whole texts, and minwise paths through them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlens.llm.tables import sifted, stored
from factorlens.llm.texts import BLOCK_BYTES, IS_BLANK, STEP, Words, beginnings, mixed, text_blocks, text_bytes, text_parts

SHINGLE_WORDS = 5
SET_KEYS = ["n_shingles", "key1", "key2"]


def shingle_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as 64-bit hashes, and the row of each."""
    words = Words(texts)
    prefix, _, ends = beginnings(words)
    hashes = prefix[ends - 1]
    first = np.cumsum(words.counts) - words.counts
    place = np.arange(len(hashes)) - first[words.row] if len(hashes) else first[:0]
    left = words.counts[words.row] - place
    at = np.flatnonzero((left >= size) | (place == 0))
    found = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        there = left[at] > k
        found = mixed(found + np.where(there, hashes[np.minimum(at + k, max(len(hashes) - 1, 0))], np.uint64(k)))
    row = words.row[at]
    new = ~pd.Series(found + mixed(row.astype(np.uint64) + np.uint64(1))).duplicated().to_numpy()
    return found[new], row[new]


def least_shingles(hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, path: np.ndarray) -> np.ndarray:
    """The next node of each set: its path so far and the shingle that is least under a hash seeded by the path."""
    if not len(starts):
        return path
    seeded = (hashes ^ np.repeat(path, sizes)) * STEP
    return mixed(np.minimum.reduceat(seeded ^ (seeded >> np.uint64(32)), starts) + path)


class Shingles:
    """The distinct shingles of each text of a block.

    Words are taken with A-Z in lower case. A text of fewer words than a
    shingle has is one shingle of them all; one without words has none. Only
    the last text may be longer than a block; its shingles are gathered from
    its parts.
    """

    def __init__(self, texts: pa.Array, size: int = SHINGLE_WORDS):
        data, offsets = text_bytes(texts[-1:])
        short = len(texts) - int(offsets[-1] > BLOCK_BYTES)
        self.hashes, self.row = shingle_hashes(texts[:short], size)
        if short < len(texts):
            parts = text_parts(data, IS_BLANK, size - 1)
            long = np.unique(np.concatenate([shingle_hashes(pa.array([part.tobytes()], pa.large_binary()), size)[0] for part in parts]))
            self.hashes = np.concatenate((self.hashes, long))
            self.row = np.concatenate((self.row, np.full(len(long), short)))
        self.counts = np.bincount(self.row, minlength=len(texts))
        self.filled = np.flatnonzero(self.counts)
        self.starts = (np.cumsum(self.counts) - self.counts)[self.filled]

    def fold(self, function: np.ufunc, values: np.ndarray) -> np.ndarray:
        """``function`` over the values of each text's shingles, for texts that have some."""
        return function.reduceat(values, self.starts) if len(self.starts) else values[:0]

    def set_keys(self) -> list[pa.Array]:
        """The size of each text's set and two hashes of it, 0 for an empty set."""
        keys = np.zeros((3, len(self.counts)), dtype=np.int64)
        keys[0] = self.counts
        keys[1, self.filled] = self.fold(np.add, mixed(self.hashes + STEP)).astype(np.int64)
        keys[2, self.filled] = self.fold(np.bitwise_xor, mixed(self.hashes * STEP)).astype(np.int64)
        return list(map(pa.array, keys))

    def step(self, path: np.ndarray) -> np.ndarray:
        """Follow each text's path to its next node: the shingle that is least under a hash seeded by the path."""
        return least_shingles(self.hashes, self.starts, self.counts[self.filled], path)

    def paths(self, trees: int, depth: int) -> np.ndarray:
        """The node that each text with shingles reaches in each tree, as columns."""
        found = np.zeros((len(self.filled), trees), dtype=np.uint64)
        for tree in range(trees):
            path = np.full(len(self.filled), mixed(np.array([tree + 1], dtype=np.uint64))[0])
            for _ in range(depth):
                path = self.step(path)
            found[:, tree] = path
        return found


def whole_sets(documents: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(id, cells, shingles) of the sets in ``wanted`` (id, doc_id, cells and the set's keys), from the ``documents`` that hold them.

    A set is told by its keys and not by its document, whose id may be NULL or shared.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            shingles = Shingles(block.column("text"), words)
            offsets = np.concatenate(([0], np.cumsum(shingles.counts))).astype(np.int32)
            sets = pa.ListArray.from_arrays(pa.array(offsets), pa.array(shingles.hashes.astype(np.int64)))
            yield pa.RecordBatch.from_arrays([*shingles.set_keys(), sets], [*SET_KEYS, "shingles"])

    def known(column: str = "doc_id"):
        return F.coalesce(F.col(column).cast("long"), F.lit(-1))

    found = sifted(documents.select("doc_id", "text"), known(), wanted, known()).select("text").mapInArrow(run, "n_shingles long, key1 long, key2 long, shingles array<long>")
    return stored(found.join(wanted.select("id", "cells", *SET_KEYS), SET_KEYS).dropDuplicates(SET_KEYS).select("id", "cells", "shingles"))


def named_groups(rows: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id of its group, for each of ``rows`` (doc_id and the keys of its set).

    ``sets`` has the id and the smallest doc_id of each set, ``groups`` the
    component of the linked ones. What is joined by a set's keys is written
    before, so that Spark can split a set that very many rows share.
    """
    placed = sets.select("id", "doc_id", *SET_KEYS).join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    least = stored(placed.groupBy("component").agg(F.min("doc_id").alias("component_id")))
    named = stored(placed.join(least, "component").select(*SET_KEYS, "component_id"))
    found = rows.select("doc_id", *SET_KEYS).join(named, SET_KEYS, "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
