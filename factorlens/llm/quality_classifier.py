"""Quality classifier: gradient-boosted trees over document statistics.

The trees are grown on histograms: every statistic is cut into bins once, and
a split is chosen from the sums of gradients per bin. The grown forest is kept
as flat arrays (feature, threshold, children, value), so a block of documents
descends all trees at once with numpy indexing. Only a bounded sample of
labelled documents is used for growing; every document is scored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlens.llm.statistics import document_statistics
from factorlens.llm.texts import Words, fold_of, text_blocks

MAX_LABELLED = 20_000
HELD_OUT_FOLDS, HELD_OUT_FOLD = 4, 2
KEEP_SCORE = 0.7


@dataclass(frozen=True)
class Forest:
    """Trees of equal depth as arrays of shape (trees, nodes); node i has the children 2i + 1 and 2i + 2."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    start: float
    depth: int

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        trees, rows = np.arange(len(self.feature)), np.arange(len(x))[:, None]
        node = np.zeros((len(x), len(trees)), dtype=np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[rows, self.feature[trees, node]] > self.threshold[trees, node])
        margin = self.start + self.value[trees, node].sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def best_splits(gradient: np.ndarray, hessian: np.ndarray, penalty: float, least: float) -> tuple[np.ndarray, np.ndarray]:
    """For each node the feature and bin with the greatest gain, from sums of shape (nodes, features, bins).

    A node without a useful split sends everything left (its bin is the last).
    """
    left_g, left_h = gradient.cumsum(axis=2), hessian.cumsum(axis=2)
    all_g, all_h = left_g[:, :, -1:], left_h[:, :, -1:]

    def score(g: np.ndarray, h: np.ndarray) -> np.ndarray:
        return g * g / (h + penalty)

    gain = score(left_g, left_h) + score(all_g - left_g, all_h - left_h) - score(all_g, all_h)
    gain[(left_h < least) | (all_h - left_h < least)] = 0
    flat = gain.reshape(len(gain), -1)
    best = flat.argmax(axis=1)
    feature, cut = np.divmod(best, gain.shape[2])
    return feature, np.where(flat[np.arange(len(best)), best] > 1e-9, cut, gain.shape[2] - 1)


def grow_forest(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64, rate: float = 0.2, penalty: float = 1.0, least: float = 2.0) -> Forest:
    """Grow trees for the logistic loss. With one label only, the forest predicts its share."""
    rows, features = x.shape
    share = (y.sum() + 1) / (len(y) + 2)
    start = float(np.log(share / (1 - share)))
    edges = np.sort(np.quantile(x, np.arange(1, bins) / bins, axis=0), axis=0) if rows else np.zeros((bins - 1, features))
    binned = np.stack([np.searchsorted(edges[:, j], x[:, j], side="left") for j in range(features)], axis=1) if rows else np.zeros((0, features), int)
    cuts = np.vstack([edges, np.full(features, np.inf)])
    nodes = 2 ** (depth + 1) - 1
    feature, threshold, value = np.zeros((trees, nodes), np.int64), np.full((trees, nodes), np.inf), np.zeros((trees, nodes))
    margin, columns = np.full(rows, start), np.arange(features)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-margin))
        g, h = y - p, p * (1 - p)
        node = np.zeros(rows, dtype=np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            slot = (((node - first)[:, None] * features + columns) * bins + binned).ravel()
            sums = [np.bincount(slot, np.repeat(v, features), width * features * bins).reshape(width, features, bins) for v in (g, h)]
            f, cut = best_splits(*sums, penalty, least)
            feature[tree, first : first + width], threshold[tree, first : first + width] = f, cuts[cut, f]
            at = node - first
            node = 2 * node + 1 + (binned[np.arange(rows), f[at]] > cut[at])
        value[tree] = rate * np.bincount(node, g, nodes) / (np.bincount(node, h, nodes) + penalty)
        margin += value[tree][node]
    return Forest(feature, threshold, value, start, depth)


def statistics_matrix(texts: pa.Array) -> np.ndarray:
    return np.stack(list(document_statistics(Words(texts)).values()), axis=1).astype(np.float64)


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, most: int) -> DataFrame:
    """(text, label) of at most ``most`` labelled documents outside the held-out fold, chosen by a hash of their id.

    The ids are at most ``most`` rows, so they are sent to the documents and
    the texts of the others never move.
    """
    known = labels.where(F.col(label).isNotNull() & (fold_of(F.col("doc_id"), folds) != held_out))
    chosen = known.select("doc_id", F.col(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def fit_quality(documents: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> Forest:
    """Grow the forest from at most ``most`` labelled documents outside the held-out fold."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            x = statistics_matrix(block.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array(list(x)), block.column("label")], ["x", "label"])

    sample = labelled_sample(documents, labels, "quality", HELD_OUT_FOLDS, HELD_OUT_FOLD, most)
    rows = sorted((tuple(row.x), row.label) for row in sample.mapInArrow(measure, "x array<double>, label int").collect())
    x = np.array([row[0] for row in rows]) if rows else statistics_matrix(pa.array([""]))[:0]
    return grow_forest(x, np.array([row[1] for row in rows], dtype=np.float64))


def score_quality(documents: DataFrame, forest: Forest) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) for each row of ``documents`` (doc_id, text).

    NULL texts score as empty ones; repeated rows are scored each.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(forest.predict(statistics_matrix(block.column("text"))))], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def keep_quality(documents: DataFrame, forest: Forest, least: float = KEEP_SCORE) -> DataFrame:
    """The rows of ``documents`` that score ``least`` or more, with all their columns."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            yield block.filter(pa.array(forest.predict(statistics_matrix(block.column("text"))) >= least))

    return documents.mapInArrow(run, documents.schema)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality; a fourth of the ids is held out from learning."""
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    scored = score_quality(documents, fit_quality(documents, labels))
    held_out = fold_of(F.col("doc_id"), HELD_OUT_FOLDS) == HELD_OUT_FOLD
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
