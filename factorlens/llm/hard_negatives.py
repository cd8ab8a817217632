"""Hard negatives for contrastive training, by exact search.

An anchor's positives are the rows of its label that are most similar to it. A
hard negative of a positive is a row of another label whose score lies in a
window below the positive's score: close enough to teach, too far to be a
mislabelled positive. The windows of one anchor overlap. Their upper limits
cut its scores into disjoint slots, every task keeps the best few rows of each
slot, and as the slots descend, the answer of a window is the first few rows
from its own slot on.

Anchors are dealt to groups and rows to stripes, so that each anchor meets
each row in one cell. A task holds the anchors of its cell and streams the
rows past them, so its memory grows neither with the anchors nor with the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlens.llm.tables import stored

GROUP_ANCHORS = 16_384
STRIPE_ROWS = 10_000_000
TILE = 1 << 22
FIRST_TILE_ROWS = 64
FOUND = pa.schema([(name, pa.int64()) for name in ("anchor_id", "slot", "score", "vec_id")])


@dataclass(frozen=True)
class Windows:
    """How many positives and negatives to take, and the window in percent of a positive's score."""

    positives: int = 5
    negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90

    def slots(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest score of each slot, from the positives' scores in descending order (NaN: no such positive)."""
        low, high = -(-self.low_percent * scores // 100), self.high_percent * scores // 100
        low[:, :-1] = np.fmax(low[:, :-1], high[:, 1:] + 1)
        return low, high


def matrix(vectors: pa.Array, width: int, scale: int, kind: type, missing: float = 0) -> np.ndarray:
    """The vectors as rows of floor(scale * x); short ones are filled up with ``missing``."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.full((len(vectors), width), missing, dtype=kind)
    row = np.repeat(np.arange(len(vectors)), sizes)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row, place] = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return out


@dataclass
class Cell:
    """The best rows found so far for each slot of a cell's anchors.

    Rows come in ascending order of vec_id, so a later row never wins a tie.
    """

    same_label: bool
    most: int
    windows: Windows
    as_matrix: Callable[[pa.Array], np.ndarray]
    anchors: list[pa.RecordBatch] = field(default_factory=list)
    last: tuple[int, int] | None = None

    def begin(self) -> None:
        anchors = pa.Table.from_batches(self.anchors).combine_chunks()
        self.ids, self.labels = anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy()
        self.vectors = self.as_matrix(anchors.column("vector").combine_chunks())
        self.low, self.high = np.full((1, len(self.ids), 1), -np.inf), np.full((1, len(self.ids), 1), np.inf)
        if not self.same_label:
            scores = matrix(anchors.column("scores").combine_chunks(), self.windows.positives, 1, np.float64, np.nan)
            self.low, self.high = (limits.T[:, :, None] for limits in self.windows.slots(scores))
        self.slot, self.score, self.row = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
        self.least = np.full(self.low.shape, -np.inf)
        self.tile = FIRST_TILE_ROWS

    def add(self, rows: pa.RecordBatch) -> None:
        """Compare a batch of rows with all anchors. Of rows with the same vec_id and label the first counts."""
        if not self.anchors:
            return
        if self.last is None:
            self.begin()
        ids, labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
        new = np.concatenate(([(ids[0], labels[0]) != self.last], (ids[1:] != ids[:-1]) | (labels[1:] != labels[:-1])))
        self.last = (ids[-1], labels[-1])
        vectors, ids, labels = self.as_matrix(rows.column("vector"))[new], ids[new], labels[new]
        at = 0
        while at < len(ids):
            part = slice(at, at + min(self.tile, max(TILE // len(self.ids), 1)))
            self.compare(vectors[part], ids[part], labels[part])
            at, self.tile = part.stop, 2 * self.tile

    def compare(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        scores = self.vectors @ vectors.T
        allowed = (self.labels[:, None] == labels) == self.same_label
        if self.same_label:
            allowed &= self.ids[:, None] != ids
        found = [np.nonzero(allowed & (scores >= low) & (scores <= high) & (scores > least)) for low, high, least in zip(self.low, self.high, self.least, strict=True)]
        slots = len(found)
        slot = np.concatenate([self.slot, *(anchor * slots + k for k, (anchor, _) in enumerate(found))])
        score = np.concatenate([self.score, *(scores[x].astype(np.float64) for x in found)])
        row = np.concatenate([self.row, *(ids[other] for _, other in found)])
        if len(slot) == len(self.slot):
            return
        order = np.lexsort((row, -score, slot))
        slot = slot[order]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        best = order[rank < self.most]
        self.slot, self.score, self.row = slot[rank < self.most], score[order][rank < self.most], row[best]
        full = np.flatnonzero(rank == self.most - 1)
        self.least[slot[full] % slots, slot[full] // slots, 0] = score[order][full]

    def result(self) -> pa.RecordBatch:
        if self.last is None:  # the cell has no anchors or no rows
            return pa.RecordBatch.from_pylist([], FOUND)
        slots = len(self.low)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (self.ids[self.slot // slots], self.slot % slots, self.score.astype(np.int64), self.row)], schema=FOUND)


def search(anchors: DataFrame, rows: DataFrame, same_label: bool, windows: Windows, width: int, scale: int, kind: type) -> DataFrame:
    """(anchor_id, slot, score, vec_id): each slot's best rows of every stripe for each of ``anchors``.

    ``anchors`` may have ``scores``, those of its positives. Positives are
    only looked for among the rows of the anchor's label.
    """
    spark = rows.sparkSession
    groups = anchors.count() // GROUP_ANCHORS + 1
    stripes = max(-(-int(spark.conf.get("spark.sql.shuffle.partitions")) // groups), rows.count() // STRIPE_ROWS + 1)
    share = F.col("label") if same_label else F.lit(0).cast("long")

    def dealt(side: DataFrame, own: str, of: int, number: int, met: str, others: int) -> DataFrame:
        place = F.pmod(F.xxhash64("vec_id"), F.lit(of)).cast("int")
        scores = F.col("scores") if "scores" in side.columns else F.lit(None).cast("array<long>")
        return side.select(share.alias("share"), place.alias(own), F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(met), F.lit(number).alias("side"), "vec_id", "label", "vector", scores.alias("scores"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, cell = None, None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("share", "anchors", "stripe", "side")], axis=1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                if a == b:
                    continue
                if current != tuple(keys[a, :3]):
                    if cell:
                        yield cell.result()
                    current = tuple(keys[a, :3])
                    cell = Cell(same_label, windows.positives if same_label else windows.negatives, windows, lambda vectors: matrix(vectors, width, scale, kind))
                part = batch.slice(a, b - a)
                if keys[a, 3]:
                    cell.add(part)
                else:
                    cell.anchors.append(part)
        if cell:
            yield cell.result()

    both = dealt(anchors, "anchors", groups, 0, "stripe", stripes).unionByName(dealt(rows, "stripe", stripes, 1, "anchors", groups))
    cells = ["share", "anchors", "stripe"]
    met = both.repartition(*cells).sortWithinPartitions(*cells, "side", "vec_id", "label", "vector")
    return met.mapInArrow(run, "anchor_id long, slot long, score long, vec_id long")


def best(found: DataFrame, most: int, *keys: str) -> DataFrame:
    """``keys`` and the ``most`` best rows of each, in order, as structs of the negative score (``down``) and vec_id."""
    rows = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("down"), "vec_id")))
    return found.groupBy(*keys).agg(F.slice(rows, 1, most).alias("best"))


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id, label and vector of the rows that have all three and only finite components."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "vector").where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").where(finite)


def mine_negatives(anchors: DataFrame, vectors: DataFrame, windows: Windows = Windows(), scale: int = 256) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id and both scores, for anchors and rows of (vec_id, label, vector).

    A score is the inner product of floor(``scale`` * x) over the components
    x; higher scores come first, then smaller ids. Rows with a NULL or
    non-finite value take no part, and a row never meets its own id. Repeated
    rows count once. A positive without negatives in its window has no row.
    """
    rows, anchors = stored(usable(vectors)), usable(anchors)
    anchors = stored(anchors.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"))
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(F.floor(x * scale), 2))
    width, most = rows.unionByName(anchors).agg(F.max(F.size("vector")), F.max(norm)).first()
    if (most or 0) >= 2**53:
        raise ValueError("scores of 2 ** 53 or more are not exact; use a smaller scale")
    exact = (width or 0, scale, np.float32 if (most or 0) < 2**24 else np.float64)  # no partial sum exceeds the greatest squared norm
    positives = stored(best(search(anchors, rows, True, windows, *exact), windows.positives, "anchor_id"))
    scored = anchors.join(positives, F.col("vec_id") == F.col("anchor_id")).select("vec_id", "label", "vector", F.transform("best", lambda x: -x.down).alias("scores"))
    slots = best(search(stored(scored), rows, False, windows, *exact), windows.negatives, "anchor_id", "slot")
    slots = slots.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("slot", "best"))).alias("slots"))
    window = positives.join(slots, "anchor_id").select("anchor_id", "slots", F.posexplode("best").alias("first", "positive"))
    onwards = F.flatten(F.transform(F.filter("slots", lambda x: x.slot >= F.col("first")), lambda x: x.best))
    inside = F.filter(F.slice(onwards, 1, windows.negatives), lambda x: -100 * x.down >= -windows.low_percent * F.col("positive.down"))
    negatives = window.select("anchor_id", "positive", F.posexplode(inside).alias("place", "negative"))
    return negatives.select(
        "anchor_id",
        F.col("positive.vec_id").alias("positive_id"),
        (F.col("place") + 1).alias("rank"),
        F.col("negative.vec_id").alias("negative_id"),
        (-F.col("positive.down")).alias("positive_score"),
        (-F.col("negative.down")).alias("negative_score"),
    )
