"""Finding links inside groups of sets, however large a group is.

A candidate group is a *node* with its members. Small nodes are one *cell*, which
one task compares. A large node is cut into parts that are compared each on
its own; then whatever the links found so far leave apart meets every part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlens.llm.tables import stored

CELL_MEMBERS = 1000
CELL_SHINGLES = 1_000_000

# Takes the ids, the sets one after another and their sizes; gives two columns of linked ids.
Linker = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def parts_of(members: str, shingles: str) -> Column:
    """The number of parts in which a node of so many members and shingles is compared."""
    return F.expr(f"int({members} div {CELL_MEMBERS} + {shingles} div {CELL_SHINGLES}) + 1")


def first_cells(members: DataFrame) -> DataFrame:
    """(cell, id): each member of ``members`` (node, id, parts) in one part of its node."""
    return members.select(F.xxhash64("node", F.pmod(F.xxhash64("id", "node"), F.col("parts"))).alias("cell"), "id")


def placed_sets(sets: DataFrame) -> DataFrame:
    """(cell, id, shingles): each of ``sets`` (id, cells, shingles) in all its first cells, without a join that moves the shingles once more."""
    return sets.select(F.explode("cells").alias("cell"), "id", "shingles")


def members_apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The ``members`` of nodes that ``groups`` (id, component) leaves apart, with the node's largest group and the number outside it.

    Nodes within one group have nothing left to find.
    """
    placed = stored(members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id")))
    sizes = placed.groupBy("node", "component").count()
    largest = sizes.groupBy("node").agg(F.max(F.struct("count", "component")).alias("main"), F.sum("count").alias("n"))
    apart = stored(largest.where("n > main.count").selectExpr("node", "main.component AS main", "n - main.count AS strangers"))
    return stored(placed.join(apart, "node"))


def cells_apart(apart: DataFrame) -> DataFrame:
    """(cell, id) that bring together the different groups of each node in ``apart``, as ``members_apart`` gives them.

    The members outside a node's largest group meet every part of the node, so
    no pair of different groups is left out.
    """
    placed = apart.withColumn("rows", F.expr(f"int(strangers div {CELL_MEMBERS}) + 1"))

    def part(of: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(of)).cast("int") + 1

    def every(of: str) -> Column:
        return F.explode(F.sequence(F.lit(1), F.col(of)))

    met = placed.select("node", "id", every("rows").alias("i"), part("parts").alias("j"))
    strangers = placed.where("component <> main").select("node", "id", part("rows").alias("i"), every("parts").alias("j"))
    return met.unionByName(strangers).distinct().select(F.xxhash64("node", "i", "j").alias("cell"), "id")


def link_cells(cells: DataFrame, sets: DataFrame, linker: Linker) -> DataFrame:
    """Links (a, b) that ``linker`` finds within each cell of ``cells`` (cell, id), with ``sets`` (id, shingles).

    ``cells`` may have the shingles already, as ``placed_sets`` gives them.
    """

    def links(waiting: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(waiting)
        cell, ids = rows.column("cell").to_numpy(), rows.column("id").to_numpy()
        shingles = rows.column("shingles").combine_chunks()
        sizes, hashes = np.diff(shingles.offsets.to_numpy()), shingles.flatten().to_numpy()
        ends = np.concatenate(([0], np.cumsum(sizes)))
        cuts = [0, *(np.flatnonzero(np.diff(cell)) + 1).tolist(), len(cell)]
        found = [linker(ids[a:b], hashes[ends[a] : ends[b]], sizes[a:b]) for a, b in zip(cuts, cuts[1:], strict=False) if b - a > 1]
        columns = [np.concatenate([np.zeros(0, np.int64), *(pair[k] for pair in found)]) for k in (0, 1)]
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["a", "b"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []  # rows of the last cell seen, which the next batch may go on with
        for batch in batches:
            if not batch.num_rows:
                continue
            cell = batch.column("cell").to_numpy()
            last = int(np.searchsorted(cell, cell[-1]))
            if waiting and (last or waiting[-1].column("cell")[0].as_py() != cell[0]):
                yield links([*waiting, batch.slice(0, last)])
                waiting = []
            elif last:
                yield links([batch.slice(0, last)])
            waiting.append(batch.slice(last))
        if waiting:
            yield links(waiting)

    placed = cells if "shingles" in cells.columns else cells.join(sets, "id")
    return stored(placed.select("cell", "id", "shingles").repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a long, b long"))
