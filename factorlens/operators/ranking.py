"""Ranks and equal-count buckets over a whole cross-section, without one task.

``Window.orderBy`` with no ``partitionBy`` (or a ``partitionBy`` on a key that
one group dominates) moves the whole input to a single task. These helpers
compute the same ``rank``, ``row_number`` and ``ntile`` values distributedly:

1. ``repartitionByRange`` on the grouping columns and the sort order, so each
   task holds one contiguous slice of the sorted input. Equal sort keys always
   land in the same slice, so ties never straddle two tasks.
   The sliced rows are checkpointed once, so both steps below read the
   same slices even if a task is retried.
2. A per-task window computes the local rank inside each slice.
3. A tiny table of per-slice row counts (one row per task and group) gives
   each slice the number of rows of its group sorted before it; that offset is
   broadcast back. Its size is bounded by the number of shuffle partitions
   plus the number of groups, not by the data.

A hot group (say a third of all rows in one sector) is thus spread over as
many tasks as its size warrants.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorlens.operators.lineage import pin

_PART = "__slice"
_LOCAL = "__local"
_COUNT = "__count"
_OFFSET = "__offset"
_TOTAL = "__total"


def _sliced(df: DataFrame, by: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Range slices with their slice id, pinned so that the local ranks and
    the slice counts read the very same slices."""
    keys = [F.col(c).asc_nulls_first() for c in by] + list(order)
    return pin(df.repartitionByRange(*keys).withColumn(_PART, F.spark_partition_id()))


def _slice_offsets(sliced: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows of the same group in earlier slices, and the group's total."""
    counts = sliced.groupBy(_PART, *by).agg(F.count(F.lit(1)).alias(_COUNT))
    within = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    earlier = within.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        _PART,
        *by,
        F.coalesce(F.sum(_COUNT).over(earlier), F.lit(0)).alias(_OFFSET),
        F.sum(_COUNT).over(within).alias(_TOTAL),
    )


def _join_offsets(sliced: DataFrame, offsets: DataFrame, by: Sequence[str]) -> DataFrame:
    cond = [sliced[_PART] == offsets[_PART]] + [sliced[c].eqNullSafe(offsets[c]) for c in by]
    return sliced.join(F.broadcast(offsets), cond, "inner").drop(offsets[_PART]).drop(
        *[offsets[c] for c in by]
    )


def rank_over(
    df: DataFrame,
    order: Sequence[Column],
    name: str,
    by: Sequence[str] = (),
    method: str = "rank",
) -> DataFrame:
    """Add ``name``: SQL ``RANK`` (gaps after ties) or ``ROW_NUMBER`` of each row.

    ``order`` lists sort expressions with explicit NULL placement. ``by`` are
    the grouping columns (``PARTITION BY``); empty means the whole input.
    ``row_number`` needs ``order`` to be a total order to be deterministic.
    """
    if method not in ("rank", "row_number"):
        raise ValueError(f"unknown rank method {method!r}")
    sliced = _sliced(df, by, order)
    local_fn = F.rank() if method == "rank" else F.row_number()
    local = Window.partitionBy(_PART, *by).orderBy(*order)
    ranked = sliced.withColumn(_LOCAL, local_fn.over(local))
    joined = _join_offsets(ranked, _slice_offsets(sliced, by), by)
    return joined.withColumn(name, (F.col(_LOCAL) + F.col(_OFFSET)).cast("long")).drop(
        _PART, _LOCAL, _OFFSET, _TOTAL
    )


def ntile_over(
    df: DataFrame,
    order: Sequence[Column],
    name: str,
    buckets: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``name``: SQL ``NTILE(buckets)`` over a total ``order``.

    Buckets hold equal counts, and when the count does not divide evenly the
    earlier buckets take one row more, exactly as ``NTILE`` does.
    """
    sliced = _sliced(df, by, order)
    local = Window.partitionBy(_PART, *by).orderBy(*order)
    ranked = sliced.withColumn(_LOCAL, F.row_number().over(local))
    joined = _join_offsets(ranked, _slice_offsets(sliced, by), by)
    i = F.col(_LOCAL) + F.col(_OFFSET)  # 1-based position in the group
    n = F.col(_TOTAL)
    small = F.floor(n / buckets)  # rows in a short bucket
    extra = n - small * buckets  # buckets that take one more row
    big_rows = extra * (small + 1)
    bucket = F.when(i <= big_rows, F.floor((i - 1) / (small + 1)) + 1).otherwise(
        extra + F.floor((i - big_rows - 1) / small) + 1
    )
    return joined.withColumn(name, bucket.cast("long")).drop(_PART, _LOCAL, _OFFSET, _TOTAL)


def ranks_over(
    df: DataFrame,
    order: Sequence[Column],
    outputs: dict[str, Sequence[str]],
    method: str = "rank",
) -> DataFrame:
    """Several ranks of one sort order, from one set of range slices.

    ``outputs`` maps each new column to its grouping columns (empty for the
    whole input). The input is sliced on the sort order alone, so every row
    of a group in an earlier slice sorts strictly before the rows of a later
    one; each rank adds its group's rows from earlier slices, counted per
    (slice, group). That table has at most (slices x groups) rows, so use this
    for few groups (sectors); ``rank_over`` handles groups of any number.
    """
    if method not in ("rank", "row_number"):
        raise ValueError(f"unknown rank method {method!r}")
    sliced = _sliced(df, (), order)
    local_fn = F.rank() if method == "rank" else F.row_number()
    out = sliced
    for name, by in outputs.items():
        local = Window.partitionBy(_PART, *by).orderBy(*order)
        out = out.withColumn(f"{_LOCAL}_{name}", local_fn.over(local))
    for name, by in outputs.items():
        offsets = _slice_offsets(sliced, by).drop(_TOTAL).withColumnRenamed(_OFFSET, f"{_OFFSET}_{name}")
        out = _join_offsets(out, offsets, by)
        out = out.withColumn(name, (F.col(f"{_LOCAL}_{name}") + F.col(f"{_OFFSET}_{name}")).cast("long")).drop(
            f"{_LOCAL}_{name}", f"{_OFFSET}_{name}"
        )
    return out.drop(_PART)


def average_rank_over(df: DataFrame, value: str, name: str, by: Sequence[str] = ()) -> DataFrame:
    """Add ``name``: the ascending rank of ``value`` with ties taking the mean
    of their places (the ranks Spearman's correlation uses).

    Equal values always share a slice, so a tie's size is counted inside its
    slice: average rank = lowest place + (tie size - 1) / 2.
    """
    order = [F.col(value).asc()]
    sliced = _sliced(df, by, order)
    local = Window.partitionBy(_PART, *by).orderBy(*order)
    tie = Window.partitionBy(_PART, *by, value)
    ranked = sliced.withColumn(_LOCAL, F.rank().over(local)).withColumn("__tie", F.count(F.lit(1)).over(tie))
    joined = _join_offsets(ranked, _slice_offsets(sliced, by), by)
    avg = F.col(_LOCAL) + F.col(_OFFSET) + (F.col("__tie") - 1) / 2
    return joined.withColumn(name, avg.cast("double")).drop(_PART, _LOCAL, _OFFSET, _TOTAL, "__tie")
