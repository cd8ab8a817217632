"""Cutting lineage before a plan is read several times."""

from __future__ import annotations

from pyspark.sql import DataFrame


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and read it back.

    Used on small per-security cross-sections that several ranks read in
    turn: without it every rank (and the sampling job of its range
    partitioning) would recompute the whole plan from the daily prices.
    A reliable checkpoint also survives the loss of the executors that
    computed it. Without a checkpoint folder the plan is returned as is.
    """
    if df.sparkSession.sparkContext.getCheckpointDir() is None:
        return df
    return df.checkpoint(eager=True)


def pin(df: DataFrame) -> DataFrame:
    """Fix ``df``'s rows and partitions for every later reader.

    Needed where two branches of one plan must see the same partition ids
    (``spark_partition_id`` after a range repartitioning): Spark does not
    reuse that exchange across the branches, and re-sampling the range
    bounds on input of unstable order could assign different slices. A
    reliable checkpoint fixes the slices; without a checkpoint folder the
    plan is cached, and a lost cached block is rebuilt from the same shuffle.
    """
    if df.sparkSession.sparkContext.getCheckpointDir() is None:
        return df.cache()
    return df.checkpoint(eager=True)
