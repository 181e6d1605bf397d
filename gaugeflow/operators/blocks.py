"""Cut an ordered table into contiguous ranges ("blocks") of about equal row count.

Running aggregates in arrival order are prefix scans. A scan partitioned by
sensor alone sends a hot sensor (a tenth or a third of all rows) to a single
task. Cutting the order column into blocks lets every ``(key, block)`` group
be scanned in its own task; the blocks are then stitched together with a
small per-block carry (see ``running``). Only keys with more rows than a block
are cut (``split_large_keys``); all others stay whole and need no carry.

Block boundaries are approximate quantiles of the order column, so every block
holds about ``rows_per_block`` rows whatever the density of the column. They
are computed once, on the driver, as a list whose length is bounded by
``rows / rows_per_block``; rows are assigned by binary search on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.session import materialize_small

# Rows per block. A block is scanned in one task, so it must fit comfortably in
# a task's memory even when a single key owns a third of it.
DEFAULT_ROWS_PER_BLOCK = 4_000_000

BLOCK = "_block"
# Block of the keys that aren't cut.
WHOLE = -1


# Session setting that overrides DEFAULT_ROWS_PER_BLOCK for every scan.
ROWS_PER_BLOCK_CONF = "gaugeflow.rowsPerBlock"


def resolve_rows_per_block(df: DataFrame, rows_per_block: int | None) -> int:
    """``rows_per_block``, else the session setting, else the default."""
    if rows_per_block is None:
        rows_per_block = int(df.sparkSession.conf.get(ROWS_PER_BLOCK_CONF, str(DEFAULT_ROWS_PER_BLOCK)))
    if rows_per_block < 1:
        raise ValueError("rows_per_block must be positive")
    return rows_per_block


@dataclass(frozen=True)
class BlockPlan:
    """Cut points of the order column, and whether any order value is null."""

    cuts: tuple[float, ...]
    has_nulls: bool

    @property
    def single(self) -> bool:
        """True when every row falls in block 0, so no carry between blocks is needed."""
        return not self.cuts and not self.has_nulls


def plan_blocks(
    df: DataFrame,
    order: Column,
    rows_per_block: int | None = None,
) -> BlockPlan:
    """Sorted, distinct cut points splitting ``order`` into row-balanced ranges.

    Needs one counting pass; a second, sketch-based pass runs only when the
    table is larger than one block.
    """
    rows_per_block = resolve_rows_per_block(df, rows_per_block)
    probe = df.select(order.cast("double").alias("_o"))
    counts = probe.agg(F.count(F.lit(1)).alias("rows"), F.count("_o").alias("filled")).first()
    n_rows, n_filled = int(counts["rows"]), int(counts["filled"])
    has_nulls = n_filled < n_rows
    n_blocks = math.ceil(n_filled / rows_per_block)
    if n_blocks <= 1:
        return BlockPlan((), has_nulls)
    probabilities = [i / n_blocks for i in range(1, n_blocks)]
    relative_error = min(0.01, 0.25 / n_blocks)
    cuts = probe.approxQuantile("_o", probabilities, relative_error)
    return BlockPlan(tuple(sorted({c for c in cuts if c is not None and not math.isnan(c)})), has_nulls)


def dense_plan(n_rows: int, rows_per_block: int, may_have_nulls: bool = False) -> BlockPlan:
    """Cut points for an order column known to hold 0 .. n_rows-1 (such as line
    positions), found without a pass over the data."""
    cuts = tuple(float(k * rows_per_block) for k in range(1, -(-n_rows // rows_per_block)))
    return BlockPlan(cuts, may_have_nulls)


def assign_blocks(
    df: DataFrame,
    order: Column,
    plan: BlockPlan,
    block_col: str = BLOCK,
) -> DataFrame:
    """Add ``block_col``: the index of the range of ``plan.cuts`` that holds ``order``.

    Equal ``order`` values always share a block, so ordering by
    ``(block, order, ...)`` is the same as ordering by ``(order, ...)``.
    Null orders go to a block after all others.
    """
    last = len(plan.cuts) + 1
    if not plan.cuts:
        block = F.when(order.isNull(), F.lit(last)).otherwise(F.lit(0))
        return df.withColumn(block_col, block.cast("long"))
    splits = [-math.inf, *plan.cuts, math.inf]
    tmp_in, tmp_out = f"{block_col}_in", f"{block_col}_out"
    bucketed = Bucketizer(
        splits=splits, inputCol=tmp_in, outputCol=tmp_out, handleInvalid="keep"
    ).transform(df.withColumn(tmp_in, order.cast("double")))
    block = F.when(F.col(tmp_in).isNull(), F.lit(last)).otherwise(F.col(tmp_out))
    return bucketed.withColumn(block_col, block.cast("long")).drop(tmp_in, tmp_out)


def split_large_keys(
    df: DataFrame,
    keys: Sequence[str],
    order: Column,
    rows_per_block: int | None = None,
    plan: BlockPlan | None = None,
    rows_per_key: int | None = None,
) -> DataFrame | None:
    """Add the block of each row, where only keys with more rows than a block are cut; None if there are none.

    Rows of other keys, and of null keys, are in the block ``WHOLE``.
    ``rows_per_key`` is a bound on a key's rows, where one is known. There are
    at most ``rows / rows_per_block`` large keys, so their list can go to all tasks.
    """
    limit = resolve_rows_per_block(df, rows_per_block)
    if rows_per_key is not None and rows_per_key <= limit:
        return None
    if plan.single if plan is not None else df.count() <= limit:
        return None
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_key_rows"))
    large = materialize_small(counts.where(F.col("_key_rows") > limit).select(*keys, F.lit(True).alias("_large")))
    if large.isEmpty():
        return None
    cut = assign_blocks(df, order, plan or plan_blocks(df, order, rows_per_block))
    marked = cut.join(F.broadcast(large), on=list(keys), how="left")
    return marked.withColumn(BLOCK, F.when(F.col("_large"), F.col(BLOCK)).otherwise(F.lit(WHOLE))).drop("_large")
