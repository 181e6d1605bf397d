"""Running (prefix) aggregates per key in a given order, split for hot keys.

``running_scan`` computes, for every row, aggregates over the rows of the same
key that come before it (or up to and including it) in ``order``. It is the
engine behind running sums, minima and maxima, count-window ranks, line
numbering and the global watermark.

Keys with no more rows than a block are scanned whole, by one window over the
key. If larger ones exist, the plan for keys K and order O is:

1. Cut O into row-balanced blocks (``blocks.plan_blocks``), for the rows of
   large keys only (``blocks.split_large_keys``).
2. Scan each ``(K, block)`` group with a window: one task per group, so a hot
   key is spread over as many tasks as it has blocks.
3. Reduce each group of a large key to one row of totals (partial aggregation
   map-side), and scan those totals per key over blocks to get the carry into
   each block.
4. Join the carry back on ``(K, block)`` and combine it with the local values.
   The large side is already partitioned on ``(K, block)`` by step 2, so only
   the small carry table moves.

Without keys, as for the watermark, the whole order is one large key.

All aggregates are monoids (sum, count, min, max, first), so the result is
exact. Min and max follow Spark's ordering, where NaN is greater than every
number; sums propagate NaN and infinities; nulls are skipped as in SQL.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.operators.blocks import BLOCK, WHOLE, BlockPlan, assign_blocks, plan_blocks, split_large_keys

KINDS = ("sum", "count", "min", "max", "first")


@dataclass(frozen=True)
class Running:
    """One running aggregate.

    ``kind`` is one of ``sum``, ``count``, ``min``, ``max`` or ``first``;
    ``column`` is a column name or expression; ``inclusive`` says whether the
    current row counts (True) or only the rows strictly before it (False).
    """

    name: str
    kind: str
    column: str | Column
    inclusive: bool = True

    def __post_init__(self) -> None:
        if self.kind not in KINDS:
            raise ValueError(f"unknown running aggregate kind {self.kind!r}; expected one of {KINDS}")

    @property
    def col(self) -> Column:
        return F.col(self.column) if isinstance(self.column, str) else self.column


def _local(agg: Running, window) -> Column:
    c = agg.col
    return {
        "sum": lambda: F.sum(c),
        "count": lambda: F.count(c),
        "min": lambda: F.min(c),
        "max": lambda: F.max(c),
        "first": lambda: F.first(c),
    }[agg.kind]().over(window)


def _total(agg: Running, order: Sequence[str]) -> Column:
    c = agg.col
    return {
        "sum": lambda: F.sum(c),
        "count": lambda: F.count(c),
        "min": lambda: F.min(c),
        "max": lambda: F.max(c),
        "first": lambda: F.min_by(c, _order_key(order)),
    }[agg.kind]()


def _order_key(order: Sequence[str]) -> Column:
    """The order as one comparable value; a single column stays a primitive so
    the aggregation can use a hash map rather than sorting."""
    return F.col(order[0]) if len(order) == 1 else F.struct(*[F.col(o) for o in order])


def _carry(agg: Running, total: Column, window) -> Column:
    return {
        "sum": lambda: F.sum(total),
        "count": lambda: F.sum(total),
        "min": lambda: F.min(total),
        "max": lambda: F.max(total),
        "first": lambda: F.first(total),
    }[agg.kind]().over(window)


def _combine(agg: Running, carry: Column, local: Column, carry_rows: Column) -> Column:
    if agg.kind == "sum":
        return F.when(carry.isNull(), local).when(local.isNull(), carry).otherwise(carry + local)
    if agg.kind == "count":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    if agg.kind == "min":
        return F.least(carry, local)
    if agg.kind == "max":
        return F.greatest(carry, local)
    return F.when(F.coalesce(carry_rows, F.lit(0)) > 0, carry).otherwise(local)


def running_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggs: Sequence[Running],
    rows_per_block: int | None = None,
    plan: BlockPlan | None = None,
    init: DataFrame | None = None,
    rows_per_key: int | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add one column per ``aggs`` entry holding its running value on each row.

    Rows with a null key are scanned together, in one task, and start from no
    state. ``order`` should identify rows uniquely within a key; its first
    column defines the blocks. ``plan`` may be passed to reuse cut points, and
    ``rows_per_key`` where no key can have more rows than that. ``tasks`` is the
    number of tasks that scan the rows; by default the session decides.

    ``init``, when given, is the state each key starts from: one row per key
    with the key columns, one column per aggregate (named as the aggregate) and
    ``_rows``, the number of rows it summarises. For large keys it is folded into
    the small carry table, never joined to their rows on the key alone. Stream jobs pass the state of earlier micro-batches;
    line numbering passes each file's offset.
    """
    if not order:
        raise ValueError("running_scan needs at least one order column")
    keys, order = list(keys), list(order)
    block_on = F.col(order[0])
    if keys:
        data = split_large_keys(df, keys, block_on, rows_per_block, plan, rows_per_key)
        whole = data is None
    else:
        if plan is None:
            plan = plan_blocks(df, block_on, rows_per_block)
        data = assign_blocks(df, block_on, plan)
        whole = plan.single and init is None
    if data is None:
        data = df
    part = [*keys, BLOCK] if BLOCK in data.columns else keys
    order_cols = [F.col(o).asc_nulls_last() for o in order]
    base = Window.partitionBy(*part).orderBy(*order_cols)
    w_in = base.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_ex = base.rowsBetween(Window.unboundedPreceding, -1)

    dealt = data.repartition(tasks, *part) if tasks and part else data
    local = dealt.select(
        "*", *[_local(a, w_in if a.inclusive else w_ex).alias(f"_l_{a.name}") for a in aggs]
    )
    if whole and init is None:
        return local.select(
            *[c for c in df.columns], *[F.col(f"_l_{a.name}").alias(a.name) for a in aggs]
        )
    if whole:
        start = init.select(*keys, *[F.col(a.name).alias(f"_c_{a.name}") for a in aggs], F.col("_rows").alias("_c_rows"))
        return _with_carry(df, local, start, part, aggs)

    # Without earlier state, keys that are whole have nothing to carry.
    carried = data if init is not None else data.where(F.col(BLOCK) != WHOLE)
    totals = carried.groupBy(*part).agg(
        *[_total(a, order).alias(f"_t_{a.name}") for a in aggs],
        F.count(F.lit(1)).alias("_t_rows"),
    )
    # One row per (key, block): a hot key contributes one row per block here.
    over_blocks = (Window.partitionBy(*keys).orderBy(BLOCK) if keys else Window.orderBy(BLOCK)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = totals.select(
        *part,
        *[_carry(a, F.col(f"_t_{a.name}"), over_blocks).alias(f"_c_{a.name}") for a in aggs],
        F.sum("_t_rows").over(over_blocks).alias("_c_rows"),
    )
    if init is not None:
        start = init.select(
            *keys,
            *[F.col(a.name).alias(f"_i_{a.name}") for a in aggs],
            F.col("_rows").alias("_i_rows"),
        )
        if keys:
            with_start = carry.join(start, on=keys, how="left")
        else:
            # A single starting row applies to every block.
            with_start = carry.withColumn("_one", F.lit(1)).join(
                start.withColumn("_one", F.lit(1)), on="_one", how="left"
            )
        carry = with_start.select(
            *part,
            *[
                _combine(a, F.col(f"_i_{a.name}"), F.col(f"_c_{a.name}"), F.col("_i_rows")).alias(f"_c_{a.name}")
                for a in aggs
            ],
            (F.coalesce(F.col("_i_rows"), F.lit(0)) + F.coalesce(F.col("_c_rows"), F.lit(0))).alias("_c_rows"),
        )
    return _with_carry(df, local, carry, part, aggs)


def _with_carry(df: DataFrame, local: DataFrame, carry: DataFrame, part: Sequence[str], aggs: Sequence[Running]) -> DataFrame:
    """The columns of ``df`` and each aggregate, its local value combined with what came before the part."""
    joined = local.join(carry, on=list(part), how="left")
    return joined.select(
        *[joined[c] for c in df.columns],
        *[
            _combine(a, F.col(f"_c_{a.name}"), F.col(f"_l_{a.name}"), F.col("_c_rows")).alias(a.name)
            for a in aggs
        ],
    )
