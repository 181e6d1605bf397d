"""Count windows: consecutive groups of ``n`` readings per sensor in arrival order.

A reading's rank within its sensor comes from a blocked running count, so a
hot sensor is ranked by many tasks. Groups are then ordinary aggregation keys
``(sensor, group_no)`` holding at most ``n`` rows each; the sum is computed
with map-side partial aggregation. Only complete groups are emitted, as a
count window fires only when it is full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.operators.blocks import BlockPlan
from gaugeflow.operators.readings import READING_COLUMNS, fan_out
from gaugeflow.operators.running import Running, running_scan


def with_groups(
    df: DataFrame,
    n: int,
    keys: tuple[str, ...] = ("sensor",),
    order: tuple[str, ...] = ("seq",),
    rows_per_block: int | None = None,
    plan: BlockPlan | None = None,
) -> DataFrame:
    """Add ``group_no`` (rank // n) and ``pos`` (rank % n) within each key."""
    if n < 1:
        raise ValueError("count window size must be positive")
    ranked = running_scan(
        df, list(keys), list(order), [Running("_rank", "count", F.lit(1), inclusive=False)],
        rows_per_block=rows_per_block, plan=plan,
    )
    rank = F.col("_rank").cast("long")
    return ranked.withColumn("group_no", F.floor(rank / F.lit(n)).cast("long")).withColumn(
        "pos", F.pmod(rank, F.lit(n)).cast("long")
    ).drop("_rank")


def count_window_sums(
    df: DataFrame,
    n: int = 3,
    keys: tuple[str, ...] = ("sensor",),
    order: tuple[str, ...] = ("seq",),
    rows_per_block: int | None = None,
    plan: BlockPlan | None = None,
) -> DataFrame:
    """One row per complete group: keys, ``group_no``, the group's first ``ts`` and its sum."""
    grouped = with_groups(df, n, keys, order, rows_per_block, plan=plan)
    first_key = F.col(order[0]) if len(order) == 1 else F.struct(*[F.col(o) for o in order])
    sums = grouped.groupBy(*keys, "group_no").agg(
        F.min_by("ts", first_key).alias("ts"),
        F.sum("value").alias("value"),
        F.count(F.lit(1)).alias("_n"),
    )
    return sums.where(F.col("_n") == F.lit(n)).select(*keys, "group_no", "ts", "value")


def count_window_sum(readings: DataFrame, n: int = 3, rows_per_block: int | None = None) -> DataFrame:
    """Sum of each consecutive group of ``n`` readings per sensor; incomplete groups give nothing."""
    return count_window_sums(readings.select(*READING_COLUMNS), n, rows_per_block=rows_per_block)


def count_window_trace(
    readings: DataFrame, n: int = 3, rows_per_block: int | None = None, plan: BlockPlan | None = None
) -> DataFrame:
    """Each fold step of the count window: accumulator before it and the incoming reading.

    One row per reading that is not the first of its group, in complete and
    incomplete groups alike. ``acc_ts`` is the group's first timestamp and
    ``acc_value`` the sum of the group's earlier non-null values.
    """
    grouped = with_groups(readings.select(*READING_COLUMNS), n, rows_per_block=rows_per_block, plan=plan)
    folded = running_scan(
        grouped,
        ["sensor", "group_no"],
        ["seq"],
        [Running("acc_ts", "first", "ts"), Running("acc_value", "sum", "value", inclusive=False)],
        rows_per_block=rows_per_block,
        plan=plan,
        rows_per_key=n,
    )
    return folded.where(F.col("pos") > 0).select(
        "seq",
        "sensor",
        "group_no",
        "acc_ts",
        "acc_value",
        F.col("ts").alias("in_ts"),
        F.col("value").alias("in_value"),
    )


def fan_out_count_window(readings: DataFrame, n: int = 3, rows_per_block: int | None = None) -> DataFrame:
    """Count-window sums over the fanned-out rows, per resulting sensor name."""
    fanned = fan_out(readings.select(*READING_COLUMNS))
    return count_window_sums(fanned, n, order=("seq", "derived"), rows_per_block=rows_per_block)
