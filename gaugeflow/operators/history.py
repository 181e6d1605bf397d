"""Compare each reading with the latest ones of its sensor.

``with_history`` gives every row the values of the rows before it, up to a
fixed number. A sensor with more rows than a block is cut by the order column;
each block then starts from the last values of the blocks before it, which a
small table carries: one short array for each sensor and block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.operators.blocks import BLOCK, WHOLE, split_large_keys
from gaugeflow.operators.forecast import usable

HISTORY = 20
FACTOR = 10.0


def _last(values: Column, n: int) -> Column:
    return F.slice(values, F.greatest(F.size(values) - F.lit(n - 1), F.lit(1)), F.lit(n))


def in_blocks(readings: DataFrame, rows_per_block: int | None = None) -> DataFrame:
    """Readings with their block; sensors with no more rows than a block have a single one."""
    cut = split_large_keys(readings, ["sensor"], F.col("seq"), rows_per_block)
    return readings.withColumn(BLOCK, F.lit(WHOLE).cast("long")) if cut is None else cut


def with_history(
    readings: DataFrame, n: int = HISTORY, earlier: DataFrame | None = None, rows_per_block: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Readings with ``history``, the up to ``n`` latest values before each in order of ``seq``; and each sensor's latest values after all.

    ``earlier`` and the second table hold ``sensor, history``. Values must not be null.
    """
    blocks = in_blocks(readings, rows_per_block)
    in_block = Window.partitionBy("sensor", BLOCK).orderBy("seq")
    local = blocks.withColumn("history", F.collect_list("value").over(in_block.rowsBetween(-n, -1)))
    is_last = F.lead("seq").over(in_block).isNull()
    ends = local.withColumn("_last", is_last).where("_last").select("sensor", BLOCK, _last(F.concat("history", F.array("value")), n).alias("end"))
    if earlier is not None:
        known = earlier.join(readings.select("sensor").distinct(), "sensor", "left_semi")
        ends = ends.unionByName(known.select("sensor", F.lit(WHOLE - 1).cast("long").alias(BLOCK), F.col("history").alias("end")))
    # Each block adds at least one value, so the n blocks before one hold all that can count.
    of_sensor = Window.partitionBy("sensor").orderBy(BLOCK)
    before = _last(F.flatten(F.collect_list("end").over(of_sensor.rowsBetween(-n, -1))), n)
    carried = ends.select("sensor", BLOCK, before.alias("_before"), "end", F.lead(BLOCK).over(of_sensor).isNull().alias("_newest"))
    latest = carried.where("_newest").select("sensor", _last(F.concat("_before", "end"), n).alias("history"))
    joined = local.join(carried.select("sensor", BLOCK, "_before"), ["sensor", BLOCK])
    history = F.when(F.size("history") < n, _last(F.concat("_before", "history"), n)).otherwise(F.col("history"))
    return joined.withColumn("history", history).drop(BLOCK, "_before"), latest


def _median(values: Column, n: int) -> Column:
    ordered = F.sort_array(values)
    return (F.get(ordered, F.lit((n - 1) // 2)) + F.get(ordered, F.lit(n // 2))) / 2


def spike_alerts(
    readings: DataFrame, n: int = HISTORY, factor: float = FACTOR, earlier: DataFrame | None = None, rows_per_block: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Readings that lie far from their sensor's recent ``level``, and the history to go on from.

    ``level`` is the median of the ``n`` values before a reading, ``spread`` the
    median of their distances from it. A reading more than ``factor`` times the
    spread away raises an alert. Readings without a finite value are left out,
    as are those with fewer than ``n`` others before them.
    """
    values = readings.select("seq", "sensor", "ts", "value").where(usable(F.col("value")))
    rows, latest = with_history(values, n, earlier, rows_per_block)

    def figures(level: Column) -> Column:
        distances = F.transform("history", lambda value: F.abs(value - level))
        return F.struct(level.alias("level"), _median(distances, n).alias("spread"))

    # The one-element array has the level computed once, not for each distance.
    found = F.get(F.transform(F.array(_median(F.col("history"), n)), figures), F.lit(0))
    full = rows.where(F.size("history") == n).withColumn("_found", found).select("seq", "sensor", "ts", "value", "_found.*")
    alerts = full.where(F.abs(F.col("value") - F.col("level")) > F.lit(factor) * F.col("spread"))
    return alerts, latest
