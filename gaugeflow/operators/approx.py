"""Approximate summaries of readings for capacity planning and monitoring.

All three are single grouped aggregations whose buffers merge map-side, so a
hot sensor is reduced to one partial per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.windows import tumbling_start


def hot_sensors(readings: DataFrame, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Sensors holding at least ``share`` of all rows, with their row counts.

    A per-sensor count with map-side partial aggregation costs the same
    shuffle as a frequency sketch and has no error, so it meets any ``error``
    bound: every sensor at or above ``share * N`` is reported and none below.
    ``N`` (all rows, nulls and repeats included) is one count over the scan.
    """
    if not 0 < share <= 1 or error < 0:
        raise ValueError("share must be in (0, 1] and error non-negative")
    total = readings.count()
    counts = readings.groupBy("sensor").agg(F.count(F.lit(1)).alias("est_rows"))
    return counts.where(F.col("est_rows") >= F.lit(share * total))


def sensor_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per sensor: exact count of non-null, non-NaN values and their approximate p50 and p99.

    ``percentile_approx`` returns values present in the data with rank error
    at most ``n / accuracy``.
    """
    values = readings.where(F.col("value").isNotNull() & ~F.isnan("value"))
    out = values.groupBy("sensor").agg(
        F.count("value").alias("n_values"),
        F.percentile_approx("value", [0.5, 0.99], accuracy).alias("_q"),
    )
    return out.select("sensor", "n_values", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"))


def distinct_sensors_per_window(readings: DataFrame, window: int = 3600, rsd: float = 0.01) -> DataFrame:
    """Per event-time window: exact row count and HyperLogLog++ estimate of distinct sensors."""
    start = tumbling_start(F.col("ts"), window).cast("long")
    out = readings.groupBy(start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("sensor", rsd).alias("est_sensors"),
    )
    return out.select("window_start", "n_rows", F.col("est_sensors").cast("long"))
