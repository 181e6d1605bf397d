"""Bring sensors that report at odd times onto one grid of times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.windows import tumbling_start

STEP = 60
GREATEST_AGE = 300


def grid_series(readings: DataFrame, step: int = STEP, greatest_age: int = GREATEST_AGE, key: str = "sensor") -> DataFrame:
    """Per key and grid time, the last known value and its age in seconds, if below ``greatest_age``.

    Grid times, in ``minute``, are the multiples of ``step`` in epoch seconds.
    Null values are ignored; of equal ``ts`` the greater ``seq`` counts.

    Only the last reading before each grid time can ever be shown, so the
    others fall away before the shuffle. Each of these covers the grid times up
    to the next one; a key has at most one for each step of time, however
    often it reports.
    """
    ts = F.col("ts")
    slot = (ts + F.pmod(-ts, F.lit(step))).alias("_slot")
    last = F.max(F.struct("ts", "seq", "value")).alias("_last")
    shown = readings.where(F.col("value").isNotNull()).groupBy(key, slot).agg(last)
    following = F.lead("_slot").over(Window.partitionBy(key).orderBy("_slot"))
    expires = tumbling_start(F.col("_last.ts") + F.lit(greatest_age - 1), step)
    covered = shown.withColumn("_until", F.least(expires, following - F.lit(step))).where("_slot <= _until")
    times = F.explode(F.sequence("_slot", "_until", F.lit(step).cast("long"))).alias("minute")
    return covered.select(key, times, "_last").select(
        key, "minute", F.col("_last.value").alias("value"), (F.col("minute") - F.col("_last.ts")).alias("age")
    )
