"""Sessions: spans of time in which a sensor kept reporting.

Readings are first counted per second, so what follows grows with the time a
sensor reports, not with its readings. Each day of a sensor is then cut into
sessions by a task of its own, and sessions that touch across midnight are joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.windows import tumbling_start

GAP = 60
# Seconds of one sensor that one task puts in order.
CUT = 86_400


def _join_spans(spans: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Spans ``start_ts, end_ts, n_rows`` of the same keys that lie at most ``gap`` apart, joined."""
    in_order = Window.partitionBy(*keys).orderBy("start_ts")
    opens = F.col("start_ts") - F.lag("end_ts").over(in_order) > gap
    numbered = spans.withColumn("_opens", F.coalesce(opens, F.lit(True)).cast("long")).withColumn("_session", F.sum("_opens").over(in_order))
    joined = numbered.groupBy(*keys, "_session").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("n_rows").alias("n_rows")
    )
    return joined.drop("_session")


def sensor_sessions(readings: DataFrame, gap: int = GAP, key: str = "sensor") -> DataFrame:
    """Per key, its sessions and the ``silence`` in seconds up to the next one, null after the last.

    Two neighbouring readings belong to one session if at most ``gap`` seconds
    lie between them. Every reading counts, whatever its value or delay.
    """
    seconds = readings.groupBy(key, "ts").agg(F.count(F.lit(1)).alias("n_rows"))
    spans = seconds.select(key, tumbling_start(F.col("ts"), CUT).alias("_day"), F.col("ts").alias("start_ts"), F.col("ts").alias("end_ts"), "n_rows")
    sessions = _join_spans(_join_spans(spans, [key, "_day"], gap).drop("_day"), [key], gap)
    following = F.lead("start_ts").over(Window.partitionBy(key).orderBy("start_ts"))
    return sessions.select(key, "start_ts", "end_ts", "n_rows", (following - F.col("end_ts")).alias("silence"))
