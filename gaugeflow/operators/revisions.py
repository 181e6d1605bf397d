"""Hourly figures per sensor with every version that late readings made of them.

Readings come in loads, one for each hour of arrival. The store keeps what each
load adds to each window, and versions are running totals over the loads. So
adding a load reads nothing that is stored, loads may be added in any order, and
one that comes again replaces itself.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow.functions.windows import tumbling_start

LOAD_SECONDS = 3600


def load_figures(readings: DataFrame, window: int = 3600) -> DataFrame:
    """What each load adds to each sensor's windows: ``load`` (epoch seconds), counts, sum, least and greatest value."""
    load = tumbling_start(F.unix_seconds("arrival_time"), LOAD_SECONDS).cast("long")
    start = tumbling_start(F.col("ts"), window).cast("long")
    return readings.groupBy("sensor", start.alias("window_start"), load.alias("load")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("value").alias("n_values"),
        F.sum("value").alias("total"), F.min("value").alias("least"), F.max("value").alias("greatest"),
    )


def add_loads(figures: DataFrame, path: str) -> None:
    """Add loads to the store at ``path``; those that it already has are replaced."""
    by_load = figures.repartition("load", F.pmod(F.xxhash64("sensor"), F.lit(16)))
    by_load.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load").parquet(path)


def stored_loads(spark: SparkSession, path: str) -> DataFrame | None:
    """All loads of the store, or None if there is no store yet."""
    try:
        return spark.read.parquet(path).withColumn("load", F.col("load").cast("long"))
    except AnalysisException:
        return None


def versions(figures: DataFrame) -> DataFrame:
    """One row per window and load that brought it readings: the figures as known from ``load`` until ``superseded``.

    A window has no more rows here than there are loads, however many readings it has.
    """
    loads = Window.partitionBy("sensor", "window_start").orderBy("load")
    so_far = loads.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return figures.select(
        "sensor", "window_start",
        F.timestamp_seconds("load").alias("load"),
        F.timestamp_seconds(F.lead("load").over(loads)).alias("superseded"),
        F.sum("n_rows").over(so_far).alias("n_rows"),
        F.min("least").over(so_far).alias("min_value"),
        F.max("greatest").over(so_far).alias("max_value"),
        F.try_divide(F.sum("total").over(so_far), F.sum("n_values").over(so_far)).alias("mean_value"),
    )


def known_after(history: DataFrame, load: datetime) -> DataFrame:
    """The figures of ``history`` as they were known after ``load``, one row per window."""
    moment = F.lit(load)
    return history.where((F.col("load") <= moment) & (F.col("superseded").isNull() | (F.col("superseded") > moment)))
