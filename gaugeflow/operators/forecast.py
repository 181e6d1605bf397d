"""Forecast each sensor's level for every hour of a day.

A sensor's level is the sum of its own base and the course of the day. The
course that all sensors share is learned from all of them; a sensor with many
readings in an hour goes by its own. Medians keep spikes and sentinels out.

All readings are reduced at once to one median for each sensor and hour of the
day. The model is fitted to that small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.session import materialize_small

HOUR, DAY = 3_600, 24
# Readings in an hour at which a sensor's own course weighs as much as the shared one.
TRUST = 30
# Times that bases and the shared course are fitted to each other.
ROUNDS = 3


def usable(value: Column) -> Column:
    """True for finite numbers."""
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))


def _median(value: str) -> Column:
    return F.percentile_approx(value, 0.5, 10_000)


def forecast_day(readings: DataFrame, cutoff: int, trust: int = TRUST) -> DataFrame:
    """``sensor, hour_start, forecast`` for the 24 hours from ``cutoff`` on, for every sensor with a usable reading before it.

    Only readings with ``ts`` before ``cutoff`` are read.
    """
    hour_of_day = F.pmod(F.floor((F.col("ts") - F.lit(cutoff)) / HOUR), F.lit(DAY)).alias("hour")
    known = readings.where((F.col("ts") < cutoff) & usable(F.col("value")))
    hours = known.groupBy("sensor", hour_of_day).agg(_median("value").alias("level"), F.count("value").alias("n"))
    hours = materialize_small(hours).withColumn("shared", F.lit(0.0))
    of_sensor = Window.partitionBy("sensor")
    weight = F.col("n") / (F.col("n") + F.lit(trust))
    for _ in range(ROUNDS):
        base = F.sum(weight * (F.col("level") - F.col("shared"))).over(of_sensor) / F.sum(weight).over(of_sensor)
        hours = hours.withColumn("base", base).withColumn("rest", F.col("level") - F.col("base"))
        # One row for each hour of the day, so it may always go to every task.
        course = hours.groupBy("hour").agg(_median("rest").alias("shared"))
        hours = hours.drop("shared").join(F.broadcast(course), "hour")
    bases = hours.groupBy("sensor").agg(F.max("base").alias("base"))
    every = bases.withColumn("hour", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(DAY - 1).cast("long")))).join(F.broadcast(course), "hour", "left")
    own = hours.select("sensor", "hour", "rest", weight.alias("weight"))
    shared = F.coalesce("shared", F.lit(0.0))
    course_of_sensor = shared + F.coalesce(F.col("weight") * (F.col("rest") - shared), F.lit(0.0))
    return every.join(own, ["sensor", "hour"], "left").select(
        "sensor", (F.lit(cutoff) + F.col("hour") * HOUR).alias("hour_start"), (F.col("base") + course_of_sensor).alias("forecast")
    )


def forecast_errors(readings: DataFrame, forecast: DataFrame, cutoff: int) -> DataFrame:
    """One row: hours with usable readings, and the mean absolute error of the forecast and of each sensor's earlier median."""
    values = readings.where(usable(F.col("value")))
    hour_start = (F.floor((F.col("ts") - F.lit(cutoff)) / HOUR) * HOUR + F.lit(cutoff)).alias("hour_start")
    later = values.where(F.col("ts") >= cutoff).groupBy("sensor", hour_start).agg(_median("value").alias("level"))
    constant = values.where(F.col("ts") < cutoff).groupBy("sensor").agg(_median("value").alias("constant"))
    return later.join(forecast, ["sensor", "hour_start"]).join(constant, "sensor").agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg(F.abs(F.col("forecast") - F.col("level"))).alias("forecast_error"),
        F.avg(F.abs(F.col("constant") - F.col("level"))).alias("constant_error"),
    )
