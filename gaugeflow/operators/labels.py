"""Technician verdicts on single readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def label_verdicts(labels: DataFrame) -> DataFrame:
    """The verdict in force per reading: the latest one, ``true`` winning a tie.

    A ``max`` over ``(labeled_at, fault)`` picks the latest time and, among
    verdicts given at that time, ``true`` over ``false``; it merges map-side.
    ``n_rows`` counts every verdict row, identical repeats included.
    """
    out = labels.groupBy("seq").agg(
        F.max(F.struct("labeled_at", "fault")).alias("_latest"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return out.select("seq", "_latest.fault", "_latest.labeled_at", "n_rows")
