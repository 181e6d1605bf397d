"""Exactly-once outputs for micro-batches.

A stream that feeds several outputs writes them from ``foreachBatch``. Each
micro-batch writes its rows under ``<output>/batch_id=<id>`` with overwrite, so
a batch replayed after a restart (same id, same rows) replaces its own earlier
attempt instead of adding to it. Readers see the union of all batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.streaming import StreamingQuery

from gaugeflow.functions.formatting import reading_line

AVAILABLE_NOW = {"availableNow": True}

Writer = Callable[[DataFrame, str], None]


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def write_csv_lines(df: DataFrame, path: str) -> None:
    """Headerless ``ts,sensor,value`` text in the project's number format."""
    df.select(reading_line(F.col("ts"), F.col("sensor"), F.col("value")).alias("value")).write.mode(
        "overwrite"
    ).option("lineSep", "\n").text(path)


def write_text_lines(df: DataFrame, path: str) -> None:
    """The ``line`` column verbatim, one per text line."""
    df.select(F.col("line").alias("value")).write.mode("overwrite").option("lineSep", "\n").text(path)


def batch_path(output: str, batch_id: int) -> str:
    return f"{output.rstrip('/')}/batch_id={batch_id}"


def fan_out_batches(outputs: dict[str, tuple[Callable[[DataFrame], DataFrame], Writer]]):
    """A ``foreachBatch`` function writing each batch to several outputs.

    ``outputs`` maps an output folder to (projection of the batch, writer).
    The batch is kept in memory and disk while the outputs are written, so
    the micro-batch is computed once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for folder, (project, writer) in outputs.items():
                writer(project(kept), batch_path(folder, batch_id))
        finally:
            kept.unpersist()

    return write


def read_batches(spark: SparkSession, output: str, fmt: str = "parquet") -> DataFrame:
    """All batches written to ``output``, without the ``batch_id`` column."""
    return spark.read.format(fmt).load(output).drop("batch_id")


def start_batches(df: DataFrame, write_batch, checkpoint: str, name: str, trigger: dict | None = None) -> StreamingQuery:
    """Run ``write_batch`` on each micro-batch of ``df``; by default on all that has landed, then stop."""
    writer = df.writeStream.queryName(name).outputMode("append").option("checkpointLocation", checkpoint)
    return writer.foreachBatch(write_batch).trigger(**(trigger or AVAILABLE_NOW)).start()
