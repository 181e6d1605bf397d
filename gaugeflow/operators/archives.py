"""Many small landed files packed into few large text files, and taken out again.

Files go into archives in landing order. Their places follow from their sizes
alone, so the text itself moves once, to the task that writes its archive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators.running import Running, running_scan

ARCHIVE_BYTES = 4 * 1024 * 1024
# Microseconds that sort after every landing time.
UNLANDED = 2**62


def archive_index(lines: DataFrame, files: DataFrame, size: int = ARCHIVE_BYTES) -> DataFrame:
    """Where each file lies: ``file_name, archive, start, n_bytes, n_lines``, and its ``position`` in bytes over all archives.

    A line takes its UTF-8 bytes and a line feed. An archive ends with the file
    that reaches a multiple of ``size``, so files are never split. Files that
    the landing log doesn't name come last.
    """
    sizes = lines.groupBy("file_name").agg(
        F.sum(F.octet_length("line") + F.lit(1).cast("long")).alias("n_bytes"), F.count(F.lit(1)).alias("n_lines")
    )
    landed = files.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    known = landed.join(sizes, "file_name", "full").select(
        "file_name", F.coalesce(F.unix_micros("landed_at"), F.lit(UNLANDED)).alias("_landed"),
        F.coalesce("n_bytes", F.lit(0)).alias("n_bytes"), F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
    )
    placed = running_scan(known, [], ["_landed", "file_name"], [Running("_through", "sum", "n_bytes")])
    position = F.col("_through").cast("long") - F.col("n_bytes")
    placed = placed.withColumn("position", position).withColumn("archive", F.floor(F.col("position") / F.lit(size)).cast("long"))
    first = placed.groupBy("archive").agg(F.min("position").alias("_first"))
    return placed.join(first, "archive").select(
        "file_name", "archive", (F.col("position") - F.col("_first")).alias("start"), "n_bytes", "n_lines", "position"
    )


def write_archives(lines: DataFrame, index: DataFrame, path: str) -> None:
    """Write each archive as one text file below ``path``, replacing earlier ones."""
    placed = lines.select("file_name", "line_no", "line_id", "line").join(index.select("file_name", "archive", "position"), "file_name")
    ordered = placed.repartition("archive").sortWithinPartitions("archive", "position", "line_no", "line_id")
    ordered.select("archive", F.col("line").alias("value")).write.mode("overwrite").option("lineSep", "\n").partitionBy("archive").text(path)


def restore_files(spark: SparkSession, path: str, index: DataFrame, names: Sequence[str]) -> DataFrame:
    """``file_name, content`` (bytes) of the named files; only the archives that hold them are read.

    An archive is read as one value, so it must be smaller than 2 GB.
    """
    wanted = index.where(F.col("file_name").isin(list(names))).select("file_name", "archive", "start", "n_bytes")
    empty = wanted.where(F.col("n_bytes") == 0).select("file_name", F.lit(b"").alias("content"))
    filled = wanted.where(F.col("n_bytes") > 0)
    folders = [f"{path}/archive={row['archive']}" for row in filled.select("archive").distinct().collect()]
    if not folders:
        return empty
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").option("recursiveFileLookup", "true").load(folders)
    held = archives.select(F.regexp_extract("path", r"archive=(\d+)/[^/]*$", 1).cast("long").alias("archive"), "content")
    content = F.substring("content", F.col("start").cast("int") + 1, F.col("n_bytes").cast("int"))
    return filled.join(held, "archive").select("file_name", content.alias("content")).unionByName(empty)
