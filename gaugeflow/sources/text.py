"""Folders of landed text files as tables of lines, for jobs that need no line numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.session import list_in_few_tasks


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``line, file`` of every text file below ``folder``, in no order.

    Only a line feed ends a line, so carriage returns stay. Large files are read
    in pieces by many tasks. ``file`` is the path that Spark read.
    """
    list_in_few_tasks(spark)
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(folder)
    return lines.select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"))
