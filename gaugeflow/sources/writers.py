"""Sinks: text and CSV folders, Parquet tables and bounded console previews.

Every write replaces earlier output at its path. Text and CSV folders hold one
part file per task; their order is not part of the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.formatting import reading_line


def write_text(df: DataFrame, line: Column | str, path: str) -> None:
    """Write one text line per row, verbatim (no quoting, escaping or trimming)."""
    col = F.col(line) if isinstance(line, str) else line
    df.select(col.alias("value")).write.mode("overwrite").option("lineSep", "\n").text(path)


def write_readings_csv(df: DataFrame, path: str, ts: str = "ts", sensor: str = "sensor", value: str = "value") -> None:
    """Write ``ts,sensor,value`` rows as headerless CSV in the project's number format."""
    write_text(df, reading_line(F.col(ts), F.col(sensor), F.col(value)), path)


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as a Parquet table, replacing earlier output."""
    df.write.mode("overwrite").parquet(path)


def print_preview(df: DataFrame, n: int = 20) -> None:
    """Print at most ``n`` rows to the console without truncating values."""
    df.show(n, truncate=False)
