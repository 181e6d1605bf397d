"""Readers for the project's Parquet tables.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers select only the columns a job needs, so Catalyst prunes the scan, and
filters written on top are pushed into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READINGS = "readings"
SENSOR_LINES = "sensor_lines"
LANDING_FILES = "landing_files"
FAULT_LABELS = "fault_labels"

# Column order of each table, as stored.
COLUMNS = {
    READINGS: ("seq", "ts", "sensor", "value", "arrival_time"),
    SENSOR_LINES: ("line_id", "file_name", "line_no", "line"),
    LANDING_FILES: ("file_name", "landed_at", "gateway"),
    FAULT_LABELS: ("seq", "fault", "labeled_at", "labeler"),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Read table ``name`` from ``tables_dir``, keeping ``columns`` (all by default)."""
    df = spark.read.parquet(table_path(tables_dir, name))
    wanted = columns if columns is not None else COLUMNS.get(name)
    return df.select(*wanted) if wanted else df


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings: ``seq, ts, sensor, value, arrival_time``."""
    return read_table(spark, tables_dir, READINGS)


def sensor_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed text lines: ``line_id, file_name, line_no, line``."""
    return read_table(spark, tables_dir, SENSOR_LINES)


def landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files: ``file_name, landed_at, gateway``."""
    return read_table(spark, tables_dir, LANDING_FILES)


def fault_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Technician verdicts: ``seq, fault, labeled_at, labeler``."""
    return read_table(spark, tables_dir, FAULT_LABELS)
