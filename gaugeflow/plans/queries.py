"""The library's named batch queries over a folder of project tables.

Each function takes a ``SparkSession`` and the folder holding the tables
(``readings``, ``sensor_lines``, ``landing_files``, ``fault_labels``) and
returns a lazy DataFrame over the whole tables. The command-line jobs in
``plans.jobs`` wrap some of them with outputs, quarantine and previews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.formatting import reading_line
from gaugeflow.operators import approx, classifier, copies, count_windows, labels, lines, readings, series, sessions
from gaugeflow.sources import tables

# ---------------------------------------------------------------- lines


def number_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival position ``seq`` of every landed line across all files."""
    numbered = lines.number_lines(tables.sensor_lines(spark, tables_dir), tables.landing_files(spark, tables_dir))
    return numbered.select("line_id", "seq")


def parse_readings_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings from every line; any malformed line fails the job."""
    return lines.parse_strict(tables.sensor_lines(spark, tables_dir))


def quarantine_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every malformed line with the first reason it fails parsing."""
    return lines.quarantine(lines.classify_lines(tables.sensor_lines(spark, tables_dir)))


def ingest_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings with arrival positions; malformed lines are left out."""
    typed, _ = lines.ingest(tables.sensor_lines(spark, tables_dir), tables.landing_files(spark, tables_dir))
    return typed


def file_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: line counts, well-formed lines and malformed lines by reason."""
    return lines.file_report(tables.sensor_lines(spark, tables_dir), tables.landing_files(spark, tables_dir))


def preview_lines(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` landed lines in arrival order."""
    return lines.first_lines(tables.sensor_lines(spark, tables_dir), tables.landing_files(spark, tables_dir), n)


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first file with the same content as each landed file."""
    return copies.redelivered_files(tables.sensor_lines(spark, tables_dir), tables.landing_files(spark, tables_dir))


# ---------------------------------------------------------------- readings


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.readings(spark, tables_dir)


def format_readings_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading as a headerless ``ts,sensor,value`` text line."""
    r = _readings(spark, tables_dir)
    return r.select("seq", reading_line(F.col("ts"), F.col("sensor"), F.col("value")).alias("line"))


def filter_sensor(spark: SparkSession, tables_dir: str, name: str = "sensor1") -> DataFrame:
    """Readings of one sensor, matched exactly."""
    return readings.filter_sensor(_readings(spark, tables_dir), name).select(*readings.READING_COLUMNS)


def fan_out_derived(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading plus its derived ``-F`` copy with value + 100."""
    fanned = readings.fan_out(_readings(spark, tables_dir).select(*readings.READING_COLUMNS))
    return fanned.select("seq", "derived", "ts", "sensor", "value")


def running_sum_latest_ts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running sum per sensor, each row with its own timestamp."""
    return readings.running_sum_latest_ts(_readings(spark, tables_dir))


def running_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running minimum per sensor with the sensor's first timestamp."""
    return readings.running_min(_readings(spark, tables_dir))


def running_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running maximum per sensor with the sensor's first timestamp."""
    return readings.running_max(_readings(spark, tables_dir))


def running_sum_first_ts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running sum per sensor with the sensor's first timestamp."""
    return readings.running_sum_first_ts(_readings(spark, tables_dir))


def running_stats_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count, sum, minimum and maximum per sensor, one row per reading."""
    return readings.running_stats_all(_readings(spark, tables_dir))


def sensor_state_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final running state per sensor, keyed for merging."""
    return readings.sensor_state(_readings(spark, tables_dir))


def filtered_running_sum(spark: SparkSession, tables_dir: str, name: str = "sensor1") -> DataFrame:
    """Running sum of one sensor's readings only."""
    return readings.filtered_running_sum(_readings(spark, tables_dir), name)


def fan_out_running_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running sums per resulting sensor name after the fan-out."""
    return readings.fan_out_running_sum(_readings(spark, tables_dir))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings delivered more than once, with their number of copies."""
    return readings.duplicate_deliveries(_readings(spark, tables_dir))


def count_window_sum(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Sums of consecutive groups of ``n`` readings per sensor."""
    return count_windows.count_window_sum(_readings(spark, tables_dir), n)


def count_window_trace(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Fold steps of the count window."""
    return count_windows.count_window_trace(_readings(spark, tables_dir), n)


def fan_out_count_window(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Count-window sums after the fan-out."""
    return count_windows.fan_out_count_window(_readings(spark, tables_dir), n)


def sensor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans in which each sensor reported with no gap above a minute, and the silence after them."""
    return sessions.sensor_sessions(_readings(spark, tables_dir))


def minute_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's last known value at every full minute, up to five minutes old."""
    return series.grid_series(_readings(spark, tables_dir))


def approx_hot_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensors holding at least 1% of all readings."""
    return approx.hot_sensors(_readings(spark, tables_dir))


def approx_sensor_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 99th percentile of values per sensor."""
    return approx.sensor_quantiles(_readings(spark, tables_dir))


def approx_distinct_sensors_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct sensors per one-hour event-time window."""
    return approx.distinct_sensors_per_window(_readings(spark, tables_dir))


# ---------------------------------------------------------------- verdicts


def label_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict in force per reading."""
    return labels.label_verdicts(tables.fault_labels(spark, tables_dir))


def fault_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fault score of every reading from a model trained outside the hold-out."""
    result = classifier.score_faults(_readings(spark, tables_dir), tables.fault_labels(spark, tables_dir))
    return result.scores
