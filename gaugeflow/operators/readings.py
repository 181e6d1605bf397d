"""Per-reading operators: sensor filter, derived fan-out and running aggregates.

Readings are ``seq, ts, sensor, value``; ``seq`` is the arrival order. Sensor
ids are matched as exact strings (case, spaces and Unicode form distinguish
them). Running aggregates emit one row per reading and follow arrival order,
not event time; they run on ``running.running_scan``, so a hot sensor is split
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.operators.blocks import BlockPlan
from gaugeflow.operators.running import Running, running_scan

READING_COLUMNS = ("seq", "ts", "sensor", "value")

# Suffix and offset of the derived copy emitted by the fan-out.
DERIVED_SUFFIX = "-F"
DERIVED_OFFSET = 100.0


def filter_sensor(readings: DataFrame, name: str = "sensor1", sensor_col: str = "sensor") -> DataFrame:
    """Rows whose sensor equals ``name`` exactly; pushed down to the Parquet scan."""
    return readings.where(F.col(sensor_col) == F.lit(name))


def fan_out(
    df: DataFrame,
    suffix: str = DERIVED_SUFFIX,
    offset: float = DERIVED_OFFSET,
    sensor_col: str = "sensor",
    value_col: str = "value",
) -> DataFrame:
    """Two rows per input row: as is (``derived`` false), then a derived copy.

    The copy's sensor gets ``suffix`` appended (even if it already ends with it)
    and its value is raised by ``offset``; null, NaN and infinities stay so.
    Both rows come from one ``Generate`` over the input, with no shuffle.
    """
    others = [c for c in df.columns if c not in (sensor_col, value_col)]
    original = F.struct(
        F.lit(False).alias("derived"), *[F.col(c) for c in others],
        F.col(sensor_col).alias(sensor_col), F.col(value_col).alias(value_col),
    )
    derived = F.struct(
        F.lit(True).alias("derived"), *[F.col(c) for c in others],
        F.concat(F.col(sensor_col), F.lit(suffix)).alias(sensor_col),
        (F.col(value_col) + F.lit(offset)).alias(value_col),
    )
    return df.select(F.inline(F.array(original, derived)))


def running_stats(
    readings: DataFrame,
    keys: tuple[str, ...] = ("sensor",),
    order: tuple[str, ...] = ("seq",),
    value_col: str = "value",
    ts_col: str = "ts",
    rows_per_block: int | None = None,
    init: DataFrame | None = None,
    plan: BlockPlan | None = None,
) -> DataFrame:
    """Add ``first_ts, n_rows, n_values, sum_value, min_value, max_value`` to each row.

    Each covers the rows of the same key up to and including this one in
    ``order``. ``first_ts`` is the timestamp of the key's first row;
    ``n_rows`` counts rows, ``n_values`` non-null values. Sum, minimum and
    maximum skip nulls and are null while there is no value; NaN propagates in
    the sum and is greater than every number for minimum and maximum.
    """
    aggs = [
        Running("first_ts", "first", ts_col),
        Running("n_rows", "count", F.lit(1)),
        Running("n_values", "count", value_col),
        Running("sum_value", "sum", value_col),
        Running("min_value", "min", value_col),
        Running("max_value", "max", value_col),
    ]
    out = running_scan(readings, list(keys), list(order), aggs, rows_per_block=rows_per_block, init=init, plan=plan)
    return out.withColumn("n_rows", F.col("n_rows").cast("long")).withColumn(
        "n_values", F.col("n_values").cast("long")
    )


def running_sum(
    readings: DataFrame,
    keys: tuple[str, ...] = ("sensor",),
    order: tuple[str, ...] = ("seq",),
    value_col: str = "value",
    rows_per_block: int | None = None,
    plan: BlockPlan | None = None,
) -> DataFrame:
    """Replace ``value`` with the running sum of non-null values of its key."""
    out = running_scan(
        readings, list(keys), list(order), [Running("_sum", "sum", value_col)], rows_per_block=rows_per_block, plan=plan
    )
    return out.withColumn(value_col, F.col("_sum")).drop("_sum")


def running_sum_latest_ts(readings: DataFrame, rows_per_block: int | None = None) -> DataFrame:
    """Running sum per sensor; every row keeps its own timestamp."""
    return running_sum(readings.select(*READING_COLUMNS), rows_per_block=rows_per_block)


def _first_ts_running(readings: DataFrame, kind: str, rows_per_block: int | None) -> DataFrame:
    out = running_scan(
        readings.select(*READING_COLUMNS),
        ["sensor"],
        ["seq"],
        [Running("_first_ts", "first", "ts"), Running("_agg", kind, "value")],
        rows_per_block=rows_per_block,
    )
    return out.select("seq", F.col("_first_ts").alias("ts"), "sensor", F.col("_agg").alias("value"))


def running_min(readings: DataFrame, rows_per_block: int | None = None) -> DataFrame:
    """Running minimum per sensor, carrying the timestamp of the sensor's first row."""
    return _first_ts_running(readings, "min", rows_per_block)


def running_max(readings: DataFrame, rows_per_block: int | None = None) -> DataFrame:
    """Running maximum per sensor, carrying the timestamp of the sensor's first row."""
    return _first_ts_running(readings, "max", rows_per_block)


def running_sum_first_ts(readings: DataFrame, rows_per_block: int | None = None) -> DataFrame:
    """Running sum per sensor, carrying the timestamp of the sensor's first row."""
    return _first_ts_running(readings, "sum", rows_per_block)


def running_stats_all(readings: DataFrame, rows_per_block: int | None = None) -> DataFrame:
    """Running count, sum, minimum and maximum per sensor, one row per reading."""
    out = running_stats(readings.select(*READING_COLUMNS), rows_per_block=rows_per_block)
    return out.select(
        "seq", "sensor", "ts", "first_ts", "n_rows", "n_values", "sum_value", "min_value", "max_value"
    )


STATE_COLUMNS = (
    "sensor", "first_ts", "last_ts", "last_seq", "n_rows", "n_values", "sum_value", "min_value", "max_value"
)


def sensor_state(readings: DataFrame, key: str = "sensor") -> DataFrame:
    """Final running state per sensor: one grouped aggregation with map-side partials."""
    return readings.groupBy(key).agg(
        F.min_by("ts", "seq").alias("first_ts"),
        F.max_by("ts", "seq").alias("last_ts"),
        F.max("seq").alias("last_seq"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count("value").alias("n_values"),
        F.sum("value").alias("sum_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ).select(*STATE_COLUMNS)


def _merge_sum(a: Column, b: Column) -> Column:
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


def merge_sensor_state(state: DataFrame, delta: DataFrame) -> DataFrame:
    """Fold ``delta`` (state of later readings) into ``state``, keyed by sensor.

    Sensors in both are updated, new ones inserted, none duplicated. ``delta``
    must cover readings with greater ``seq`` than ``state``. Both sides hold one
    row per sensor, so the full outer join is balanced.
    """
    s, d = state.alias("s"), delta.alias("d")
    joined = s.join(d, F.col("s.sensor") == F.col("d.sensor"), "full_outer")
    has_s = F.col("s.sensor").isNotNull()
    has_d = F.col("d.sensor").isNotNull()

    def newest(c: str) -> Column:
        return F.when(has_d, F.col(f"d.{c}")).otherwise(F.col(f"s.{c}"))

    return joined.select(
        F.coalesce(F.col("s.sensor"), F.col("d.sensor")).alias("sensor"),
        F.when(has_s, F.col("s.first_ts")).otherwise(F.col("d.first_ts")).alias("first_ts"),
        newest("last_ts").alias("last_ts"),
        newest("last_seq").alias("last_seq"),
        (F.coalesce(F.col("s.n_rows"), F.lit(0)) + F.coalesce(F.col("d.n_rows"), F.lit(0))).alias("n_rows"),
        (F.coalesce(F.col("s.n_values"), F.lit(0)) + F.coalesce(F.col("d.n_values"), F.lit(0))).alias("n_values"),
        _merge_sum(F.col("s.sum_value"), F.col("d.sum_value")).alias("sum_value"),
        F.least(F.col("s.min_value"), F.col("d.min_value")).alias("min_value"),
        F.greatest(F.col("s.max_value"), F.col("d.max_value")).alias("max_value"),
    )


def state_as_init(state: DataFrame) -> DataFrame:
    """Shape a sensor state table as the starting state of ``running_stats``."""
    return state.select(
        "sensor",
        "first_ts",
        "n_rows",
        "n_values",
        "sum_value",
        "min_value",
        "max_value",
        F.col("n_rows").alias("_rows"),
    )


def filtered_running_sum(readings: DataFrame, name: str = "sensor1", rows_per_block: int | None = None) -> DataFrame:
    """Running sum of one sensor's readings; the filter reaches the Parquet scan."""
    return running_sum_latest_ts(filter_sensor(readings, name), rows_per_block)


def fan_out_running_sum(readings: DataFrame, rows_per_block: int | None = None) -> DataFrame:
    """Running sums per resulting sensor name over the fanned-out rows.

    Order is ``seq``, then the original before its derived copy; a real sensor
    named like a derived one shares its running sum.
    """
    fanned = fan_out(readings.select(*READING_COLUMNS))
    out = running_sum(fanned, order=("seq", "derived"), rows_per_block=rows_per_block)
    return out.select("seq", "derived", "ts", "sensor", "value")


def duplicate_deliveries(readings: DataFrame) -> DataFrame:
    """Readings delivered more than once: the same ``(ts, sensor, value)`` under several offsets.

    One row per repeated reading with the number of copies and the first and
    last offset that carried it. Null values match each other, as do NaN
    values. The jobs keep every copy; this report measures how many there are.
    A single grouped aggregation whose partial counts merge map-side.
    """
    grouped = readings.groupBy("sensor", "ts", "value").agg(
        F.count(F.lit(1)).alias("n_copies"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")
    )
    return grouped.where(F.col("n_copies") > 1).select("sensor", "ts", "value", "n_copies", "first_seq", "last_seq")
