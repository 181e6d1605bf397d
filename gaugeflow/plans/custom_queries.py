"""Queries written with user-supplied functions, as a data team would plug them in.

Each shows one kind of user function on the project tables, written in plain
Python over pandas batches, and each reproduces a built-in operator, which is
how the tests check them:

- ``custom_map``: a Python line parser (reproduces ``lines.classify_lines``);
- ``custom_filter``: a Python predicate keeping plausible values;
- ``custom_flat_map``: the derived-copy fan-out in Python (reproduces ``fan_out``);
- ``custom_reduce``: the least-value reducer per sensor and 3-second window,
  ``a if a.value < b.value else b``, so the later arrival wins a tie;
- ``custom_aggregate``: the mean accumulator ``(last ts, sum, count)`` over
  sliding 3-second arrival-time windows (reproduces ``sliding_window_mean``).
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeflow.functions.parsing import STRIP_CHARS, TS_PATTERN, VALUE_PATTERN
from gaugeflow.functions.windows import tumbling_start
from gaugeflow.operators import custom, event_time
from gaugeflow.sources import tables

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
SENTINEL = -999.0

PARSED_SCHEMA = "line_id long, ts long, sensor string, value double, well_formed boolean"


def parse_batch(batch: pd.DataFrame) -> pd.DataFrame:
    """Parse ``line`` into ts, sensor and value with pandas string methods.

    Null doubles are None in object-dtype series (a float series would turn
    them into NaN).
    """
    parts = batch["line"].str.split(",", regex=False)
    n_fields = parts.str.len()
    ts_text = parts.str[0].str.strip(STRIP_CHARS)
    value_text = parts.str[2].str.strip(STRIP_CHARS)
    ts_ok = ts_text.str.fullmatch(TS_PATTERN.strip("^$")).fillna(False).astype(bool)
    ts_num = ts_text.where(ts_ok).map(lambda s: int(s) if isinstance(s, str) else None)
    ts_ok &= ts_num.map(lambda v: v is not None and LONG_MIN <= v <= LONG_MAX).astype(bool)
    value_ok = value_text.str.fullmatch(VALUE_PATTERN.strip("^$")).fillna(False).astype(bool)
    empty = batch["line"].str.strip(STRIP_CHARS) == ""
    good = ~empty & (n_fields >= 3) & ts_ok & value_ok
    return pd.DataFrame(
        {
            "line_id": batch["line_id"],
            "ts": ts_num.where(good).astype("Int64"),
            "sensor": parts.str[1].where(good),
            "value": pd.Series(
                [float(t) if ok else None for t, ok in zip(value_text, good)], dtype=object, index=batch.index
            ),
            "well_formed": good,
        }
    )


def custom_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line through a user-written Python parser."""
    lines = tables.sensor_lines(spark, tables_dir).select("line_id", "line")
    return custom.map_rows(lines, parse_batch, PARSED_SCHEMA)


def plausible(batch: pd.DataFrame) -> pd.Series:
    """A value that is present, finite and not the -999 sentinel."""
    return batch["value"].map(lambda x: x is not None and math.isfinite(x) and x != SENTINEL).astype(bool)


def custom_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings kept by a user-written Python predicate."""
    r = tables.readings(spark, tables_dir).select("seq", "ts", "sensor", "value")
    return custom.filter_rows(r, plausible)


FANNED_SCHEMA = "seq long, derived boolean, ts long, sensor string, value double"


def derive_batch(batch: pd.DataFrame) -> pd.DataFrame:
    """Each reading, then its copy with "-F" appended and 100 added."""
    original = batch.assign(derived=False)
    raised = pd.Series([None if v is None else v + 100.0 for v in batch["value"]], dtype=object, index=batch.index)
    copy = batch.assign(derived=True, sensor=batch["sensor"] + "-F", value=raised)
    both = pd.concat([original, copy], ignore_index=True)
    return both[["seq", "derived", "ts", "sensor", "value"]]


def custom_flat_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading fanned out by a user-written Python function."""
    r = tables.readings(spark, tables_dir).select("seq", "ts", "sensor", "value")
    return custom.flat_map_rows(r, derive_batch, FANNED_SCHEMA)


def least_value(a: tuple, b: tuple) -> tuple:
    """Keep ``a`` only when its value is strictly smaller; rows are (seq, ts, value)."""
    return a if a[2] < b[2] else b


def custom_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-value reading per sensor and 3-second window through a user reducer."""
    r = tables.readings(spark, tables_dir).select("seq", "ts", "sensor", "value").where(F.col("value").isNotNull())
    return custom.reduce_rows(r, least_value, mode="time", keys=("sensor",), fields=("seq", "ts", "value"), window=3)


MEAN = custom.UserAggregate(
    create=lambda: (None, 0.0, 0),
    add=lambda acc, row: (row[0], acc[1] + row[1], acc[2] + 1),
    merge=lambda a, b: (b[0] if b[2] else a[0], a[1] + b[1], a[2] + b[2]),
    result=lambda acc: (acc[0], acc[1] / acc[2], acc[2]),
    acc_schema=T.StructType(
        [T.StructField("last_ts", T.LongType()), T.StructField("sum", T.DoubleType()), T.StructField("count", T.LongType())]
    ),
    result_schema=T.StructType(
        [T.StructField("ts", T.LongType()), T.StructField("value", T.DoubleType()), T.StructField("n", T.LongType())]
    ),
)


def custom_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean per sensor over sliding 3-second arrival windows through a user aggregate."""
    r = tables.readings(spark, tables_dir).select("seq", "ts", "sensor", "value", "arrival_time")
    arrival, size, slide = F.unix_micros("arrival_time"), 3_000_000, 1_000_000
    # No window holds more readings than the fullest two stretches of its length.
    stretches = r.groupBy(tumbling_start(arrival, size)).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n"), F.sum("n")).first()
    fullest, n_rows = (n or 0 for n in stretches)
    windows = event_time.in_sliding_windows(r, arrival, size, slide, n_rows=n_rows)
    out = custom.aggregate_rows(
        windows, MEAN, ["_start", "sensor"], fields=("ts", "value"), rows_per_group=2 * fullest, dealt=True
    )
    return out.select(
        "sensor",
        F.timestamp_micros("_start").alias("window_start"),
        F.timestamp_micros(F.col("_start") + F.lit(size)).alias("window_end"),
        "ts",
        "value",
        "n",
    )
