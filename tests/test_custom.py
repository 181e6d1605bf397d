"""User-function operators reproduce the built-in operators they stand for."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from gaugeflow.operators import count_windows, custom, lines, readings
from gaugeflow.plans import custom_queries as cq
from gaugeflow.plans import queries as q
from gaugeflow.sources import tables
from tests.frames import assert_same_rows


def test_python_parser_matches_column_parser(spark, odd):
    got = cq.custom_map(spark, odd)
    want = lines.classify_lines(tables.sensor_lines(spark, odd)).select(
        "line_id", "ts", "sensor", "value", F.col("reason").isNull().alias("well_formed")
    )
    assert_same_rows(got, want, ["line_id"], rel=0.0)


def test_python_predicate_matches_column_predicate(spark, odd):
    got = cq.custom_filter(spark, odd)
    r = tables.readings(spark, odd).select("seq", "ts", "sensor", "value")
    v = F.col("value")
    want = r.where(v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(math.inf)) & (v != -999.0))
    assert_same_rows(got, want, ["seq"], rel=0.0)


def test_python_fan_out_matches_fan_out(spark, odd):
    got = cq.custom_flat_map(spark, odd)
    want = q.fan_out_derived(spark, odd)
    assert_same_rows(got, want, ["seq", "derived"], rel=0.0)


def _sum_latest_ts(a, b):
    return (b[0], a[1], a[2] + b[2])


def test_running_user_fold_matches_running_sum(spark, sf0001, small_blocks):
    r = tables.readings(spark, sf0001).where(F.col("value").isNotNull() & ~F.isnan("value")).select(
        "seq", "ts", "sensor", "value"
    )
    got = custom.reduce_rows(r, _sum_latest_ts, mode="running")
    want = readings.running_sum_latest_ts(r)
    assert_same_rows(got, want[["seq", "ts", "sensor", "value"]], ["seq"])


def test_count_user_fold_matches_count_window(spark, sf0001, small_blocks):
    r = tables.readings(spark, sf0001).where(F.col("value").isNotNull() & ~F.isnan("value")).select(
        "seq", "ts", "sensor", "value"
    )

    def keep_first_ts(a, b):
        return (a[0], a[1] + b[1])

    got = custom.reduce_rows(r, keep_first_ts, mode="count", fields=("ts", "value"), n=3)
    want = count_windows.count_window_sum(r)
    assert_same_rows(got, want, ["sensor", "group_no"])


def test_folds_keep_nulls_nan_and_times(spark):
    rows = spark.sql("""SELECT * FROM VALUES (1L, 'a', 5L, double('NaN'), timestamp'2025-06-02 01:00:00'), (2L, 'a', NULL, NULL, NULL),
        (3L, NULL, 7L, 1.5D, timestamp'2025-06-02 02:00:00'), (4L, NULL, 8L, NULL, NULL) AS t(seq, sensor, ts, value, at)""")
    got = custom.reduce_rows(rows, lambda a, b: b, fields=("ts", "value", "at"))
    assert_same_rows(got, rows.drop("sensor"), ["seq"], rel=0.0)


def test_reducer_on_made_up_ties_keeps_later_arrival(spark):
    # Made-up readings: disorder, a tie on the minimum and a window boundary.
    rows = [(0, 5, "a", 7.0), (1, 3, "a", 2.0), (2, 4, "a", 2.0), (3, 3, "b", -1.0),
            (4, 8, "a", 9.0), (5, 6, "a", 1.0), (6, 7, "a", 4.0), (7, 9, "a", 3.0)]
    df = spark.createDataFrame(rows, "seq long, ts long, sensor string, value double")
    got = custom.reduce_rows(df, cq.least_value, mode="time", fields=("seq", "ts", "value"))
    picked = sorted((r.sensor, r.ts, r.value) for r in got.collect())
    assert picked == [("a", 4, 2.0), ("a", 6, 1.0), ("a", 9, 3.0), ("b", 3, -1.0)]


def _max_ignoring_none(a, b):
    if b[1] is None:
        return (b[0], a[1])
    if a[1] is None:
        return (b[0], b[1])
    return (b[0], max(a[1], b[1]))


def test_running_user_fold_keeps_nulls(spark, odd, small_blocks):
    r = tables.readings(spark, odd).where(F.col("value").isNull() | ~F.isnan("value")).select("seq", "ts", "sensor", "value")
    got = custom.reduce_rows(r, _max_ignoring_none, mode="running", fields=("ts", "value"))
    want = readings.running_stats(r).select("seq", "ts", F.col("max_value").alias("value"))
    assert_same_rows(got, want, ["seq"])
