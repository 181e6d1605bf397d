"""Golden results on the project's seven-reading sample and on edge cases.

The sample is the seven ``timestamp,sensor,value`` lines every job was first
written against. The edge cases add what the sample lacks: timestamps out of
arrival order, tied minima, late rows and malformed lines.
"""

from __future__ import annotations

import datetime as dt

import pytest

from gaugeflow.operators import count_windows, lines, readings
from gaugeflow.plans import jobs

# The seven sample lines, in arrival order.
SAMPLE = ["0,sensor1,1", "1,sensor2,2", "1,sensor3,3", "1,sensor1,4", "3,sensor2,8", "3,sensor1,9", "6,sensor2,19"]

# Made-up readings for the edge cases: disorder, a tie on the minimum, a window boundary.
DISORDER = ["5,a,7", "3,a,2", "4,a,2", "3,b,-1", "8,a,9", "6,a,1", "7,a,4", "9,a,3"]

EPOCH = dt.datetime(1970, 1, 1)


def frame(spark, text_lines):
    rows = []
    for seq, line in enumerate(text_lines):
        ts, sensor, value = line.split(",")
        rows.append((seq, int(ts), sensor, float(value), EPOCH + dt.timedelta(milliseconds=500 * (seq + 1))))
    return spark.createDataFrame(rows, "seq long, ts long, sensor string, value double, arrival_time timestamp")


def by_seq(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("seq").collect()]


def test_filter_and_fan_out(spark):
    df = frame(spark, SAMPLE)
    assert by_seq(readings.filter_sensor(df), "ts", "value") == [(0, 1.0), (1, 4.0), (3, 9.0)]
    fanned = readings.fan_out(df.select("seq", "ts", "sensor", "value"))
    derived = sorted((r.ts, r.sensor, r.value) for r in fanned.where("derived").collect())
    assert derived == sorted(
        [(0, "sensor1-F", 101.0), (1, "sensor2-F", 102.0), (1, "sensor3-F", 103.0), (1, "sensor1-F", 104.0),
         (3, "sensor2-F", 108.0), (3, "sensor1-F", 109.0), (6, "sensor2-F", 119.0)]
    )
    assert fanned.count() == 14


@pytest.mark.parametrize("rows_per_block", [None, 2])
def test_running_aggregates(spark, rows_per_block):
    df = frame(spark, SAMPLE)
    assert by_seq(readings.running_sum_latest_ts(df, rows_per_block), "ts", "value") == [
        (0, 1.0), (1, 2.0), (1, 3.0), (1, 5.0), (3, 10.0), (3, 14.0), (6, 29.0)]
    assert by_seq(readings.running_min(df, rows_per_block), "ts", "value") == [
        (0, 1.0), (1, 2.0), (1, 3.0), (0, 1.0), (1, 2.0), (0, 1.0), (1, 2.0)]
    assert by_seq(readings.running_max(df, rows_per_block), "ts", "value") == [
        (0, 1.0), (1, 2.0), (1, 3.0), (0, 4.0), (1, 8.0), (0, 9.0), (1, 19.0)]
    assert by_seq(readings.running_sum_first_ts(df, rows_per_block), "ts", "value") == [
        (0, 1.0), (1, 2.0), (1, 3.0), (0, 5.0), (1, 10.0), (0, 14.0), (1, 29.0)]


def test_count_window_and_trace(spark):
    df = frame(spark, SAMPLE)
    sums = sorted((r.ts, r.sensor, r.value) for r in count_windows.count_window_sum(df).collect())
    assert sums == [(0, "sensor1", 14.0), (1, "sensor2", 29.0)]
    trace = by_seq(count_windows.count_window_trace(df), "sensor", "acc_ts", "acc_value", "in_ts", "in_value")
    assert trace == [("sensor1", 0, 1.0, 1, 4.0), ("sensor2", 1, 2.0, 3, 8.0),
                     ("sensor1", 0, 5.0, 3, 9.0), ("sensor2", 1, 10.0, 6, 19.0)]


def test_edge_running_aggregates_follow_arrival_not_time(spark):
    df = frame(spark, DISORDER)
    a = df.where("sensor = 'a'")
    assert [v for _, v in by_seq(readings.running_sum_latest_ts(a), "ts", "value")] == [7, 9, 11, 20, 21, 25, 28]
    assert [t for t, _ in by_seq(readings.running_sum_latest_ts(a), "ts", "value")] == [5, 3, 4, 8, 6, 7, 9]
    assert by_seq(readings.running_min(a), "ts", "value") == [(5, v) for v in (7.0, 2.0, 2.0, 2.0, 1.0, 1.0, 1.0)]
    assert by_seq(readings.running_max(a), "ts", "value") == [(5, v) for v in (7.0, 7.0, 7.0, 9.0, 9.0, 9.0, 9.0)]
    assert by_seq(readings.running_max(df.where("sensor = 'b'")), "ts", "value") == [(3, -1.0)]
    assert by_seq(readings.running_sum_first_ts(a), "ts", "value") == [
        (5, v) for v in (7.0, 9.0, 11.0, 20.0, 21.0, 25.0, 28.0)]


# Made-up lines, each probing one clause of the parse rule, with the expected result.
PARSE_CASES = [
    ("1,a,2,extra", (1, "a", 2.0, None)),
    ("1,,2", (1, "", 2.0, None)),
    ("1, a,2", (1, " a", 2.0, None)),
    ("-1,a,1e3", (-1, "a", 1000.0, None)),
    (" 1,a,2", (1, "a", 2.0, None)),
    ("1,a,2\r", (1, "a", 2.0, None)),
    ("7,a,.5", (7, "a", 0.5, None)),
    ("7,a,5.", (7, "a", 5.0, None)),
    ("1,a", (None, None, None, "too_few_fields")),
    ("1,a,", (None, None, None, "bad_value")),
    ("", (None, None, None, "empty")),
    (" \t\r", (None, None, None, "empty")),
    ("ts,sensor,value", (None, None, None, "bad_ts")),
    ("1.5,a,2", (None, None, None, "bad_ts")),
    ("99999999999999999999,a,2", (None, None, None, "bad_ts")),
    ('1,"a,b",2', (None, None, None, "bad_value")),
    ("1,a,n/a", (None, None, None, "bad_value")),
    ("1,a,5d", (None, None, None, "bad_value")),
    ("1,a,inf", (None, None, None, "bad_value")),
]


def test_parsing_rule(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(PARSE_CASES)], "line_id long, line string")
    got = {r.line_id: (r.ts, r.sensor, r.value, r.reason) for r in lines.classify_lines(df).collect()}
    for i, (line, want) in enumerate(PARSE_CASES):
        assert got[i] == want, line
    nan = lines.classify_lines(spark.createDataFrame([(0, "1,a,NaN"), (1, "1,a,-Infinity")], "line_id long, line string"))
    values = {r.line_id: r.value for r in nan.collect()}
    assert values[0] != values[0] and values[1] == float("-inf")


def test_strict_parse_fails_on_a_malformed_line(spark):
    # Made-up lines: one good, one malformed.
    df = spark.createDataFrame([(0, "1,a,2"), (1, "oops")], "line_id long, line string")
    with pytest.raises(Exception, match="malformed line 1"):
        lines.parse_strict(df).collect()
    assert lines.parse_strict(df.where("line_id = 0")).count() == 1


def test_line_jobs_on_the_sample(spark, tmp_path):
    folder = str(tmp_path / "tables")
    # The sample lines plus one made-up malformed line, landed as one made-up file.
    sample_lines = spark.createDataFrame(
        [(i, "gw/readings-0.csv", i + 1, line) for i, line in enumerate([*SAMPLE, "bad line"])],
        "line_id long, file_name string, line_no long, line string",
    )
    sample_lines.write.parquet(f"{folder}/sensor_lines.parquet")
    spark.createDataFrame(
        [("gw/readings-0.csv", EPOCH, "gw")], "file_name string, landed_at timestamp, gateway string"
    ).write.parquet(f"{folder}/landing_files.parquet")
    out = str(tmp_path / "out")

    copied = jobs.copy_lines_job(spark, folder, out, preview=3)
    assert sorted(r.value for r in spark.read.text(f"{out}/lines").collect()) == sorted([*SAMPLE, "bad line"])
    assert copied.count() == 8

    jobs.running_sum_job(spark, folder, out, preview=0)
    written = sorted(r.value for r in spark.read.text(f"{out}/readings").collect())
    assert written == sorted(["0,sensor1,1.0", "1,sensor2,2.0", "1,sensor3,3.0", "1,sensor1,5.0",
                              "3,sensor2,10.0", "3,sensor1,14.0", "6,sensor2,29.0"])
    assert [r.reason for r in spark.read.parquet(f"{out}/quarantine").collect()] == ["too_few_fields"]

    cw = jobs.count_window_job(spark, folder, out, preview=0)
    assert sorted((r.ts, r.sensor, r.value) for r in cw.collect()) == [(0, "sensor1", 14.0), (1, "sensor2", 29.0)]
    assert spark.read.parquet(f"{out}/trace").count() == 4

    tm = jobs.tumbling_min_job(spark, folder, out, preview=0)
    assert sorted((r.ts, r.sensor, r.value) for r in tm.collect()) == [
        (0, "sensor1", 1.0), (1, "sensor2", 2.0), (1, "sensor3", 3.0), (3, "sensor1", 9.0), (3, "sensor2", 8.0),
        (6, "sensor2", 19.0)]

    stats = jobs.running_stats_job(spark, folder, out, preview=0)
    assert stats.count() == 7
    assert sorted(r.value for r in spark.read.text(f"{out}/max").collect()) == sorted(
        ["0,sensor1,1.0", "1,sensor2,2.0", "1,sensor3,3.0", "0,sensor1,4.0", "1,sensor2,8.0", "0,sensor1,9.0",
         "1,sensor2,19.0"])
    filtered = jobs.filter_sensor_job(spark, folder, out, preview=0)
    assert filtered.count() == 3

