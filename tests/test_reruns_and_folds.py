"""Landed files of any age and encoding, exact user folds, and state that can't be lost unseen."""

import math
import os

import pytest
from pyspark.sql import functions as F

from gaugeflow.operators import custom
from gaugeflow.operators.lines import first_lines, parse_strict
from gaugeflow.streaming import jobs as stream_jobs


def test_fold_is_the_same_at_any_block_size(spark):
    rows = [(0, 0, "a", 1.0), (1, 1, "a", math.nan), (2, 2, "a", 5.0)]
    table = spark.createDataFrame(rows, "seq long, ts long, sensor string, value double")

    def least(a, b):
        return a if a[2] < b[2] else b

    for size in (1, 2, 100):
        found = custom.reduce_rows(table, least, mode="time", n=3, rows_per_block=size).collect()
        assert [x["value"] for x in found] == [5.0]


def test_folds_and_predicates_see_exact_values(spark):
    big = 2**53 + 1
    table = spark.createDataFrame([(0, big, "a", None), (1, None, "a", 1.0)], "seq long, ts long, sensor string, value double")
    found = custom.reduce_rows(table, lambda a, b: a, mode="running", rows_per_block=1).collect()
    assert {x["ts"] for x in found} == {big}
    kept = custom.filter_rows(table, lambda batch: batch["value"].map(lambda v: v is None))
    assert [x["seq"] for x in kept.collect()] == [0]


def test_missing_stream_state_is_an_error(spark, tmp_path):
    assert stream_jobs._read_version(spark, str(tmp_path), -1) is None
    with pytest.raises(RuntimeError, match="missing"):
        stream_jobs._read_version(spark, str(tmp_path), 4)


def test_strict_parse_returns_all_or_nothing(spark):
    lines = spark.createDataFrame([(1, "1,a,2"), (2, "3,b,4"), (3, "bad")], "line_id long, line string")
    assert parse_strict(lines.where("line_id < 3")).count() == 2
    with pytest.raises(ValueError, match="malformed line 3"):
        parse_strict(lines).take(1)


def test_preview_moves_no_text_in_a_shuffle(spark):
    lines = spark.createDataFrame([(i, "f", i, f"t{i}") for i in range(50)], "line_id long, file_name string, line_no long, line string")
    files = spark.createDataFrame([("f", None)], "file_name string, landed_at timestamp")
    assert [(x["position"], x["line"]) for x in first_lines(lines, files, 3).orderBy("position").collect()] == [(0, "t0"), (1, "t1"), (2, "t2")]
