"""Sliding windows and histories are shared out among tasks by key and time. All readings are made up."""

import random

from pyspark.sql import functions as F

from gaugeflow.operators import history, lines
from gaugeflow.operators.blocks import BLOCK


def test_only_sensors_larger_than_a_block_are_cut(spark):
    rows = [(seq, "large" if seq % 10 else f"small{seq % 4}", 1.0) for seq in range(400)]
    cut = history.in_blocks(spark.createDataFrame(rows, "seq long, sensor string, value double"), 100)
    blocks = {row["sensor"]: row["n"] for row in cut.select("sensor", BLOCK).distinct().groupBy("sensor").count().withColumnRenamed("count", "n").collect()}
    assert blocks.pop("large") > 1 and set(blocks.values()) == {1}


def test_numbering_takes_more_tasks_for_more_lines(spark, monkeypatch):
    monkeypatch.setattr(lines, "LINES_PER_TASK", 10)
    _check_numbering(spark)


def test_numbering_tasks_are_bounded_whatever_the_number_of_partitions(spark, monkeypatch):
    monkeypatch.setattr(lines, "LINES_PER_TASK", 10)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1000")
    try:
        _check_numbering(spark)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def _check_numbering(spark):
    rows = [(i, f"f{i % 40:02d}", i // 40, "1,a,2") for i in range(2000)]
    landed = spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string")
    files = landed.select("file_name", F.timestamp_seconds(F.lit(0)).alias("landed_at")).distinct()
    numbered = lines.number_lines(landed, files)
    assert numbered.rdd.getNumPartitions() == 201
    assert {(r.line_id, r.seq) for r in numbered.collect()} == {(i, i % 40 * 50 + i // 40) for i in range(2000)}
