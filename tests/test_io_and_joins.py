"""Readers, writers and the per-key join, on small inputs built here."""

from __future__ import annotations

import os

from gaugeflow.operators.joins import attach_per_key
from gaugeflow.streaming import sinks
from tests.frames import assert_same_rows


def test_salted_join_equals_plain_join(spark):
    # Made-up rows: key "hot" holds most of them.
    big = spark.createDataFrame(
        [(i, "hot" if i % 10 else f"k{i % 7}") for i in range(2000)], "id long, sensor string"
    )
    per_key = spark.createDataFrame([("hot", 1.5), *[(f"k{i}", float(i)) for i in range(7)]], "sensor string, w double")
    salted = attach_per_key(big, per_key, ["sensor"], broadcast_rows=0, hot_rows=100)
    plain = big.join(per_key, "sensor", "left")
    assert_same_rows(salted.select("id", "sensor", "w"), plain.select("id", "sensor", "w"), ["id"])


def test_replayed_batch_replaces_its_output(spark, tmp_path):
    out = str(tmp_path / "out")
    write = sinks.fan_out_batches({out: (lambda b: b, sinks.write_parquet)})
    batch = spark.createDataFrame([(1, "a"), (2, "b")], "seq long, sensor string")
    write(batch, 0)
    write(batch, 1)
    write(batch, 1)
    result = sinks.read_batches(spark, out)
    assert result.count() == 4
    assert sorted(os.listdir(out)) == ["batch_id=0", "batch_id=1"]


def test_csv_writer_writes_fields_verbatim(spark, tmp_path):
    # Made-up sensor ids holding a comma, a quote and spaces.
    df = spark.createDataFrame([(1, 'a,"b" ', 2.5), (2, " c", None)], "ts long, sensor string, value double")
    out = str(tmp_path / "csv")
    sinks.write_csv_lines(df, out)
    lines = sorted(r.value for r in spark.read.text(out).collect())
    assert lines == ['1,a,"b" ,2.5', "2, c,"]
