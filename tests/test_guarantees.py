"""Queries whose result is a guarantee, not a fixed table, and plan properties.

Approximations are checked against exact brute-force answers; the classifier
against held-out verdicts; number rendering against an independent Python
implementation of the format; plans for pushdown and for staying in the JVM.
"""

from __future__ import annotations

import math
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gaugeflow.operators import classifier, readings
from gaugeflow.operators.blocks import split_large_keys
from gaugeflow.operators.running import Running, running_scan
from gaugeflow.plans import jobs
from gaugeflow.plans import queries as q
from gaugeflow.sources import tables
from tests.frames import duck, rows_of


def test_hot_sensors_meet_their_bounds(spark, odd):
    share, error = 0.01, 0.001
    got = {r["sensor"]: r["est_rows"] for r in rows_of(q.approx_hot_sensors(spark, odd))}
    exact = {r["sensor"]: r["n"] for r in rows_of(duck(odd).sql("SELECT sensor, count(*) AS n FROM readings GROUP BY sensor"))}
    total = sum(exact.values())
    for sensor, n in exact.items():
        if n >= share * total:
            assert sensor in got
        if n < (share - error) * total:
            assert sensor not in got
    for sensor, est in got.items():
        assert abs(est - exact[sensor]) <= error * total


def test_quantiles_have_bounded_rank_error(spark, odd):
    got = rows_of(q.approx_sensor_quantiles(spark, odd))
    values = {}
    for r in rows_of(duck(odd).sql("SELECT sensor, value FROM readings WHERE value IS NOT NULL AND NOT isnan(value)")):
        values.setdefault(r["sensor"], []).append(r["value"])
    assert {r["sensor"] for r in got} == set(values)
    for r in got:
        vs = sorted(values[r["sensor"]])
        n = len(vs)
        assert r["n_values"] == n
        for qq, col in ((0.5, "p50"), (0.99, "p99")):
            v = r[col]
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks, (r["sensor"], col, v)
            assert any((qq - 0.01) * n <= k <= (qq + 0.01) * n for k in range(ranks[0], ranks[-1] + 1)), (r["sensor"], col)


def test_distinct_sensors_per_window_within_error(spark, odd):
    got = {r["window_start"]: r for r in rows_of(q.approx_distinct_sensors_per_window(spark, odd))}
    exact = rows_of(duck(odd).sql(
        "SELECT ts - (ts % 3600 + 3600) % 3600 AS w, count(*) AS n, count(DISTINCT sensor) AS d FROM readings GROUP BY w"
    ))
    assert set(got) == {r["w"] for r in exact}
    within = 0
    for r in exact:
        g = got[r["w"]]
        assert g["n_rows"] == r["n"]
        assert abs(g["est_sensors"] - r["d"]) <= 0.15 * r["d"] + 1
        within += abs(g["est_sensors"] - r["d"]) <= 0.05 * r["d"] + 1
    assert within >= 0.95 * len(exact)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fault_classifier_holdout_auc(spark, scale):
    from tests.conftest import data_root

    folder = f"{data_root()}/{scale}"
    result = classifier.score_faults(tables.readings(spark, folder), tables.fault_labels(spark, folder))
    assert result.holdout_auc >= 0.80
    scores = result.scores
    assert scores.count() == tables.readings(spark, folder).count()
    bad = scores.where(F.col("fault_score").isNull() | (F.col("fault_score") < 0) | (F.col("fault_score") > 1))
    assert bad.count() == 0


def java_double(x: float | None) -> str:
    """The JVM's Double.toString form, written independently with Decimal."""
    if x is None:
        return ""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    d = Decimal(repr(x))
    if 1e-3 <= abs(x) < 1e7:
        text = format(d, "f")
        return text if "." in text else text + ".0"
    sign, digits, exponent = d.as_tuple()
    digits = "".join(map(str, digits)).rstrip("0") or "0"
    power = exponent + len(d.as_tuple()[1]) - 1
    return ("-" if sign else "") + digits[0] + "." + (digits[1:] or "0") + "E" + str(power)


def test_csv_lines_use_the_number_format(spark, odd):
    got = {r["seq"]: r["line"] for r in rows_of(q.format_readings_csv(spark, odd))}
    for r in rows_of(tables.readings(spark, odd)):
        assert got[r["seq"]] == f"{r['ts']},{r['sensor']},{java_double(r['value'])}"


def test_made_up_numbers_render_like_the_jvm(spark):
    # Made-up values covering both notations, signs, zeros and the specials.
    values = [14.0, -0.25, 1e7, 1.5e-4, -2e8, 0.001, 9999999.0, 0.0, -0.0, 1234.5678, 100.441, float("nan"), float("inf"), None]
    df = spark.createDataFrame([(i, 1, "s,\"x\"", v) for i, v in enumerate(values)], "seq long, ts long, sensor string, value double")
    from gaugeflow.functions.formatting import reading_line

    got = [r[0] for r in df.orderBy("seq").select(reading_line(F.col("ts"), F.col("sensor"), F.col("value"))).collect()]
    assert got == [f'1,s,"x",{java_double(v)}' for v in values]


def test_sensor_state_merges_in_place(spark, odd, tmp_path):
    r = tables.readings(spark, odd)
    cut = r.agg(F.expr("percentile_approx(seq, 0.5)")).first()[0]
    first, second = r.where(F.col("seq") <= cut), r.where(F.col("seq") > cut)
    merged = readings.merge_sensor_state(readings.sensor_state(first), readings.sensor_state(second))
    want = readings.sensor_state(r)
    from tests.frames import assert_same_rows

    assert_same_rows(merged, want, ["sensor"])
    out = str(tmp_path / "state")
    jobs.sensor_state_job(spark, odd, out)
    jobs.sensor_state_job(spark, odd, out)
    again = spark.read.parquet(f"{out}/state").where("version = 1").drop("version")
    assert_same_rows(again, want, ["sensor"])


def test_strict_parse_fails_on_the_landed_lines(spark, odd):
    with pytest.raises(Exception, match="malformed line"):
        q.parse_readings_strict(spark, odd).collect()


def test_preview_prints_whole_lines(spark, odd, capsys):
    out = jobs.preview_job(spark, odd, preview=5)
    assert out.count() == 5
    assert "position" in capsys.readouterr().out


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sensor_filter_reaches_the_scan(spark, odd):
    plan = _plan(q.filter_sensor(spark, odd))
    assert "PushedFilters: [IsNotNull(sensor), EqualTo(sensor,sensor1)]" in plan


@pytest.mark.parametrize(
    "query",
    [q.running_stats_all, q.count_window_sum, q.count_window_trace,
     q.number_lines, q.ingest_lines, q.sensor_state_snapshot],
)
def test_batch_operators_stay_in_the_jvm(spark, odd, query):
    plan = _plan(query(spark, odd))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_running_scan_splits_sensors_by_block(spark, odd, small_blocks):
    plan = q.running_stats_all(spark, odd)._jdf.queryExecution().executedPlan().toString()
    # Readings are shuffled by (sensor, block), never gathered into one partition.
    assert re.search(r"Exchange hashpartitioning\(sensor#\d+, _block#\d+", plan)
    assert "SinglePartition" not in plan


def test_only_sensors_larger_than_a_block_are_cut(spark):
    # Made-up readings: one busy sensor among many quiet ones, and one without a name.
    names = ["busy" if i % 2 else f"quiet{i % 40}" for i in range(400)] + [None] * 3
    table = spark.createDataFrame(list(enumerate(names)), "seq long, sensor string")
    cut = split_large_keys(table, ["sensor"], F.col("seq"), rows_per_block=50)
    blocks = {r["sensor"]: r["n"] for r in cut.groupBy("sensor").agg(F.countDistinct("_block").alias("n")).collect()}
    assert blocks.pop("busy") >= 4
    assert set(blocks.values()) == {1} and None in blocks
    assert split_large_keys(table, ["sensor"], F.col("seq"), rows_per_block=200) is None


@pytest.mark.parametrize("rows_per_block", [1, 20, 1000])
def test_running_scan_goes_on_from_earlier_state(spark, rows_per_block):
    rows = [(i, "busy" if i % 3 else f"s{i % 5}", float(i % 7) if i % 11 else None) for i in range(120)]
    table = spark.createDataFrame(rows, "seq long, sensor string, value double")
    start = spark.createDataFrame([("busy", 100.0, 4), ("s0", None, 2), ("unseen", 1.0, 1)], "sensor string, total double, _rows long")
    scanned = running_scan(table, ["sensor"], ["seq"], [Running("total", "sum", "value")], rows_per_block, init=start)
    totals, want = {"busy": 100.0}, {}
    for seq, sensor, value in rows:
        if value is not None:
            totals[sensor] = totals.get(sensor, 0.0) + value
        want[seq] = totals.get(sensor)
    assert {r["seq"]: r["total"] for r in scanned.collect()} == want
