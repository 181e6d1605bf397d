"""Alerts and histories are the same however the readings are cut."""

import pytest

from gaugeflow.operators.history import spike_alerts, with_history
from gaugeflow.plans.sql import read_sql
from gaugeflow.streaming.state import KeyedState
from tests.frames import assert_same_rows, duck


@pytest.mark.parametrize("rows_per_block", [None, 5_000])
def test_alerts_equal_sql(spark, odd, rows_per_block):
    alerts, _ = spike_alerts(spark.read.parquet(f"{odd}/readings.parquet"), rows_per_block=rows_per_block)
    assert_same_rows(alerts, duck(odd).sql(read_sql("readings_off_level")), ["seq"])


@pytest.mark.parametrize("rows_per_block", [1, 3, 1000])
def test_history_crosses_blocks_and_earlier_rows(spark, rows_per_block):
    # Made-up readings of a busy and a rare sensor.
    rows = [(i, "busy" if i % 7 else "rare", i, float(i)) for i in range(60)]
    table = spark.createDataFrame(rows, "seq long, sensor string, ts long, value double")
    first, state = with_history(table.where("seq < 25"), 4, None, rows_per_block)
    second, latest = with_history(table.where("seq >= 25 and sensor = 'busy'"), 4, state, rows_per_block)
    found = {row["seq"]: row["history"] for row in first.unionByName(second).collect()}
    for seq, sensor, _, _ in rows:
        if seq < 25 or sensor == "busy":
            assert found[seq] == [value for before, name, _, value in rows if name == sensor and before < seq][-4:]
    assert {row["sensor"]: row["history"] for row in latest.collect()} == {"busy": [55.0, 57.0, 58.0, 59.0]}


def test_state_keeps_the_latest_of_every_key(spark, tmp_path):
    state, want = KeyedState(str(tmp_path / "state"), full_every=3), {}
    assert state.before(spark, 0) is None
    for batch_id in (0, 1, 2, 2, 3, 4, 5, 6, 7):
        changed = {f"s{batch_id % 4}": batch_id, "s9": batch_id}
        want |= changed
        state.write(spark.createDataFrame(list(changed.items()), "sensor string, n int"), state.before(spark, batch_id), batch_id)
        assert dict(map(tuple, state.before(spark, batch_id + 1).collect())) == want
    with pytest.raises(RuntimeError, match="missing"):
        state.before(spark, 30)
