"""Structured Streaming jobs over the readings log and the landing folder.

Each ``start_*`` function takes a streaming DataFrame (see ``sources``), an
output folder and a checkpoint folder, and returns the running
``StreamingQuery``. Outputs are written per micro-batch under
``batch_id=<id>`` with overwrite (see ``sinks``), and progress and state live
in the checkpoint, so a query stopped at any point and started again with the
same checkpoint loses no row and writes none twice.

``trigger`` defaults to ``availableNow`` (process what has landed, then stop);
pass ``{"processingTime": "1 second"}`` for a continuously running job.

From the command line::

    python -m gaugeflow.streaming.jobs running-stats --landing IN --output OUT --checkpoint CKPT
"""

from __future__ import annotations

import argparse
import sys

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeflow.functions.windows import tumbling_end
from gaugeflow.operators import custom, event_time, history, lines, readings
from gaugeflow.operators.forecast import usable
from gaugeflow.operators.running import Running, running_scan
from gaugeflow.streaming import sinks, sources
from gaugeflow.streaming.sinks import AVAILABLE_NOW
from gaugeflow.streaming.sinks import start_batches as _start
from gaugeflow.streaming.state import KeyedState


def _same(df: DataFrame) -> DataFrame:
    return df


def start_console(stream: DataFrame, rows: int = 20, trigger: dict | None = None) -> StreamingQuery:
    """Print each micro-batch's first ``rows`` rows to the console, untruncated."""
    return (
        stream.writeStream.format("console").option("numRows", rows).option("truncate", False)
        .trigger(**(trigger or AVAILABLE_NOW)).start()
    )


def start_copy_lines(landed: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Copy each landed line verbatim to ``output/lines`` (text); ``output/rows`` keeps its position."""
    outputs = {
        f"{output}/lines": (_same, sinks.write_text_lines),
        f"{output}/rows": (lambda b: b.select("file_name", "line_no", "line"), sinks.write_parquet),
    }
    return _start(landed, sinks.fan_out_batches(outputs), checkpoint, "copy_lines", trigger)


def _lines_before(spark, manifest: str, batch_id: int) -> int:
    """Lines of all earlier micro-batches: the end offset recorded by the previous batch."""
    previous = _read_version(spark, manifest, batch_id - 1)
    if previous is None:
        return 0
    return int(previous.first()["end_offset"])


def start_ingest_lines(landed: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Parse landed lines into ``output/readings``; malformed lines go to ``output/quarantine``.

    ``seq`` continues across micro-batches: each batch numbers its lines in
    landing order after all lines of earlier batches. ``output/_manifest``
    holds, per batch, its line count and the offset after it (rewritten on
    replay), so a batch reads one small row to know where to start.
    """
    manifest = f"{output}/_manifest"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        kept = batch.persist()
        try:
            offset = _lines_before(spark, manifest, batch_id)
            files = kept.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
            numbered = lines.number_lines(kept, files, order=("line_no",)).withColumn("seq", F.col("seq") + F.lit(offset))
            # Both outputs come from one pass of numbering and parsing; only malformed lines are kept as text.
            text = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
            classified = lines.classify_lines(numbered).select("seq", "file_name", "line_no", text, "ts", "sensor", "value", "reason").persist()
            typed = lines.well_formed(classified).select(
                "seq", "file_name", "line_no", F.col("ts").cast("long"), "sensor", F.col("value").cast("double")
            )
            bad = classified.where(F.col("reason").isNotNull()).select("seq", "file_name", "line_no", "line", "reason")
            sinks.write_parquet(typed, sinks.batch_path(f"{output}/readings", batch_id))
            sinks.write_parquet(bad, sinks.batch_path(f"{output}/quarantine", batch_id))
            classified.unpersist()
            n_lines = kept.count()
            entry = spark.createDataFrame([(n_lines, offset + n_lines)], "n_lines long, end_offset long")
            entry.coalesce(1).write.mode("overwrite").parquet(f"{manifest}/version={batch_id}")
        finally:
            kept.unpersist()

    return _start(landed, write, checkpoint, "ingest_lines", trigger)


def _reading_outputs(output: str, columns: tuple[str, ...]) -> dict:
    return {
        f"{output}/csv": (_same, sinks.write_csv_lines),
        f"{output}/rows": (lambda b: b.select(*columns), sinks.write_parquet),
    }


def start_filter_sensor(stream: DataFrame, output: str, checkpoint: str, name: str = "sensor1", trigger: dict | None = None) -> StreamingQuery:
    """Append one sensor's readings as headerless CSV (``output/csv``) and rows (``output/rows``)."""
    kept = readings.filter_sensor(stream, name).select("seq", "ts", "sensor", "value")
    return _start(kept, sinks.fan_out_batches(_reading_outputs(output, ("seq", "ts", "sensor", "value"))), checkpoint, "filter_sensor", trigger)


def start_fan_out(stream: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each reading and its derived ``-F`` copy."""
    fanned = readings.fan_out(stream.select("seq", "ts", "sensor", "value")).select("seq", "derived", "ts", "sensor", "value")
    cols = ("seq", "derived", "ts", "sensor", "value")
    return _start(fanned, sinks.fan_out_batches(_reading_outputs(output, cols)), checkpoint, "fan_out", trigger)


def _stats_outputs(output: str) -> dict:
    def as_reading(name: str):
        return lambda b: b.select(F.col("first_ts").alias("ts"), "sensor", F.col(name).alias("value"))

    return {
        f"{output}/min": (as_reading("min_value"), sinks.write_csv_lines),
        f"{output}/max": (as_reading("max_value"), sinks.write_csv_lines),
        f"{output}/sum": (as_reading("sum_value"), sinks.write_csv_lines),
        f"{output}/rows": (_same, sinks.write_parquet),
    }


def _read_version(spark, root: str, version: int) -> DataFrame | None:
    """State after batch ``version``, or None before the first batch. A missing version is an error: going on without it would restart every sum."""
    if version < 0:
        return None
    try:
        return spark.read.parquet(f"{root}/version={version}")
    except AnalysisException as error:
        raise RuntimeError(f"state version {version} is missing below {root}; restore it or start anew with a new checkpoint") from error


def running_stats_batches(outputs: dict, state_root: str):
    """A ``foreachBatch`` function: running stats of each micro-batch, carried across batches.

    Batch k starts every sensor from the state table version k-1, scans its
    own rows with the blocked running scan (hot sensors split over many
    tasks, no Python), writes the rows, and writes state version k. A batch
    replayed after a restart reads the same version k-1 and rewrites the same
    outputs, so nothing is counted twice.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        kept = batch.select("seq", "ts", "sensor", "value").persist()
        try:
            previous = _read_version(spark, state_root, batch_id - 1)
            init = readings.state_as_init(previous) if previous is not None else None
            stats = readings.running_stats(kept, init=init).select(
                "seq", "sensor", "ts", "first_ts", "n_rows", "n_values", "sum_value", "min_value", "max_value"
            )
            sinks.fan_out_batches(outputs)(stats, batch_id)
            delta = readings.sensor_state(kept)
            state = readings.merge_sensor_state(previous, delta) if previous is not None else delta
            state.write.mode("overwrite").parquet(f"{state_root}/version={batch_id}")
        finally:
            kept.unpersist()

    return write


def start_running_sum(stream: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append one row per reading with its sensor's running sum, state kept across batches."""
    def as_sum(stats: DataFrame) -> DataFrame:
        return stats.select("seq", "ts", "sensor", F.col("sum_value").alias("value"))

    outputs = {
        f"{output}/csv": (as_sum, sinks.write_csv_lines),
        f"{output}/rows": (as_sum, sinks.write_parquet),
    }
    return _start(stream, running_stats_batches(outputs, f"{output}/_state"), checkpoint, "running_sum", trigger)


def start_running_stats(stream: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running minimum, maximum and sum from one read, each to its own output.

    ``output/min``, ``output/max`` and ``output/sum`` hold ``first_ts,sensor,value``
    CSV lines; ``output/rows`` keeps the full rows; ``output/_state`` the
    per-sensor state after each batch.
    """
    return _start(stream, running_stats_batches(_stats_outputs(output), f"{output}/_state"), checkpoint, "running_stats", trigger)


def count_window_batches(n: int, output: str):
    """A ``foreachBatch`` function: count windows of ``n`` carried across micro-batches.

    The state table (one row per sensor: rows seen, and the open partial
    group's number, first ``ts``, sum and size) is versioned per batch like the
    running stats. Within a batch, ranks come from the blocked running scan
    started at each sensor's row count, and the open group of a sensor enters
    the per-group scan as its starting state, so no sensor is folded by a
    single task. A group is written in the batch that completes it.
    """
    state_root = f"{output}/_state"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        kept = batch.select("seq", "ts", "sensor", "value").persist()
        try:
            previous = _read_version(spark, state_root, batch_id - 1)
            rank_start = None
            open_groups = None
            if previous is not None:
                rank_start = previous.select("sensor", F.col("n_rows").alias("_rank"), F.col("n_rows").alias("_rows"))
                open_groups = previous.where(F.col("g_size") > 0).select(
                    "sensor", F.col("g_no").alias("group_no"), F.col("g_first_ts").alias("acc_ts"),
                    F.col("g_acc").alias("acc_value"), F.col("g_size").alias("_rows"),
                )
            ranked = running_scan(kept, ["sensor"], ["seq"], [Running("_rank", "count", F.lit(1), inclusive=False)], init=rank_start)
            rank = F.col("_rank").cast("long")
            grouped = ranked.withColumn("group_no", F.floor(rank / F.lit(n)).cast("long")).withColumn(
                "pos", F.pmod(rank, F.lit(n))
            )
            folded = running_scan(
                grouped, ["sensor", "group_no"], ["seq"],
                [Running("acc_ts", "first", "ts"), Running("acc_value", "sum", "value", inclusive=False)],
                init=open_groups,
            )
            trace = folded.where(F.col("pos") > 0).select(
                "seq", "sensor", "group_no", "acc_ts", "acc_value", F.col("ts").alias("in_ts"), F.col("value").alias("in_value")
            )
            sinks.write_parquet(trace, sinks.batch_path(f"{output}/trace", batch_id))

            in_batch = grouped.groupBy("sensor", "group_no").agg(
                F.min_by("ts", "seq").alias("b_first_ts"), F.sum("value").alias("b_acc"), F.count(F.lit(1)).alias("b_size")
            )
            if open_groups is not None:
                carried = open_groups.select(
                    "sensor", "group_no", F.col("acc_ts").alias("c_first_ts"), F.col("acc_value").alias("c_acc"),
                    F.col("_rows").alias("c_size"),
                )
                in_batch = in_batch.join(carried, ["sensor", "group_no"], "left")
            else:
                in_batch = in_batch.select(
                    "*", F.lit(None).cast("long").alias("c_first_ts"), F.lit(None).cast("double").alias("c_acc"),
                    F.lit(None).cast("long").alias("c_size"),
                )
            groups = in_batch.select(
                "sensor", "group_no",
                F.coalesce("c_first_ts", "b_first_ts").alias("ts"),
                F.when(F.col("c_acc").isNull(), F.col("b_acc")).when(F.col("b_acc").isNull(), F.col("c_acc"))
                .otherwise(F.col("c_acc") + F.col("b_acc")).alias("value"),
                (F.coalesce("c_size", F.lit(0)) + F.col("b_size")).alias("size"),
            ).persist()
            complete = groups.where(F.col("size") == F.lit(n)).select("sensor", "group_no", "ts", "value")
            sinks.write_parquet(complete, sinks.batch_path(f"{output}/groups", batch_id))
            sinks.write_csv_lines(complete, sinks.batch_path(f"{output}/csv", batch_id))

            still_open = groups.where(F.col("size") < F.lit(n)).select(
                "sensor", F.col("group_no").alias("g_no"), F.col("ts").alias("g_first_ts"),
                F.col("value").alias("g_acc"), F.col("size").alias("g_size"),
            )
            seen = kept.groupBy("sensor").agg(F.count(F.lit(1)).alias("b_rows")).join(still_open, "sensor", "left")
            if previous is not None:
                seen = seen.join(previous.select("sensor", F.col("n_rows").alias("p_rows")), "sensor", "left")
            else:
                seen = seen.withColumn("p_rows", F.lit(None).cast("long"))
            updated = seen.select(
                "sensor",
                (F.coalesce("p_rows", F.lit(0)) + F.col("b_rows")).alias("n_rows"),
                "g_no", "g_first_ts", "g_acc", F.coalesce("g_size", F.lit(0)).alias("g_size"),
            )
            state = updated
            if previous is not None:
                state = updated.unionByName(previous.join(updated.select("sensor"), "sensor", "left_anti"))
            state.write.mode("overwrite").parquet(f"{state_root}/version={batch_id}")
            groups.unpersist()
        finally:
            kept.unpersist()

    return write


def start_count_window(stream: DataFrame, output: str, checkpoint: str, n: int = 3, trigger: dict | None = None) -> StreamingQuery:
    """Complete count-window groups to ``output/groups`` (and CSV), fold steps to ``output/trace``.

    Runs on the blocked scans with a per-batch state table (see
    ``count_window_batches``).
    """
    return _start(stream, count_window_batches(n, output), checkpoint, "count_window", trigger)


def _greatest_until(spark, root: str, batch_id: int) -> tuple[int | None, int | None]:
    """The greatest time of all micro-batches but the last one before ``batch_id``, and of all before it."""
    previous = _read_version(spark, root, batch_id - 1)
    return tuple(previous.first()) if previous is not None else (None, None)


def _greatest_with(batch: DataFrame, time: Column, until: int | None) -> int | None:
    return max((t for t in (until, batch.agg(F.max(time)).first()[0]) if t is not None), default=None)


def _write_greatest(spark, root: str, batch_id: int, until: int | None, now: int | None) -> None:
    row = spark.range(0, 1, 1, 1).select(F.lit(until).cast("long").alias("before"), F.lit(now).cast("long").alias("until"))
    row.write.mode("overwrite").parquet(f"{root}/version={batch_id}")


def start_tumbling_min(
    stream: DataFrame, output: str, checkpoint: str, window: int = 3, delay: int = 1, trigger: dict | None = None, ended: bool = False
) -> StreamingQuery:
    """Watermarked event-time tumbling minimum per sensor; rows whose window closed are dropped.

    The watermark is the greatest event time of all earlier micro-batches,
    minus ``delay``. A window closes, and is emitted once, with the first
    micro-batch that starts with the watermark at its end or later; rows in that
    micro-batch still count. Start the job once more with ``ended`` after the
    last input to emit all windows that are still open.
    """
    greatest, windows = f"{output}/_greatest", f"{output}/_windows"
    outputs = sinks.fan_out_batches(_reading_outputs(output, ("sensor", "window_start", "seq", "ts", "value")))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before, until = _greatest_until(spark, greatest, batch_id)
        now = _greatest_with(batch, F.col("ts"), until)
        rows = batch.select("seq", "sensor", "ts", "value")
        # The least reading of an open window stands for all that the window has had.
        earlier = _read_version(spark, windows, batch_id - 1)
        if earlier is not None:
            rows = rows.unionByName(earlier.select("seq", "sensor", "ts", "value"))
        if before is not None:
            rows = rows.where(tumbling_end(F.col("ts"), window) > F.lit(before - delay))
        sinks.write_parquet(event_time.tumbling_min(rows, window), f"{windows}/version={batch_id}")
        # After the end of the input no other micro-batch comes to close windows.
        closing = now if now is not None and now >= int(sources.END.timestamp()) else until
        closed = F.lit(False) if closing is None else F.col("window_start") + F.lit(window) <= F.lit(closing - delay)
        outputs(_read_version(spark, windows, batch_id).where(closed), batch_id)
        _write_greatest(spark, greatest, batch_id, closing, now)

    return _start(sources.with_end(stream, f"{output}/_end", ended), write, checkpoint, "tumbling_min", trigger)


def start_late_rows(
    stream: DataFrame, output: str, checkpoint: str, window: int = 3, delay: int = 1, trigger: dict | None = None
) -> StreamingQuery:
    """Readings that ``start_tumbling_min`` would drop in these micro-batches, to ``output/late``; the others to ``output/on_time``.

    ``output/_greatest`` holds the greatest event time up to each micro-batch.
    """
    greatest = f"{output}/_greatest"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before, until = _greatest_until(spark, greatest, batch_id)
        closed, watermark = (F.lit(None if ts is None else ts - delay).cast("long") for ts in (before, until))
        kept = batch.select("seq", "sensor", "ts", "value", tumbling_end(F.col("ts"), window).alias("window_end"), watermark.alias("watermark")).persist()
        try:
            late = F.coalesce(F.col("window_end") <= closed, F.lit(False))
            sinks.write_parquet(kept.where(late), sinks.batch_path(f"{output}/late", batch_id))
            sinks.write_parquet(kept.where(~late).select("seq", "sensor", "ts", "value"), sinks.batch_path(f"{output}/on_time", batch_id))
            _write_greatest(spark, greatest, batch_id, until, _greatest_with(kept, F.col("ts"), until))
        finally:
            kept.unpersist()

    return _start(stream, write, checkpoint, "late_rows", trigger)


def start_spike_alerts(
    stream: DataFrame, output: str, checkpoint: str, n: int = 20, factor: float = 10.0, trigger: dict | None = None
) -> StreamingQuery:
    """Readings far from their sensor's ``n`` latest values, to ``output/alerts``, as ``operators.history`` finds them.

    Each sensor's latest values are kept between micro-batches, which must
    come in order of ``seq``.
    """
    state = KeyedState(f"{output}/_state")

    def write(batch: DataFrame, batch_id: int) -> None:
        kept = batch.select("seq", "sensor", "ts", "value").persist()
        try:
            before = state.before(batch.sparkSession, batch_id)
            alerts, latest = history.spike_alerts(kept, n, factor, before)
            sinks.write_parquet(alerts, sinks.batch_path(f"{output}/alerts", batch_id))
            state.write(latest, before, batch_id)
        finally:
            kept.unpersist()

    return _start(stream, write, checkpoint, "spike_alerts", trigger)


def start_custom_reduce(stream: DataFrame, output: str, checkpoint: str, fn: custom.ReduceFn, trigger: dict | None = None) -> StreamingQuery:
    """Fold ``fn(result, reading)`` over each sensor's readings; every result goes to ``output/rows``.

    Readings and results are ``(ts, sensor, value)``. The first reading is the
    first result. ``fn`` may be any function: readings are taken one by one in
    order of ``seq``, and each sensor's last result is kept between
    micro-batches. Readings without a finite value are left out.
    """
    state = KeyedState(f"{output}/_state")

    def write(batch: DataFrame, batch_id: int) -> None:
        before = state.before(batch.sparkSession, batch_id)
        values = batch.where(usable(F.col("value"))).select("seq", "ts", "sensor", "value")
        target = sinks.batch_path(f"{output}/rows", batch_id)
        sinks.write_parquet(custom.fold_in_order(values, fn, before), target)
        written = batch.sparkSession.read.parquet(target)
        last = written.groupBy("sensor").agg(F.max_by(F.struct("ts", "value"), "seq").alias("_last")).select("sensor", "_last.*")
        state.write(last, before, batch_id)

    return _start(stream, write, checkpoint, "custom_reduce", trigger)


def hold_value(result: tuple, reading: tuple, change: float = 1.0) -> tuple:
    """A fold that keeps the last result until the value moves by more than ``change``."""
    return reading if abs(reading[2] - result[2]) > change else result


def start_held_values(stream: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Each sensor's value without its small changes: a ``start_custom_reduce`` with ``hold_value``."""
    return start_custom_reduce(stream, output, checkpoint, hold_value, trigger)


def _sliding_mean(timed: DataFrame, time_col: str, size: str, slide: str) -> DataFrame:
    return (
        timed.where(F.col("value").isNotNull())
        .groupBy(F.window(time_col, size, slide).alias("w"), "sensor")
        .agg(F.max_by("ts", "seq").alias("ts"), F.avg("value").alias("value"), F.count("value").alias("n"))
        .select("sensor", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "ts", "value", "n")
    )


def start_sliding_mean_replay(
    stream: DataFrame, output: str, checkpoint: str, size: str = "3 seconds", slide: str = "1 second",
    trigger: dict | None = None, ended: bool = False,
) -> StreamingQuery:
    """Sliding mean per sensor on the stored arrival time, each window emitted once when closed.

    Arrival time never decreases, so the watermark has no delay. Start the job
    once more with ``ended`` after the last input to emit all windows that are
    still open.
    """
    greatest, latest = f"{output}/_greatest", f"{output}/_latest"
    outputs = sinks.fan_out_batches(_reading_outputs(output, ("sensor", "window_start", "window_end", "ts", "value", "n")))
    arrival = F.unix_micros("arrival_time")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _, until = _greatest_until(spark, greatest, batch_id)
        now = _greatest_with(batch, arrival, until)
        rows = batch.select("seq", "sensor", "ts", "value", "arrival_time")
        earlier = _read_version(spark, latest, batch_id - 1)
        if earlier is not None:
            rows = rows.unionByName(earlier)
        means, end = event_time.sliding_mean_processing_time(rows, size, slide), F.unix_micros("window_end")
        closed = F.lit(False) if now is None else end <= F.lit(now)
        outputs(means.where(closed if until is None else closed & (end > F.lit(until))), batch_id)
        # Windows that are still open are computed anew from their readings.
        in_open = F.lit(True) if now is None else F.unix_micros(F.col("arrival_time") + F.lit(size).cast("interval")) > F.lit(now)
        sinks.write_parquet(rows.where(in_open), f"{latest}/version={batch_id}")
        _write_greatest(spark, greatest, batch_id, until, now)

    return _start(sources.with_end(stream, f"{output}/_end", ended), write, checkpoint, "sliding_mean_replay", trigger)


def start_sliding_mean_live(
    stream: DataFrame, output: str, checkpoint: str, size: str = "3 seconds", slide: str = "1 second", trigger: dict | None = None
) -> StreamingQuery:
    """Sliding mean per sensor on the wall clock of the running job.

    Each row is stamped with the micro-batch time when it is read; windows
    close as the clock moves on, and windows still open when the job stops
    are not emitted. Use a trigger interval no longer than the slide.
    """
    timed = stream.withColumn("processing_time", F.current_timestamp()).withWatermark("processing_time", "0 seconds")
    out = _sliding_mean(timed, "processing_time", size, slide)
    cols = ("sensor", "window_start", "window_end", "ts", "value", "n")
    return _start(out, sinks.fan_out_batches(_reading_outputs(output, cols)), checkpoint, "sliding_mean_live", trigger)


def start_sensor_state_upsert(stream: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep ``output/state`` current: after batch k, ``version=k`` holds every sensor's state.

    Each batch merges its own per-sensor state into version k-1 and writes
    version k, replacing any earlier attempt, so a replayed batch is not
    counted twice. ``latest_state`` reads the newest version.
    """
    state_root = f"{output}/state"

    def write(batch: DataFrame, batch_id: int) -> None:
        delta = readings.sensor_state(batch)
        previous = _read_version(batch.sparkSession, state_root, batch_id - 1)
        merged = readings.merge_sensor_state(previous, delta) if previous is not None else delta
        merged.write.mode("overwrite").parquet(f"{state_root}/version={batch_id}")

    return _start(stream, write, checkpoint, "sensor_state_upsert", trigger)


def latest_state(spark, output: str) -> DataFrame:
    """The newest version of the sensor state table written by ``start_sensor_state_upsert``."""
    versions = spark.read.parquet(f"{output}/state")
    newest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == F.lit(newest)).drop("version")


# Stream jobs over the readings log (Parquet files) and over landed text files.
READINGS_JOBS = {
    "filter-sensor": start_filter_sensor,
    "fan-out": start_fan_out,
    "running-sum": start_running_sum,
    "running-stats": start_running_stats,
    "count-window": start_count_window,
    "tumbling-min": start_tumbling_min,
    "late-rows": start_late_rows,
    "spike-alerts": start_spike_alerts,
    "held-values": start_held_values,
    "sliding-mean-replay": start_sliding_mean_replay,
    "sliding-mean-live": start_sliding_mean_live,
    "sensor-state": start_sensor_state_upsert,
}
# Jobs that can be told that the input has ended.
WINDOW_JOBS = {"tumbling-min", "sliding-mean-replay"}
LANDING_JOBS = {"copy-lines": start_copy_lines, "ingest-lines": start_ingest_lines}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="gaugeflow.streaming.jobs", description="Run one stream job.")
    parser.add_argument("job", choices=sorted([*READINGS_JOBS, *LANDING_JOBS]))
    parser.add_argument("--landing", required=True, help="folder the input files land in")
    parser.add_argument("--output", required=True, help="output folder")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder; reuse it to resume")
    parser.add_argument("--files-per-trigger", type=int, default=None, help="files per micro-batch")
    parser.add_argument("--every", default=None, help="run continuously, one micro-batch per interval (e.g. '1 second')")
    parser.add_argument("--master", default=None, help="Spark master when not using spark-submit")
    parser.add_argument("--ended", action="store_true", help="the input is complete: emit the windows still open")
    args = parser.parse_args(argv)
    if args.ended and args.job not in WINDOW_JOBS:
        parser.error(f"{args.job} leaves no windows open")

    from gaugeflow.session import build_session

    spark = build_session(f"gaugeflow-stream-{args.job}", master=args.master)
    trigger = {"processingTime": args.every} if args.every else None
    if args.job in LANDING_JOBS:
        stream = sources.landed_text_stream(spark, args.landing, args.files_per_trigger)
        query = LANDING_JOBS[args.job](stream, args.output, args.checkpoint, trigger=trigger)
    else:
        stream = sources.readings_stream(spark, args.landing, args.files_per_trigger)
        last = {"ended": True} if args.ended else {}
        query = READINGS_JOBS[args.job](stream, args.output, args.checkpoint, trigger=trigger, **last)
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
