"""Command-line jobs over landed text lines.

Each job reads the landed lines (``sensor_lines``) and the landing log
(``landing_files``) from an input folder, parses the lines (malformed ones are
set aside in a quarantine table with their reason, not failing the job),
computes its result and, when an output folder is given, writes it there,
replacing earlier output, and prints a bounded preview of the first input
lines in arrival order.

Run one with::

    spark-submit --py-files gaugeflow.zip gaugeflow/plans/jobs.py running-sum --input TABLES --output OUT

or ``python -m gaugeflow.plans.jobs ...`` for a local session.

Every job function also returns its result as a DataFrame, which is what the
output holds (plus identifying columns such as ``line_id``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.formatting import csv_line, number_text, reading_line
from gaugeflow.functions.windows import tumbling_start
from gaugeflow.operators import archives, classifier, copies, count_windows, event_time, forecast, lines, readings, revisions
from gaugeflow.operators.blocks import BlockPlan
from gaugeflow.session import written_once
from gaugeflow.sources import tables, text, writers


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.sensor_lines(spark, tables_dir), tables.landing_files(spark, tables_dir)


def _preview(spark: SparkSession, tables_dir: str, n: int) -> None:
    if n > 0:
        all_lines, files = _inputs(spark, tables_dir)
        writers.print_preview(lines.first_lines(all_lines, files, n), n)


def _parsed(spark: SparkSession, tables_dir: str, output_dir: str | None, numbered: bool) -> DataFrame:
    """Well-formed lines as readings; writes the quarantine when there is an output."""
    all_lines, files = _inputs(spark, tables_dir)
    if numbered:
        typed, bad = lines.ingest(all_lines, files)
    else:
        classified = lines.classify_lines(all_lines)
        typed, bad = lines.well_formed(classified), lines.quarantine(classified)
    if output_dir:
        writers.write_table(bad, f"{output_dir}/quarantine")
    return typed


def _numbered(spark: SparkSession, tables_dir: str, output_dir: str | None) -> tuple[DataFrame, BlockPlan]:
    """Well-formed lines as readings with their arrival positions, and the block cuts of these.

    Scans over several blocks read their input more than once, so the readings are then written first.
    """
    typed = _parsed(spark, tables_dir, output_dir, numbered=True)
    plan = lines.position_plan(_inputs(spark, tables_dir)[0])
    return (typed if plan.single else written_once(typed, "numbered-readings")), plan


def copy_lines_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None, preview: int = 20) -> DataFrame:
    """Every landed line, byte for byte, written as plain text."""
    all_lines, _ = _inputs(spark, tables_dir)
    out = all_lines.select("line_id", "line")
    if output_dir:
        writers.write_text(out, "line", f"{output_dir}/lines")
        _preview(spark, tables_dir, preview)
    return out


def filter_sensor_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, preview: int = 20, name: str = "sensor1"
) -> DataFrame:
    """Well-formed readings of one sensor (exact match), written as headerless CSV."""
    typed = _parsed(spark, tables_dir, output_dir, numbered=False)
    out = readings.filter_sensor(typed, name).select("line_id", "ts", "sensor", "value")
    if output_dir:
        writers.write_readings_csv(out, f"{output_dir}/readings")
        _preview(spark, tables_dir, preview)
    return out


def fan_out_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None, preview: int = 20) -> DataFrame:
    """Each well-formed reading and its derived ``-F`` copy, written as headerless CSV."""
    typed = _parsed(spark, tables_dir, output_dir, numbered=False).select("line_id", "ts", "sensor", "value")
    out = readings.fan_out(typed).select("line_id", "derived", "ts", "sensor", "value")
    if output_dir:
        writers.write_readings_csv(out, f"{output_dir}/readings")
        _preview(spark, tables_dir, preview)
    return out


def running_sum_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None, preview: int = 20) -> DataFrame:
    """Running sum per sensor in arrival order, each row with its own timestamp."""
    typed, plan = _numbered(spark, tables_dir, output_dir)
    out = readings.running_sum(typed, plan=plan).select("line_id", "ts", "sensor", "value")
    if output_dir:
        writers.write_readings_csv(out, f"{output_dir}/readings")
        _preview(spark, tables_dir, preview)
    return out


def running_stats_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None, preview: int = 20) -> DataFrame:
    """Running minimum, maximum and sum per sensor, each written to its own output.

    The stats are computed once and kept (memory, spilling to disk) while the
    three outputs are written from them.
    """
    typed, plan = _numbered(spark, tables_dir, output_dir)
    stats = readings.running_stats(typed, plan=plan).select(
        "line_id", "sensor", "first_ts", "min_value", "max_value", "sum_value"
    )
    if output_dir:
        kept = stats.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for name in ("min_value", "max_value", "sum_value"):
                writers.write_text(
                    kept,
                    csv_line(F.col("first_ts").cast("string"), F.col("sensor"), number_text(F.col(name))),
                    f"{output_dir}/{name.split('_')[0]}",
                )
        finally:
            kept.unpersist()
        _preview(spark, tables_dir, preview)
    return stats


def count_window_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, preview: int = 20, n: int = 3
) -> DataFrame:
    """Sums of consecutive groups of ``n`` readings per sensor, with the fold trace."""
    typed, plan = _numbered(spark, tables_dir, output_dir)
    typed = typed.select("seq", "line_id", "ts", "sensor", "value")
    out = count_windows.count_window_sums(typed, n, plan=plan)
    if output_dir:
        writers.write_readings_csv(out, f"{output_dir}/readings")
        writers.write_table(count_windows.count_window_trace(typed, n, plan=plan), f"{output_dir}/trace")
        _preview(spark, tables_dir, preview)
    return out


def tumbling_min_job(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    preview: int = 20,
    window: int = 3,
    delay: int = 1,
) -> DataFrame:
    """Least-value reading per sensor and event-time window, dropping late lines.

    Every window still open when the input ends is emitted.
    """
    typed, plan = _numbered(spark, tables_dir, output_dir)
    marked = event_time.with_watermark(typed.select("seq", "line_id", "ts", "sensor", "value"), delay, window, plan=plan)
    out = event_time.tumbling_min(marked.where(~F.col("late")), window, carry=("line_id",)).select(
        "sensor", "window_start", "line_id", "ts", "value"
    )
    if output_dir:
        writers.write_readings_csv(out, f"{output_dir}/readings")
        late = marked.where(F.col("late")).select(
            "seq", "line_id", "sensor", "ts", "value", "watermark", "window_end",
            (F.col("watermark") - F.col("ts")).alias("behind"),
        )
        writers.write_table(late, f"{output_dir}/late")
        _preview(spark, tables_dir, preview)
    return out


def sliding_mean_job(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    preview: int = 20,
    size: str = "3 seconds",
    slide: str = "1 second",
) -> DataFrame:
    """Mean per sensor over sliding processing-time windows, replayed from landing times.

    A line becomes available when its file lands, so its processing time is
    the file's ``landed_at``. Lines of files without a landing time enter no
    window; they are written to ``unlanded``.
    """
    typed = _parsed(spark, tables_dir, output_dir, numbered=True).select("seq", "line_id", "file_name", "ts", "sensor", "value")
    all_lines, files = _inputs(spark, tables_dir)
    timed = typed.join(files.select("file_name", F.col("landed_at").alias("arrival_time")), "file_name", "left")
    landed = timed.where(F.col("arrival_time").isNotNull())
    out = event_time.sliding_mean_processing_time(landed, size, slide, n_rows=all_lines.count())
    if output_dir:
        writers.write_readings_csv(out, f"{output_dir}/readings")
        writers.write_table(timed.where(F.col("arrival_time").isNull()).drop("arrival_time"), f"{output_dir}/unlanded")
        _preview(spark, tables_dir, preview)
    return out


def ingest_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None, preview: int = 20) -> DataFrame:
    """Typed readings with arrival positions as the table ``readings``, beside the quarantine."""
    typed = _parsed(spark, tables_dir, output_dir, numbered=True)
    if output_dir:
        writers.write_table(typed, f"{output_dir}/readings")
        _preview(spark, tables_dir, preview)
    return typed


def late_rows_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, preview: int = 20, window: int = 3, delay: int = 1
) -> DataFrame:
    """Readings that the watermark drops, as the table ``late`` beside the others in ``on_time``."""
    marked = event_time.with_watermark(tables.readings(spark, tables_dir), delay, window)
    late = marked.where(F.col("late")).select(
        "seq", "sensor", "ts", "value", "watermark", "window_end", (F.col("watermark") - F.col("ts")).alias("behind")
    )
    if output_dir:
        writers.write_table(late, f"{output_dir}/late")
        writers.write_table(marked.where(~F.col("late")).select("seq", "sensor", "ts", "value", "arrival_time"), f"{output_dir}/on_time")
    return late


def text_rollup_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, preview: int = 20, window: int = 3600
) -> DataFrame:
    """Number, least, greatest and mean of each sensor's values per window, from a folder of text files.

    Windows are ``window`` seconds of ``ts``. The order of files and lines
    doesn't matter, so large files are read in pieces and nothing is numbered.
    Malformed lines go to ``quarantine`` with their file and reason.
    """
    classified = lines.classify_lines(text.text_lines(spark, input_dir))
    start = tumbling_start(F.col("ts"), window).alias("window_start")
    out = lines.well_formed(classified).groupBy("sensor", start).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"), F.avg("value").alias("mean_value"),
    )
    if output_dir:
        writers.write_table(classified.where(F.col("reason").isNotNull()).select("file", "line", "reason"), f"{output_dir}/quarantine")
        writers.write_table(out, f"{output_dir}/windows")
        if preview > 0:
            writers.print_preview(classified.select("line"), preview)
    return out


# Midnight after the readings' first full day, in epoch seconds.
FORECAST_FROM = 1_748_908_800


def daily_forecast_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, preview: int = 20, cutoff: int = FORECAST_FROM
) -> DataFrame:
    """Each sensor's level for the 24 hours from ``cutoff`` on, learned from the readings before it.

    With an output folder, also writes and prints how far the forecast was off
    where that day's readings are known, beside each sensor's earlier median.
    """
    arrived = tables.readings(spark, tables_dir)
    out = forecast.forecast_day(arrived, cutoff)
    if output_dir:
        writers.write_table(out, f"{output_dir}/forecast")
        errors = forecast.forecast_errors(arrived, spark.read.parquet(f"{output_dir}/forecast"), cutoff)
        writers.write_table(errors, f"{output_dir}/errors")
        writers.print_preview(spark.read.parquet(f"{output_dir}/errors"))
    return out


def merge_routes_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None, preview: int = 20) -> DataFrame:
    """One history of the readings in landed lines and log, as the table ``history`` beside the quarantine."""
    typed = _parsed(spark, tables_dir, output_dir, numbered=False)
    out = copies.merge_routes(typed, tables.readings(spark, tables_dir))
    if output_dir:
        writers.write_table(out, f"{output_dir}/history")
        _preview(spark, tables_dir, preview)
    return out


def hourly_history_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None, preview: int = 20) -> DataFrame:
    """Every version of the hourly figures per sensor, one for each hour of arrival that changed them.

    With an output folder, the readings' loads are added to those that earlier
    runs stored in ``loads``, and the versions of all loads replace ``versions``.
    """
    figures = revisions.load_figures(tables.readings(spark, tables_dir))
    if not output_dir:
        return revisions.versions(figures)
    revisions.add_loads(figures, f"{output_dir}/loads")
    stored = revisions.stored_loads(spark, f"{output_dir}/loads")
    out = revisions.versions(figures if stored is None else stored)
    writers.write_table(out, f"{output_dir}/versions")
    return out


def archive_files_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, preview: int = 20, archive_bytes: int = archives.ARCHIVE_BYTES
) -> DataFrame:
    """Landed files packed into text files of about ``archive_bytes`` in ``archives``, with the table ``index`` of their places."""
    all_lines, files = _inputs(spark, tables_dir)
    placed = archives.archive_index(all_lines, files, archive_bytes)
    out = placed.drop("position")
    if output_dir:
        placed = written_once(placed, "archive-index")
        out = placed.drop("position")
        archives.write_archives(all_lines, placed, f"{output_dir}/archives")
        writers.write_table(out, f"{output_dir}/index")
        _preview(spark, tables_dir, preview)
    return out


def preview_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None, preview: int = 20) -> DataFrame:
    """Print the first ``preview`` landed lines in arrival order, untruncated."""
    all_lines, files = _inputs(spark, tables_dir)
    out = lines.first_lines(all_lines, files, preview)
    writers.print_preview(out, preview)
    return out


def format_csv_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None, preview: int = 20) -> DataFrame:
    """Write every typed reading as a headerless ``ts,sensor,value`` line."""
    r = tables.readings(spark, tables_dir)
    out = r.select("seq", reading_line(F.col("ts"), F.col("sensor"), F.col("value")).alias("line"))
    if output_dir:
        writers.write_text(out, "line", f"{output_dir}/readings")
    return out


def sensor_state_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None, preview: int = 20) -> DataFrame:
    """Merge the readings' per-sensor state into the keyed table ``output/state``.

    Each run writes a new version folder: sensors already in the newest
    version are updated, new ones inserted. Only readings with a greater
    ``seq`` than all merged before are read, so running it again changes nothing.
    """
    arrived = tables.readings(spark, tables_dir)
    if not output_dir:
        return readings.sensor_state(arrived)
    root = f"{output_dir}/state"
    try:
        versions = spark.read.parquet(root)
        newest = versions.agg(F.max("version")).first()[0]
    except AnalysisException:
        versions, newest = None, None
    if newest is None:
        merged, version = readings.sensor_state(arrived), 0
    else:
        state = versions.where(F.col("version") == F.lit(newest)).drop("version")
        last = state.agg(F.max("last_seq")).first()[0]
        later = arrived if last is None else arrived.where(F.col("seq") > F.lit(last))
        merged = readings.merge_sensor_state(state, readings.sensor_state(later))
        version = newest + 1
    merged.write.mode("overwrite").parquet(f"{root}/version={version}")
    return merged


def fault_scores_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None, preview: int = 20) -> DataFrame:
    """Train the fault classifier, print the hold-out AUC and write every reading's score."""
    result = classifier.score_faults(tables.readings(spark, tables_dir), tables.fault_labels(spark, tables_dir))
    print(f"hold-out area under the ROC curve: {result.holdout_auc:.4f}")
    if output_dir:
        writers.write_table(result.scores, f"{output_dir}/fault_scores")
    return result.scores


JOBS = {
    "preview": preview_job,
    "format-csv": format_csv_job,
    "sensor-state": sensor_state_job,
    "fault-scores": fault_scores_job,
    "copy-lines": copy_lines_job,
    "ingest": ingest_job,
    "late-rows": late_rows_job,
    "text-rollup": text_rollup_job,
    "daily-forecast": daily_forecast_job,
    "merge-routes": merge_routes_job,
    "hourly-history": hourly_history_job,
    "archive-files": archive_files_job,
    "filter-sensor": filter_sensor_job,
    "fan-out": fan_out_job,
    "running-sum": running_sum_job,
    "running-stats": running_stats_job,
    "count-window": count_window_job,
    "tumbling-min": tumbling_min_job,
    "sliding-mean": sliding_mean_job,
}


# Options of single jobs, by the name of their parameter.
OPTIONS = {
    "name": (str, "sensor to keep"),
    "n": (int, "readings in a group"),
    "window": (int, "window length in seconds"),
    "delay": (int, "seconds that the watermark stays behind"),
    "size": (str, "sliding window length, such as '3 seconds'"),
    "slide": (str, "distance of sliding windows, such as '1 second'"),
    "cutoff": (int, "first epoch second to forecast"),
    "archive_bytes": (int, "bytes after which an archive ends"),
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="gaugeflow.plans.jobs", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", required=True, help="folder holding the tables, or the text files for text-rollup")
    parser.add_argument("--output", default=None, help="output folder; earlier output is replaced")
    parser.add_argument("--preview", type=int, default=20, help="input lines to print (0 for none)")
    parser.add_argument("--master", default=None, help="Spark master when not using spark-submit")
    for option, (kind, about) in OPTIONS.items():
        parser.add_argument(f"--{option}", type=kind, default=None, help=about)
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    given = {option: getattr(args, option) for option in OPTIONS if getattr(args, option) is not None}
    if unknown := given.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no --{min(unknown)}")

    from gaugeflow.session import build_session

    spark = build_session(f"gaugeflow-{args.job}", master=args.master)
    job(spark, args.input, args.output, args.preview, **given)
    return 0


if __name__ == "__main__":
    sys.exit(main())
