"""Jobs write their outputs, set aside what they can't use, and replace earlier output."""

import math

import pytest
from pyspark.sql import functions as F

from gaugeflow.operators import archives, copies, revisions
from gaugeflow.plans import jobs
from tests.frames import assert_same_rows, duck
from gaugeflow.plans.sql import read_sql


def test_text_rollup_reads_files_as_they_are(spark, tmp_path):
    landed = tmp_path / "landed" / "gateway"
    landed.mkdir(parents=True)
    # Made-up files: a header, carriage returns, a bare one inside a line, spaces, no final line feed, and an empty file.
    (landed / "a.csv").write_bytes("ts,sensor,value\r\n10,é ,1.5\r\n3599,é ,NaN\r\n-1,é ,2\r\n".encode())
    (landed / "b.csv").write_bytes(b"3600,,7\n3601,,-Infinity\n\n12,a\rb,3\n13,a\rb,5")
    (landed / "c.csv").write_bytes(b"")
    for _ in range(2):
        jobs.text_rollup_job(spark, str(tmp_path / "landed"), str(tmp_path / "out"), preview=0)
    found = {(row["sensor"], row["window_start"]): tuple(row)[2:] for row in spark.read.parquet(str(tmp_path / "out/windows")).collect()}
    hour = found.pop(("é ", 0))
    assert hour[:2] == (2, 1.5) and math.isnan(hour[2]) and math.isnan(hour[3])
    assert found == {("é ", -3600): (1, 2.0, 2.0, 2.0), ("", 3600): (2, -math.inf, 7.0, -math.inf), ("a\rb", 0): (2, 3.0, 5.0, 4.0)}
    bad = spark.read.parquet(str(tmp_path / "out/quarantine")).select("line", "reason").collect()
    assert sorted(map(tuple, bad)) == [("", "empty"), ("ts,sensor,value\r", "bad_ts")]
    short = jobs.text_rollup_job(spark, str(tmp_path / "landed"), window=10)
    assert short.where("sensor = 'a\rb'").select("window_start", "n_rows").collect() == [(10, 2)]


def test_forecast_beats_the_constant_and_reads_no_later_values(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    forecast = jobs.daily_forecast_job(spark, sf0001, out).toPandas()
    errors = spark.read.parquet(f"{out}/errors").first()
    assert errors["hours"] > 100 and errors["forecast_error"] <= 0.9 * errors["constant_error"]
    readings = spark.read.parquet(f"{sf0001}/readings.parquet")
    known = readings.where((F.col("ts") < jobs.FORECAST_FROM) & F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") < math.inf))
    assert len(forecast) == 24 * known.select("sensor").distinct().count() == len(forecast.drop_duplicates(["sensor", "hour_start"]))
    assert forecast.forecast.map(math.isfinite).all()
    readings.where(F.col("ts") < jobs.FORECAST_FROM).write.parquet(f"{out}/tables/readings.parquet")
    again = jobs.daily_forecast_job(spark, f"{out}/tables").toPandas()
    both = forecast.merge(again, on=["sensor", "hour_start"])
    assert len(both) == len(forecast) and both.forecast_x.equals(both.forecast_y)


def test_lines_without_a_landing_time_are_kept_apart(spark, odd, tmp_path):
    out = str(tmp_path / "out")
    tables = str(tmp_path / "tables")
    files = spark.read.parquet(f"{odd}/landing_files.parquet").orderBy("file_name")
    files.offset(5).write.parquet(f"{tables}/landing_files.parquet")
    spark.read.parquet(f"{odd}/sensor_lines.parquet").write.parquet(f"{tables}/sensor_lines.parquet")
    jobs.sliding_mean_job(spark, tables, out, preview=0)
    typed = jobs.ingest_job(spark, tables)
    missing = typed.join(spark.read.parquet(f"{tables}/landing_files.parquet"), "file_name", "left_anti")
    assert spark.read.parquet(f"{out}/unlanded").select("line_id").exceptAll(missing.select("line_id")).count() == 0
    assert spark.read.parquet(f"{out}/unlanded").count() == missing.count() > 0


def test_late_rows_and_the_others_are_all_readings(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    jobs.late_rows_job(spark, sf0001, out, delay=5)
    late, others = (spark.read.parquet(f"{out}/{name}").select("seq") for name in ("late", "on_time"))
    readings = spark.read.parquet(f"{sf0001}/readings.parquet").select("seq")
    assert late.count() > 0 and late.unionByName(others).exceptAll(readings).count() == 0
    assert late.count() + others.count() == readings.count()


def test_unknown_options_are_refused(capsys):
    with pytest.raises(SystemExit):
        jobs.main(["copy-lines", "--input", "x", "--delay", "3"])
    assert "takes no --delay" in capsys.readouterr().err


def test_files_with_clashing_digests_are_told_apart(spark, monkeypatch):
    # Made-up files whose digests are all forced to clash.
    contents = {"a": ["1", "2"], "b": ["1", "3"], "c": ["1", "2"], "d": ["1", "3"], "e": ["2", "1"], "f": ["1"]}
    rows = [(i, name, i, line) for i, (name, line) in enumerate((name, line) for name, lines in contents.items() for line in lines)]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string")
    files = spark.createDataFrame([(name, None) for name in contents], "file_name string, landed_at timestamp")
    monkeypatch.setattr(copies.F, "xxhash64", lambda *columns: F.lit(7).cast("long"))
    found = {row["file_name"]: (row["first_file"], row["redelivered"]) for row in copies.redelivered_files(lines, files).collect()}
    assert found == {"a": ("a", False), "b": ("b", False), "c": ("a", True), "d": ("b", True), "e": ("e", False), "f": ("f", False)}


def test_history_grows_by_loads_and_takes_repeated_ones(spark, odd, tmp_path):
    readings = spark.read.parquet(f"{odd}/readings.parquet")
    middle = readings.agg(F.date_trunc("hour", F.percentile_approx("arrival_time", 0.5))).first()[0]
    out, parts = str(tmp_path / "out"), []
    for name, part in (("early", F.col("arrival_time") < middle), ("late", F.col("arrival_time") >= middle)):
        parts.append(str(tmp_path / name))
        readings.where(part).write.parquet(f"{parts[-1]}/readings.parquet")
    for tables in (parts[1], parts[0], parts[1]):
        jobs.hourly_history_job(spark, tables, out)
    history = spark.read.parquet(f"{out}/versions")
    assert_same_rows(history, duck(odd).sql(read_sql("hourly_figures_by_load")), ["sensor", "window_start", "load"])
    before = jobs.hourly_history_job(spark, parts[0]).where("superseded is null").drop("load", "superseded")
    last = readings.where(F.col("arrival_time") < middle).agg(F.date_trunc("hour", F.max("arrival_time"))).first()[0]
    assert_same_rows(revisions.known_after(history, last).drop("load", "superseded"), before.toArrow(), ["sensor", "window_start"])


def test_landed_files_come_back_from_archives(spark, odd, tmp_path):
    out = str(tmp_path / "out")
    for _ in range(2):
        index = jobs.archive_files_job(spark, odd, out, preview=0, archive_bytes=20_000)
    assert index.select("archive").distinct().count() > 3
    want = {}
    for name, line in duck(odd).sql("SELECT file_name, line FROM sensor_lines ORDER BY file_name, line_no, line_id").fetchall():
        want[name] = want.get(name, b"") + line.encode() + b"\n"
    names = [row["file_name"] for row in index.collect()]
    restored = archives.restore_files(spark, f"{out}/archives", spark.read.parquet(f"{out}/index"), names).collect()
    assert {row["file_name"]: bytes(row["content"]) for row in restored} == {name: want.get(name, b"") for name in names}
    assert len(restored) == len(names) and set(want) <= set(names)
