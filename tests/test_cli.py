"""The command-line jobs run as programs taking input and output folders."""

from __future__ import annotations

import os
import subprocess
import sys

from tests.conftest import data_root

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_copy_lines_program_writes_every_line(spark, tmp_path):
    out = str(tmp_path / "out")
    env = {**os.environ, "PYTHONPATH": REPO}
    done = subprocess.run(
        [sys.executable, "-m", "gaugeflow.plans.jobs", "copy-lines", "--input", f"{data_root()}/sf0.001",
         "--output", out, "--preview", "3", "--master", "local[2]"],
        env=env, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert "position" in done.stdout
    written = spark.read.option("lineSep", "\n").text(f"{out}/lines")
    lines = spark.read.parquet(f"{data_root()}/sf0.001/sensor_lines.parquet")
    assert written.count() == lines.count()
    assert written.exceptAll(lines.select("line")).count() == 0
