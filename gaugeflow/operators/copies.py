"""Find files that were delivered again, under whatever name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.operators.running import Running, running_scan
from gaugeflow.session import materialize_small


def redelivered_files(lines: DataFrame, files: DataFrame, rows_per_block: int | None = None) -> DataFrame:
    """Per file with lines, the first file to land with the same content, and whether that is another one.

    Content is the lines in order, compared exactly. Each line is hashed with
    its place in the file, and the hashes of a file are combined in any order,
    so the lines of a large file are digested by many tasks and no text is
    shuffled. Files of equal digest are then compared line by line. If some
    differ, they are compared among themselves, so a clash of digests never
    makes two contents one.
    """
    hashed = lines.select(
        "file_name", "line_no", "line_id", F.xxhash64("line").alias("_first"), F.xxhash64(F.lit(1), "line").alias("_second")
    )
    placed = running_scan(
        hashed, ["file_name"], ["line_no", "line_id"], [Running("place", "count", F.lit(1), inclusive=False)], rows_per_block
    )
    digests = placed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.bit_xor(F.xxhash64("place", "_first")).alias("_a"),
        F.bit_xor(F.xxhash64("_second", "place")).alias("_b"),
    )
    landed = files.select("file_name", "landed_at")
    order = F.struct(F.col("landed_at").isNull(), "landed_at", "file_name")
    open_files = materialize_small(digests.join(landed, "file_name", "left").withColumn("_order", order))
    places = placed.select("file_name", "line_id", "place")
    found = []
    while True:
        firsts = open_files.groupBy("n_lines", "_a", "_b").agg(F.min("_order").getField("file_name").alias("first_file"))
        paired = open_files.join(firsts, ["n_lines", "_a", "_b"])
        other = F.col("file_name") != F.col("first_file")
        differing = materialize_small(_differing(paired.where(other), lines, places))
        same = paired.join(differing, "file_name", "left_anti")
        found.append(same.select("file_name", "n_lines", "first_file", other.alias("redelivered")))
        if not differing.count():
            break
        open_files = materialize_small(open_files.join(differing, "file_name", "left_semi"))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def _differing(pairs: DataFrame, lines: DataFrame, places: DataFrame) -> DataFrame:
    """Files of ``file_name, first_file`` pairs of equal length that differ in some line."""
    involved = pairs.select("file_name").unionByName(pairs.select(F.col("first_file").alias("file_name"))).distinct()
    texts = lines.select("file_name", "line_id", "line").join(involved, "file_name", "left_semi").join(places, ["file_name", "line_id"])
    ours = pairs.select("file_name", "first_file").join(texts, "file_name").select("file_name", "first_file", "place", "line")
    theirs = texts.join(pairs.select("first_file").distinct(), texts["file_name"] == F.col("first_file"), "left_semi")
    theirs = theirs.select(F.col("file_name").alias("first_file"), "place", F.col("line").alias("_line"))
    return ours.join(theirs, ["first_file", "place"]).where("line != _line").select("file_name").distinct()


def merge_routes(typed_lines: DataFrame, readings: DataFrame) -> DataFrame:
    """Every distinct reading of landed lines and log once: ``ts, sensor, value, n_lines, n_log``.

    The counts say how often each route delivered it. Values are compared as
    numbers: 0.0 is -0.0, and NaN is NaN; null is only null.
    """
    columns = ("ts", "sensor", "value")
    by_line = typed_lines.select(*columns, F.lit(1).alias("line"), F.lit(0).alias("log"))
    by_log = readings.select(*columns, F.lit(0).alias("line"), F.lit(1).alias("log"))
    return by_line.unionByName(by_log).groupBy(*columns).agg(F.sum("line").alias("n_lines"), F.sum("log").alias("n_log"))
