"""Remove boilerplate lines, those found on many distinct sites.

A line's spread is the number of distinct sources that hold it. HyperLogLog
sketches per line hash give it for all lines in one aggregation; lines near the
threshold are counted exactly. Of each line that is spread widely, the first
copy stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.common import NOT_SPACES, checkpointed, documents, let

LEAST_SITES = 5
# Sketches of 2^12 registers err by under 2%; estimates this near the threshold are replaced by exact counts.
SKETCH_BITS = 12
NEAR = 0.15


def widespread_lines(lines: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """Lines held by at least ``least_sites`` sites, as ``line, size, first``.

    ``lines`` has ``line`` (a hash), ``size``, ``site`` and a sortable ``at``;
    ``first`` is a line's least ``at``.
    """
    key = ("line", "size")
    spread = checkpointed(
        lines.groupBy(*key)
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"), F.min("at").alias("first"))
        .where(F.col("sites") >= least_sites * (1 - NEAR))
    )
    near = spread.where(F.col("sites") <= least_sites * (1 + NEAR))
    exact = (
        lines.join(near.select(*key, "first"), list(key))
        .select(*key, "first", "site").distinct()
        .groupBy(*key, "first").agg(F.count("*").alias("sites"))
        .where(F.col("sites") >= least_sites)
    )
    sure = spread.where(F.col("sites") > least_sites * (1 + NEAR))
    return sure.select(*key, "first").unionByName(exact.select(*key, "first"))


def remove_widespread_lines(docs: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """Drop widely spread lines from ``text``; adds ``n_lines`` and ``n_removed``.

    Lines without a word stay and aren't counted as boilerplate. A null source
    counts as one more site. Null texts stay null with no lines; other columns
    are kept.
    """
    parts = F.split("text", "\n")
    identity = [F.xxhash64("doc_id", "text").alias("row"), F.col("doc_id").alias("id")]
    lines = checkpointed(
        docs.select(*identity, F.coalesce("source", F.lit("")).alias("site"), F.posexplode(parts).alias("place", "content"))
        .where(F.col("content").rlike(NOT_SPACES))
        .select(F.xxhash64("content").alias("line"), F.length("content").alias("size"), "site", F.struct("id", "row", "place").alias("at"))
    )
    spread = widespread_lines(lines, least_sites)
    removed = (
        lines.join(spread, ["line", "size"])
        .where(~F.col("at").eqNullSafe(F.col("first")))
        .groupBy(F.col("at.row").alias("removed_row"))
        .agg(F.collect_set("at.place").alias("removed_places"))
    )
    kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), "removed_places")
    cleaned = F.when(F.col("removed_places").isNull(), F.col("text")).otherwise(
        F.array_join(let(parts, lambda all_lines: F.transform(kept, lambda i: F.get(all_lines, i))), "\n")
    )
    joined = docs.withColumn("removed_row", F.xxhash64("doc_id", "text")).join(removed, "removed_row", "left")
    return joined.select(
        *(cleaned.alias("text") if c == "text" else F.col(c) for c in docs.columns if c not in ("n_lines", "n_removed")),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(parts)).alias("n_lines"),
        F.coalesce(F.size("removed_places"), F.lit(0)).alias("n_removed"),
    )


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that other sites hold too."""
    return remove_widespread_lines(documents(spark, tables_dir)).select("doc_id", "text", "n_lines", "n_removed")
