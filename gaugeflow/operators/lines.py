"""Operators over landed text lines: arrival numbering, parsing and validation.

Lines arrive file by file. Their arrival order is the ``landed_at`` of their
file, then the file name, then the line number (then ``line_id`` to break
ties). Files missing from the landing log come after all others.

``number_lines`` turns that order into a dense 0-based ``seq`` without ever
sorting the whole table in one task: file offsets come from a prefix sum over
the per-file line counts (a small table), and positions within a file come from
a blocked running count keyed by file, so even a file holding a third of all
lines is numbered by many tasks. The file offset enters as the starting state
of that scan, through the small per-block carry table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions import parsing
from gaugeflow.operators.blocks import BlockPlan, dense_plan, resolve_rows_per_block
from gaugeflow.operators.running import Running, running_scan
from gaugeflow.session import materialize_small


def file_offsets(
    lines: DataFrame,
    files: DataFrame,
    rows_per_block: int | None = None,
) -> DataFrame:
    """Per file: ``file_name, n_lines, offset`` (lines in all earlier files)."""
    counts = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"))
    landed = files.select("file_name", F.unix_micros("landed_at").alias("_landed_us"))
    per_file = counts.join(landed, on="file_name", how="left")
    # There are never more files than lines: when the lines fit in one block,
    # so do the files, and no pass over the per-file counts is needed. Files
    # missing from the landing log (null time) sort last, in their own block.
    limit = resolve_rows_per_block(lines, rows_per_block)
    plan = BlockPlan((), True) if lines.count() <= limit else None
    if plan is None:
        # Several passes follow (count, quantiles, scan): compute the per-file
        # counts, one row per file, once.
        per_file = materialize_small(per_file)
    scanned = running_scan(
        per_file,
        keys=[],
        order=["_landed_us", "file_name"],
        aggs=[Running("offset", "sum", "n_lines", inclusive=False)],
        rows_per_block=rows_per_block,
        plan=plan,
    )
    return scanned.select("file_name", "n_lines", F.coalesce("offset", F.lit(0)).cast("long").alias("offset"))


# Lines that one task numbers, about; it sorts them in memory.
LINES_PER_TASK = 250_000


def _numbering_tasks(lines: DataFrame) -> int | None:
    """Tasks that keep the lines of each bounded; None where one for each core is enough.

    The session's number of partitions keeps no such bound: adaptive execution
    joins small ones, by their compressed size, until a task has millions of lines.
    """
    tasks = lines.count() // LINES_PER_TASK + 1
    return tasks if tasks > lines.sparkSession.sparkContext.defaultParallelism else None


def number_lines(
    lines: DataFrame,
    files: DataFrame,
    rows_per_block: int | None = None,
    order: tuple[str, ...] = ("line_no", "line_id"),
) -> DataFrame:
    """Add ``seq``, the 0-based arrival position of every line across all files.

    Every line is numbered: malformed, empty and repeated ones too, so ``seq``
    is a permutation of ``0 .. n-1``. ``order`` orders lines within a file.
    """
    offsets = file_offsets(lines, files, rows_per_block).select(
        "file_name", F.col("offset").alias("seq"), F.col("offset").alias("_rows")
    )
    numbered = running_scan(
        lines,
        keys=["file_name"],
        order=list(order),
        aggs=[Running("seq", "count", F.lit(1), inclusive=False)],
        rows_per_block=rows_per_block,
        init=offsets,
        tasks=_numbering_tasks(lines),
    )
    return numbered.withColumn("seq", F.col("seq").cast("long"))


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``ts``, ``sensor``, ``value`` (null when malformed) and ``reason``."""
    parsed = parsing.parse_columns(F.col(line_col))
    good = parsed["reason"].isNull()
    return lines.select(
        "*",
        F.when(good, parsed["ts"]).alias("ts"),
        F.when(good, parsed["sensor"]).alias("sensor"),
        F.when(good, parsed["value"]).alias("value"),
        parsed["reason"].alias("reason"),
    )


def well_formed(classified: DataFrame) -> DataFrame:
    """The rows of ``classify_lines`` that parsed."""
    return classified.where(F.col("reason").isNull())


def quarantine(classified: DataFrame) -> DataFrame:
    """Malformed lines with their first failing reason, copied unchanged."""
    return classified.where(F.col("reason").isNotNull()).select(
        "line_id", "file_name", "line_no", "line", "reason"
    )


def parse_strict(lines: DataFrame) -> DataFrame:
    """Parse every line, or fail naming the first malformed one.

    All lines are looked at before any row is returned, so a caller never gets a part of a bad table.
    """
    classified = classify_lines(lines)
    bad = classified.where(F.col("reason").isNotNull()).select("line_id", "reason", F.substring("line", 1, 200).alias("line"))
    first = bad.orderBy("line_id").limit(1).collect()
    if first:
        raise ValueError(f"malformed line {first[0]['line_id']} ({first[0]['reason']}): {first[0]['line']}")
    return classified.select("line_id", "ts", "sensor", "value")


def ingest(
    lines: DataFrame,
    files: DataFrame,
    rows_per_block: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Typed readings with arrival positions, and the quarantine of malformed lines.

    Positions are numbered over all lines, so ``seq`` has gaps where malformed
    lines were. Nothing is deduplicated. Lines are parsed after the numbering
    shuffle, by as many tasks as there are (file, block) groups; the parsed
    fields are about as wide as the text, so parsing first would not shrink
    the shuffle. The quarantine needs no positions and skips the numbering.
    """
    numbered = classify_lines(number_lines(lines, files, rows_per_block))
    typed = well_formed(numbered).select(
        "seq",
        "line_id",
        "file_name",
        F.col("ts").cast("long"),
        F.col("sensor").cast("string"),
        F.col("value").cast("double"),
    )
    check_reading_schema(typed)
    return typed, quarantine(classify_lines(lines))


# Types every typed readings table must have.
READING_TYPES = {"seq": "bigint", "ts": "bigint", "sensor": "string", "value": "double"}


def check_reading_schema(df: DataFrame) -> None:
    """Fail unless ``df`` has the typed reading columns with their types."""
    types = dict(df.dtypes)
    wrong = {c: types.get(c) for c, t in READING_TYPES.items() if types.get(c) != t}
    if wrong:
        raise TypeError(f"typed readings have wrong or missing columns: {wrong}; expected {READING_TYPES}")


def position_plan(lines: DataFrame, rows_per_block: int | None = None) -> BlockPlan:
    """Block cuts for the ``seq`` of numbered lines, which runs densely from 0."""
    return dense_plan(lines.count(), resolve_rows_per_block(lines, rows_per_block))


def file_report(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per landed file: its landing facts, line count, and malformed lines by reason."""
    # The reason is computed once per line, below the aggregation; each count
    # then only compares a short string.
    reasons = lines.select("file_name", parsing.reason(F.col("line")).alias("reason"))
    reason = F.col("reason")

    def n_reason(name: str):
        return F.count(F.when(reason == F.lit(name), F.lit(1))).alias(f"n_{name}")

    per_file = reasons.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(reason.isNull(), F.lit(1))).alias("n_good"),
        *[n_reason(r) for r in parsing.REASONS],
    )
    landed = files.select("file_name", "landed_at", "gateway")
    joined = landed.join(per_file, on="file_name", how="full_outer")
    counts = ["n_lines", "n_good", *[f"n_{r}" for r in parsing.REASONS]]
    return joined.select(
        "file_name",
        "landed_at",
        "gateway",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
    )


def first_lines(lines: DataFrame, files: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` lines in arrival order, numbered from 0: a distributed top-n; only these lines are numbered."""
    order = [F.col("landed_at").isNull(), "landed_at", "file_name", "line_no", "line_id"]
    landed = lines.join(files.select("file_name", "landed_at"), "file_name", "left")
    first = landed.orderBy(*order).limit(n)
    position = F.row_number().over(Window.orderBy(*order)) - 1
    return first.select("line_id", position.cast("long").alias("position"), "line")
