"""Mix sources to target weights by pivotal dependent rounding.

Every source gets a share of all words by its weight, at most a few times its
own size. A document's expected number of copies is its source's target over
its size; the whole part is taken, and the fractions are rounded in pairs: one
of two documents passes mass to the other until one of them has none or a whole
copy. Mass is counted in words, so a source's total stays what it was. Blocks of
a source are rounded in parallel, and what each leaves over meets in a reduction
tree; the one fraction left at its root is rounded to the nearest copy.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.common import checkpointed, documents, word_count

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
BLOCK_ROWS = 5_000
_TREE_WIDTH = 64
_NEAR = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Per ``source``: ``rows, source_size, target``, from rows of ``source, size``.

    Sources in order of their code points, null last, weigh ``weights`` in turn
    and share the sum of all sizes. A target stops at ``most_repeats`` times its
    source's size; the others share the excess until none is above.
    """
    totals = sizes.groupBy("source").agg(F.count("*").alias("rows"), F.sum("size").alias("source_size"))
    # After a range sort, a row's number is its place in its partition plus the rows of those before.
    placed = checkpointed(totals.orderBy(F.col("source").isNull(), "source").withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    before, offsets = 0, []
    for row in placed.groupBy(part.alias("part")).count().orderBy("part").collect():
        offsets.append((row["part"], before))
        before += row["count"]
    starts = placed.sparkSession.createDataFrame(offsets, "part long, start long")
    number = F.col("start") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    weight = F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int"))
    weighted = placed.withColumn("part", part).join(F.broadcast(starts), "part").select("source", "rows", "source_size", weight.alias("weight"))
    weighted = checkpointed(weighted.withColumn("most", most_repeats * F.col("source_size")))

    total = weighted.agg(F.sum("source_size")).first()[0] or 0
    level, former = 0.0, -1.0  # words for each unit of weight
    while level != former:
        full = F.col("most") <= F.lit(level) * F.col("weight")
        capped, free = weighted.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        former, level = level, max(level, (total - (capped or 0)) / free) if free else level
    target = F.least(F.col("most").cast("double"), F.lit(level) * F.col("weight"))
    return weighted.select("source", "rows", "source_size", target.alias("target"))


def _round_in_pairs(frame: pd.DataFrame, seed: str, key: str) -> pd.DataFrame:
    """Round ``part`` of all rows but one at most; the order and the random numbers depend on the rows alone.

    Of two rows with a fraction, one passes words to the other. Which one does
    is drawn so that both keep their expected parts.
    """
    frame = frame.sort_values([*dict.fromkeys(("size", "doc_id", key))], ascending=False, kind="stable", ignore_index=True)
    draws = np.random.default_rng(xxhash.xxh64_intdigest(seed)).random(len(frame)).tolist()
    parts, sizes = frame["part"].tolist(), frame["size"].tolist()
    held = -1  # the one row whose part is still a fraction
    for i, mine in enumerate(parts):
        if sizes[i] == 0:
            parts[i] = float(draws[i] < mine)
        elif held >= 0 and _NEAR < mine < 1 - _NEAR:
            other, ratio = parts[held], sizes[i] / sizes[held]
            rise = min(1 - other, mine * ratio)  # of the held row, if it takes words
            fall = min(other, (1 - mine) * ratio)  # if it gives some
            change = rise if draws[i] * (rise + fall) < fall else -fall
            parts[held], parts[i] = other + change, mine - change / ratio
        for k in (held, i):
            if k >= 0 and not _NEAR < parts[k] < 1 - _NEAR:
                parts[k] = float(round(parts[k]))
        held = next((k for k in (held, i) if k >= 0 and 0 < parts[k] < 1), -1)
    return frame.assign(part=parts)


def _rounding(seed: str, key: str):
    def settle(block, frame):
        return _round_in_pairs(frame, f"{seed}/{block[0]}/{block[1]}", key)

    return settle


def mix_sources(docs: DataFrame, seed: int = 0, key: str = "doc_id") -> DataFrame:
    """Number of ``copies`` of each row of ``doc_id, source, size`` in the mix.

    Returns these columns with ``source_size``, the source's ``target`` and
    ``copies``. The same rows and seed give the same mix. Rows without words
    are taken like others and add nothing; null sizes count as 0. Where ids may
    be null or repeated, ``key`` names a column that tells rows apart; it is kept.
    """
    names = [*dict.fromkeys(("doc_id", key))]
    rows = docs.select(*names, "source", F.coalesce("size", F.lit(0)).alias("size"))
    targets = source_targets(rows)
    whole = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    blocks = F.ceil(F.col("rows") / BLOCK_ROWS)
    targets = targets.select(F.col("source").alias("of"), "source_size", "target", whole.alias("copies"), blocks.alias("blocks"))
    level = (
        rows.join(targets, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("block", F.pmod(F.xxhash64("doc_id", "size", F.when(F.col("doc_id").isNull(), F.col(key))), "blocks"))
        .withColumn("part", F.col("copies") - F.floor("copies"))
        .withColumn("copies", F.floor("copies"))
        .drop("of")
    )
    settled, depth = [], 0
    most = targets.agg(F.max("blocks")).first()[0] or 1
    while True:
        level = checkpointed(level.groupBy("source", "block").applyInPandas(_rounding(f"{seed}/{depth}", key), level.schema))
        if most <= 1:
            break
        fraction = (F.col("part") > 0) & (F.col("part") < 1)
        settled.append(level.where(~fraction))
        level = level.where(fraction).withColumn("block", F.floor(F.col("block") / _TREE_WIDTH))
        most, depth = -(-most // _TREE_WIDTH), depth + 1
    for done in settled:
        level = level.unionByName(done)
    copies = F.col("copies") + F.round("part")
    return level.select(*names, "source", "size", "source_size", "target", copies.cast("long").alias("copies"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a mix of all documents' sources takes of each document."""
    sizes = documents(spark, tables_dir).select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(sizes).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
