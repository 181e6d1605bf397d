"""Attach a per-key table to a large, possibly skewed, table.

A per-key table (one row per sensor, per file) grows with the data, so it is
broadcast only after its row count is measured. Beyond that bound the join
shuffles, and keys of the large side that hold more than ``hot_rows`` rows are
salted: their rows are spread over several salt values and the matching
per-key row is replicated once per salt. The list of hot keys is itself
bounded (at most ``rows / hot_rows`` entries), so it can always be broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.session import materialize_small

# Largest per-key table sent whole to every task.
BROADCAST_ROWS = 1_000_000
# Rows of one key handled by one task in the shuffled join.
HOT_ROWS = 2_000_000


def attach_per_key(
    large: DataFrame,
    per_key: DataFrame,
    keys: Sequence[str],
    broadcast_rows: int = BROADCAST_ROWS,
    hot_rows: int = HOT_ROWS,
) -> DataFrame:
    """Left join ``per_key`` (unique on ``keys``) onto ``large``."""
    keys = list(keys)
    per_key = materialize_small(per_key)
    if per_key.count() <= broadcast_rows:
        return large.join(F.broadcast(per_key), on=keys, how="left")
    hot = (
        large.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > F.lit(hot_rows))
        .select(*keys, F.ceil(F.col("_n") / F.lit(hot_rows)).cast("int").alias("_salts"))
    )
    salted_large = large.join(F.broadcast(hot), on=keys, how="left").withColumn(
        "_salt",
        F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(
            F.pmod(F.xxhash64(*[F.col(c) for c in large.columns]), F.col("_salts"))
        ).cast("int"),
    ).drop("_salts")
    salted_keys = per_key.join(F.broadcast(hot), on=keys, how="left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - F.lit(1)))
    ).drop("_salts")
    return salted_large.join(salted_keys, on=[*keys, "_salt"], how="left").drop("_salt")
