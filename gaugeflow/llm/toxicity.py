"""Toxicity scores from a linear classifier over character n-grams.

Features are the distinct byte n-grams of a text, each scaled by its naive
Bayes log-count ratio between toxic and clean texts. A logistic regression
over the scaled features gives the score. The classifier is fitted on a bounded
sample of the labelled rows; every document is scored over its whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.common import checkpointed, documents, held_out

N_GRAMS = (4, 5)
BUCKET_BITS = 21
# Bounds of the fit: labelled texts used, characters' n-grams kept, and tasks that count them.
SAMPLE_ROWS = 30_000
FEATURES = 20_000
COUNTING_TASKS = 12
# The scaled features are small, so that a few tasks make the rounds of the fit short.
FITTING_TASKS = 3
# A feature's class shares must differ by this many standard errors.
LEAST_DEVIATION = 4.0
_BYTES_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Hash bucket to weight; zero where a bucket is no feature."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    @property
    def has_features(self) -> bool:
        """False where there was nothing to tell toxic texts from clean ones by."""
        return bool(self.buckets.any())


def gram_buckets(text: str | None) -> list[np.ndarray]:
    """Hash buckets of all n-grams of a text, lower-cased, with a space at both ends, in pieces of bounded size."""
    data = np.frombuffer(b" " + (text or "").encode("utf-8", "surrogatepass").lower() + b" ", np.uint8)
    found = []
    for first in range(0, len(data), _BYTES_AT_ONCE):
        piece = data[first : first + _BYTES_AT_ONCE + max(N_GRAMS) - 1].astype(np.uint32)
        for n in N_GRAMS:
            if len(piece) < n:
                continue
            size = len(piece) - n + 1
            hashes = np.full(size, n, np.uint32)
            for k in range(n):
                hashes *= np.uint32(0x01000193)
                hashes += piece[k : k + size]
            hashes *= np.uint32(0x9E3779B1)
            found.append(hashes >> np.uint32(32 - BUCKET_BITS))
    return found


def _distinct(text: str | None, wanted: np.ndarray | None = None) -> np.ndarray:
    """Distinct buckets of a text, or the distinct positive entries that ``wanted`` has for them."""
    found = gram_buckets(text)
    if wanted is not None:
        found = [hits[hits > 0] for hits in (wanted[x] for x in found)]
    return np.unique(np.concatenate(found)) if found else np.empty(0, np.int64)


def _count_grams(frames):
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    for frame in frames:
        for text, label in zip(frame["text"], frame["label"]):
            counts[int(label), _distinct(text)] += 1
    seen = np.flatnonzero(counts.sum(axis=0))
    for part in np.array_split(seen, max(1, len(seen) // 100_000)):
        yield pd.DataFrame({"bucket": part, "clean": counts[0, part], "toxic": counts[1, part]})


def fit_toxicity(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, features: int = FEATURES) -> ToxicityModel:
    """Fit on ``doc_id, text, label`` (0 or 1).

    At most ``sample_rows`` rows are used, those with the smallest hash of
    their id; rows with a null label are ignored. With one class only, no
    feature is kept and the score is that class's share.
    """
    spark = labelled.sparkSession
    rows = labelled.where("label in (0, 1)").select("text", "label", F.xxhash64("doc_id").alias("order"))
    share = min(1.0, 1.05 * sample_rows / max(1, labelled.where("label in (0, 1)").count()))
    if share < 1:
        rows = rows.where(F.col("order") < F.lit(int(share * 2**64) - 2**63))
    sample = checkpointed(rows.repartition(COUNTING_TASKS, "order").select("text", "label"))

    sizes = {x["label"]: x["count"] for x in sample.groupBy("label").count().collect()}
    clean_size, toxic_size = sizes.get(0, 0), sizes.get(1, 0)
    total = clean_size + toxic_size
    nothing = np.zeros(1 << BUCKET_BITS, np.int32)
    if not clean_size or not toxic_size:
        prior = (toxic_size + 1) / (total + 2)
        return ToxicityModel(nothing, np.zeros(1), float(np.log(prior / (1 - prior))))

    counted = sample.mapInPandas(_count_grams, "bucket int, clean long, toxic long")
    by_bucket = counted.groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    both = (F.col("clean") + F.col("toxic")) / F.lit(float(total))
    gap = F.col("toxic") / F.lit(float(toxic_size)) - F.col("clean") / F.lit(float(clean_size))
    error = F.sqrt(both * (1 - both) * F.lit(1 / clean_size + 1 / toxic_size)) + F.lit(1e-9)
    ratio = F.log((F.col("toxic") + 1) / F.lit(toxic_size + 2.0)) - F.log((F.col("clean") + 1) / F.lit(clean_size + 2.0))
    chosen = (
        by_bucket.select("bucket", (F.abs(gap) / error).alias("deviation"), ratio.alias("ratio"))
        .where(F.col("deviation") >= LEAST_DEVIATION)
        .orderBy(F.desc("deviation"), "bucket")
        .limit(features)
        .toPandas()
    )
    slots = nothing.copy()
    slots[chosen["bucket"]] = np.arange(1, len(chosen) + 1)
    ratios = np.concatenate(([0.0], chosen["ratio"]))
    shared = spark.sparkContext.broadcast(slots)

    @F.udf(VectorUDT())
    def scaled(text):
        hits = _distinct(text, shared.value)
        return Vectors.sparse(len(ratios), hits, ratios[hits])

    vectors = sample.select(scaled("text").alias("features"), F.col("label").cast("double").alias("label"))
    model = LogisticRegression(regParam=1e-4, standardization=False, maxIter=30).fit(checkpointed(vectors).coalesce(FITTING_TASKS))
    return ToxicityModel(slots, model.coefficients.toArray() * ratios, float(model.intercept))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher is likelier toxic) and ``predicted`` (1 from a score of 0.5) to every row.

    Null and empty texts have no features and score by the intercept. Columns
    of the input named like the added ones are replaced.
    """
    # Plain arrays, so that workers need not have this package.
    shared, intercept = docs.sparkSession.sparkContext.broadcast((model.buckets, model.weights)), model.intercept

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        buckets, weights = shared.value
        sums = np.array([weights[_distinct(text, buckets)].sum() for text in texts]) + intercept
        return pd.Series(1 / (1 + np.exp(-np.clip(sums, -700, 700))))

    return docs.withColumn("score", score("text")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Training rows ``doc_id, text, label``: labelled documents outside the held-out fifth."""
    marks = labels.where(~held_out("doc_id", 5)).select("doc_id", F.col("toxic").alias("label")).where("label is not null")
    return docs.select("doc_id", "text").join(marks, "doc_id")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a fifth of the ids is held out from training and marked ``held_out``."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    model = fit_toxicity(labelled_documents(docs, labels))
    return score_toxicity(docs, model).select("doc_id", held_out("doc_id", 5).alias("held_out"), "score", "predicted")
