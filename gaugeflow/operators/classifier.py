"""Score every reading for the chance that it is a sensor fault.

Features describe a reading against its own sensor's typical values:

- flags for a missing value, NaN, an infinity and the ``-999`` sentinel;
- a robust distance from the sensor's median, in units of its interquartile
  spread (both from one ``percentile_approx`` pass per sensor);
- a flag for whole-number values.

A logistic regression (Spark ML) learns from the verdicts in force. Readings
whose ``seq`` is a multiple of ``holdout_mod`` are held out: their verdicts
never reach training, and the area under the ROC curve on them is reported.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.operators.joins import attach_per_key
from gaugeflow.operators.labels import label_verdicts

log = logging.getLogger(__name__)

# Sentinel value some devices send instead of a reading.
SENTINEL = -999.0

FEATURES = ("is_null", "is_nan", "is_inf", "is_sentinel", "log_dist", "far", "is_whole")


@dataclass
class FaultScores:
    """Scores for every reading and the hold-out area under the ROC curve."""

    scores: DataFrame
    holdout_auc: float


def sensor_profiles(readings: DataFrame) -> DataFrame:
    """Per sensor: median and robust spread of its finite, non-sentinel values."""
    usable = readings.where(
        F.col("value").isNotNull() & ~F.isnan("value")
        & (F.abs("value") < F.lit(float("inf"))) & (F.col("value") != F.lit(SENTINEL))
    )
    q = usable.groupBy("sensor").agg(F.percentile_approx("value", [0.25, 0.5, 0.75], 1000).alias("_q"))
    spread = (F.col("_q")[2] - F.col("_q")[0]) / F.lit(1.349)
    return q.select("sensor", F.col("_q")[1].alias("median"), spread.alias("spread"))


def reading_features(readings: DataFrame) -> DataFrame:
    """``seq`` and the numeric features of every reading; never null."""
    profiled = attach_per_key(readings.select("seq", "sensor", "value"), sensor_profiles(readings), ["sensor"])
    v = F.col("value")
    finite = v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))
    dist = F.abs(v - F.col("median")) / F.greatest(F.col("spread"), F.lit(1e-6))
    usable = finite & (v != F.lit(SENTINEL)) & F.col("median").isNotNull()
    safe_dist = F.when(usable, dist).otherwise(F.lit(0.0))
    return profiled.select(
        "seq",
        v.isNull().cast("double").alias("is_null"),
        F.coalesce(F.isnan(v), F.lit(False)).cast("double").alias("is_nan"),
        F.coalesce(v.isNotNull() & ~F.isnan(v) & (F.abs(v) == F.lit(float("inf"))), F.lit(False)).cast("double").alias("is_inf"),
        F.coalesce(v == F.lit(SENTINEL), F.lit(False)).cast("double").alias("is_sentinel"),
        F.log1p(F.least(safe_dist, F.lit(1e6))).alias("log_dist"),
        (safe_dist > F.lit(10.0)).cast("double").alias("far"),
        F.coalesce(finite & (v == F.round(v, 0)), F.lit(False)).cast("double").alias("is_whole"),
    )


def score_faults(readings: DataFrame, labels: DataFrame, holdout_mod: int = 5) -> FaultScores:
    """Train on verdicts outside the hold-out and score every reading."""
    features = reading_features(readings)
    verdicts = label_verdicts(labels).select("seq", F.col("fault").cast("double").alias("label"))
    # Verdicts cover a few percent of readings; the labelled rows are kept
    # while the model is fitted and evaluated instead of being recomputed.
    labelled = features.join(verdicts, on="seq", how="inner").persist()
    try:
        in_holdout = F.pmod(F.col("seq"), F.lit(holdout_mod)) == F.lit(0)
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        train = assembler.transform(labelled.where(~in_holdout))
        model = LogisticRegression(maxIter=30, regParam=0.001, labelCol="label").fit(train)
        holdout = model.transform(assembler.transform(labelled.where(in_holdout)))
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="rawPrediction", labelCol="label", metricName="areaUnderROC"
        ).evaluate(holdout)
    finally:
        labelled.unpersist()
    log.info("fault classifier hold-out AUC: %.4f", auc)
    scored = model.transform(assembler.transform(features))
    scores = scored.select("seq", vector_to_array("probability")[1].alias("fault_score"))
    return FaultScores(scores, float(auc))
