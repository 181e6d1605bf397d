"""Prepare the ``documents`` table for training a language model.

Toxic documents go, then boilerplate lines, then near duplicates; the rest is
mixed to the sources' target weights and encoded. Each stage takes all that the
one before kept, which is written to a table in between. Ids may be null or
repeated, so ``row_key`` tells rows apart from the first stage to the mix.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.common import documents, shared_folder, word_count, written
from gaugeflow.llm.line_spread import remove_widespread_lines
from gaugeflow.llm.mixing import mix_sources
from gaugeflow.llm.shingle_join import near_duplicates
from gaugeflow.llm.tokenizing import encode_texts
from gaugeflow.llm.toxicity import fit_toxicity, labelled_documents, score_toxicity

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
KEYED = (*COLUMNS, "row_key")


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for each row. New numbers are written with the rows, so that every pass reads the same."""
    return docs if "row_key" in docs.columns else written(docs.withColumn("row_key", F.monotonically_increasing_id()))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on the ``labels`` table, doesn't take for toxic, with new row keys.

    All stay if the labels don't tell toxic texts from clean ones.
    """
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    model = fit_toxicity(labelled_documents(docs, labels))
    kept = score_toxicity(docs, model).where("predicted = 0") if model.has_features else docs
    return kept.select(*COLUMNS, F.monotonically_increasing_id().alias("row_key"))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that many sources hold. One that had nothing else goes."""
    cleaned = remove_widespread_lines(with_row_keys(docs)).where("n_removed = 0 or length(trim(text)) > 0")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*KEYED)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of near duplicates, that with the least id. A null id comes last."""
    docs = with_row_keys(docs)
    groups = near_duplicates(docs.select(F.col("row_key").alias("doc_id"), "text")).select(F.col("doc_id").alias("row_key"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    first = groups.join(docs.select("row_key", "doc_id"), "row_key").groupBy("component_id").agg(F.min(order).alias("first"))
    return docs.join(first.select("first.row_key"), "row_key", "left_semi").select(*KEYED)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each row as often as the mix of sources takes it."""
    docs = with_row_keys(docs)
    mix = mix_sources(docs.select("doc_id", "row_key", "source", word_count(F.col("text")).alias("size")), key="row_key")
    copies = mix.where("copies > 0").select("row_key", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    return docs.join(copies, "row_key").select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, as packed little-endian unsigned 32-bit integers."""
    encoded = encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encoded.select("doc_id", "lang", "source", "token_ids", (F.length("token_ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_to_weights),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is a table in the shared checkpoint folder."""
    docs = documents(spark, tables_dir)
    folder = shared_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
