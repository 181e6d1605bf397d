"""Whitening against numpy's own eigenvectors, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeflow.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string"


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1, 0], [-1, 0, 1], [3, 3, 1, 1], [7], [1e8, 1, 1e-8], list(range(40)), [0, 0]])
def test_components_of_a_known_matrix(values):
    size = len(values)
    basis = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]
    matrix = basis * np.array(values, float) @ basis.T
    found, vectors = whitening.leading_components((matrix + matrix.T) / 2, size)
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-13 * max(1, max(map(abs, values))))
    assert np.allclose(vectors.T @ vectors, np.eye(size), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12 * max(1, max(map(abs, values))))


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((400, 7)) * np.arange(1, 8)).astype(np.float32)
    rows = [(i, vector.tolist(), "x") for i, vector in enumerate(vectors)] + [(0, vectors[0].tolist(), "again")] * 50
    rows += [(900, None, ""), (901, [1.0, None] + [0.0] * 5, ""), (902, [float("nan")] * 7, ""), (903, [float("-inf")] * 7, ""), (904, [], "")]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).orderBy("vec_id").collect()
    assert len(found) == 450
    steps = np.unique(np.floor(vectors.astype(float) * 256).astype(np.int64), axis=0)
    spread = np.cov(steps.T, bias=True)
    values, directions = np.linalg.eigh(spread)
    every = np.floor(np.array([row["embedding"] for row in found], float) * 256)
    want = (every - steps.mean(axis=0)) @ directions[:, :-5:-1] / np.sqrt(values[:-5:-1])
    got = np.array([row["whitened"] for row in found])
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-10) and np.allclose((got * want).sum(axis=0) ** 2, (want**2).sum(axis=0) ** 2)
    assert np.allclose(found[0]["explained"], values[:-5:-1] / values.sum()) and found[0]["identity_error"] < 1e-10
    deviation = [sum((len(steps) * int(x) - int(s)) ** 2 for x, s in zip(row, steps.sum(axis=0))) for row in every]
    assert [row["deviation"] for row in found] == deviation and {row["n"] for row in found} == {len(steps)}


def test_tables_without_spread(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], SCHEMA)
    assert [(row["deviation"], row["whitened"]) for row in whitening.whiten(rows).collect()] == [(0, []), (0, [])]
    assert whitening.whiten(rows.limit(0)).collect() == []
    assert whitening.whiten(rows.withColumn("embedding", F.lit(None).cast("array<float>"))).collect() == []
    with pytest.raises(ValueError, match="lengths"):
        whitening.whiten(rows.unionByName(spark.createDataFrame([(3, [1.0], "")], SCHEMA)))


def test_one_row_for_each_component(spark, sf0001):
    rows = whitening.whitened_embeddings(spark, sf0001)
    assert rows.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert {row["component"]: row["count"] for row in rows.groupBy("component").count().collect()} == dict.fromkeys((1, 2, 3, 4), 500)
