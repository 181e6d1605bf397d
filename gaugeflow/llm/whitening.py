"""Whiten embeddings along the main directions of their spread.

The covariance of the distinct vectors is gathered by Spark as one small matrix.
Its eigenvectors come from spectral divide and conquer: the polar factor of the
matrix less a shift has eigenvalue 1 where the matrix lies above the shift and
-1 where it lies below, so that half of it plus the identity projects on the
upper part. Each part is split again until single directions are left. The
polar factor comes from the QR-based Halley iteration with dynamic weights,
which takes at most a handful of steps, however close a shift lies to an
eigenvalue.

Each vector is then whitened by a matrix of one column for each direction,
which goes to every task. Both matrices grow with the length of a vector only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.common import written

# Steps to which vector entries are rounded down, for each unit.
STEPS = 256
COMPONENTS = 4

_EPS = np.finfo(float).eps
# Where to look for a gap between eigenvalues, as distances from their mean in units of their spread.
_SHIFTS = (0.0, 0.13, -0.13, 0.29, -0.29, 0.47, -0.47, 0.71, -0.71, 0.05, -0.05)


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix."""
    current = matrix / np.linalg.norm(matrix)
    identity = np.eye(len(matrix))
    least = _EPS / len(matrix)
    for _ in range(12):
        square = least * least
        root = np.cbrt(4 * (1 - square) / square**2)
        a = np.sqrt(1 + root) + np.sqrt(8 - 4 * root + 8 * (2 - square) / (square * np.sqrt(1 + root))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        upper, lower = np.split(np.linalg.qr(np.vstack([np.sqrt(c) * current, identity]))[0], 2)
        after = b / c * current + (a - b / c) / np.sqrt(c) * upper @ lower.T
        after = (after + after.T) / 2
        change = np.linalg.norm(after - current)
        current = after
        least = min(1.0, least * (a + b * square) / (1 + c * square))
        if change < _EPS ** (1 / 3) and 1 - least < 10 * _EPS:
            break
    return current


def _orthonormal(projector: np.ndarray, rank: int) -> np.ndarray:
    """A basis of the subspace that a projector keeps."""
    guess = np.random.default_rng(len(projector)).standard_normal((len(projector), rank))
    for _ in range(2):
        guess = np.linalg.qr(projector @ guess)[0]
    return guess


def _split(matrix: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of the parts above and below a shift; None if an eigenvalue lies on it or all lie on one side."""
    identity = np.eye(len(matrix))
    projector = (polar_factor(matrix - shift * identity) + identity) / 2
    rank = round(np.trace(projector))
    if not 0 < rank < len(matrix) or np.abs(projector @ projector - projector).max() > 1e-10:
        return None
    return _orthonormal(projector, rank), _orthonormal(identity - projector, len(matrix) - rank)


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their eigenvectors as columns."""
    negligible = len(matrix) * _EPS * np.linalg.norm(matrix)

    def parts(part: np.ndarray, basis: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        middle = np.trace(part) / len(part)
        spread = np.linalg.norm(part - middle * np.eye(len(part))) / np.sqrt(len(part))
        if spread <= negligible:
            # All directions of this part spread alike, so any of them will do.
            yield from ((vector @ matrix @ vector, vector) for vector in basis.T)
            return
        halves = next(filter(None, (_split(part, middle + step * spread) for step in _SHIFTS)), None)
        if halves is None:
            raise ArithmeticError("no gap found between the eigenvalues")
        for half in halves:
            inner = half.T @ part @ half
            yield from parts((inner + inner.T) / 2, basis @ half)

    found = []
    for component in parts(matrix, np.eye(len(matrix))):
        found.append(component)
        if len(found) == count:
            break
    return np.array([value for value, _ in found]), np.column_stack([vector for _, vector in found])


def whole_steps(embedding: Column) -> Column:
    """Each entry as a whole number of steps, rounded down."""
    return F.transform(embedding, lambda entry: F.floor(entry.cast("double") * STEPS).cast("long"))


def usable(embedding: Column) -> Column:
    """True for vectors of at least one entry, all of them finite numbers."""
    finite = F.forall(embedding, lambda entry: entry.isNotNull() & ~F.isnan(entry) & (F.abs(entry) < float("inf")))
    return F.coalesce((F.size(embedding) > 0) & finite, F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(vectors: DataFrame, name: str) -> tuple[int, np.ndarray]:
    """Number of vectors, and their exact sum."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, sums = 0, 0
        for batch in batches:
            if batch.num_rows:
                rows += batch.num_rows
                sums = sums + _matrix(batch.column(0)).sum(axis=0)
        if rows:
            yield pa.RecordBatch.from_pydict({"rows": [rows], "sums": [sums.tolist()]})

    kind = vectors.schema[name].dataType.elementType.simpleString()
    parts = vectors.select(name).mapInArrow(add, f"rows long, sums array<{kind}>")
    found = parts.select("rows", F.posexplode("sums").alias("at", "sum")).groupBy("at").agg(F.sum("rows"), F.sum("sum")).orderBy("at").collect()
    return (found[0][1], np.array([row[2] for row in found])) if found else (0, np.empty(0))


def covariance(vectors: DataFrame, name: str) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, their exact sum, and their covariance, centred before multiplying and divided by that number."""
    rows, sums = _sums(vectors, name)
    if not rows:
        return 0, sums, np.empty((0, 0))
    mean = sums / rows

    def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((len(mean), len(mean)))
        for batch in batches:
            if batch.num_rows:
                centred = _matrix(batch.column(0)) - mean
                products += centred.T @ centred
        yield pa.RecordBatch.from_pydict({"at": range(len(mean)), "products": products.tolist()})

    parts = vectors.select(name).mapInArrow(multiply, "at long, products array<double>")
    total = vector_to_array(Summarizer.sum(array_to_vector("products")))
    found = parts.groupBy("at").agg(total.alias("products")).orderBy("at").collect()
    return rows, sums, np.array([row["products"] for row in found]) / rows


def whiten(embeddings: DataFrame, count: int = COMPONENTS, embedding: str = "embedding") -> DataFrame:
    """Rows with a usable vector, with ``n, deviation, whitened, explained`` and ``identity_error``.

    Vectors count in whole steps. The mean and the spread are those of the
    distinct vectors, ``n`` in number, so copies don't pull on them.
    ``whitened`` holds the row's place along each of up to ``count``
    directions, of unit variance; ``explained`` each direction's share of the
    whole variance. ``deviation`` is n squared times the squared distance
    from the mean, null where that doesn't fit a long. ``identity_error`` tells
    how far the covariance of the whitened vectors is from the identity.

    Vectors that are null, empty or hold null, NaN or infinite entries are left
    out; repeated rows all stay. Directions without any spread are left out,
    so a table of one distinct vector has no components. Vectors of different
    lengths are an error. Columns of the five names are replaced.
    """
    rows = embeddings.where(usable(F.col(embedding))).withColumn("_steps", whole_steps(F.col(embedding)))
    lengths = [row[0] for row in rows.select(F.size("_steps")).distinct().limit(2).collect()]
    if len(lengths) > 1:
        raise ValueError(f"vectors of different lengths: {sorted(lengths)}")
    distinct = written(rows.select("_steps").distinct())
    n, sums, spread = covariance(distinct, "_steps")
    values, vectors = leading_components(spread, min(count, len(spread))) if n else (np.empty(0), np.empty((0, 0)))
    kept = values > len(spread) * _EPS * np.trace(spread)
    values, scaled = values[kept], vectors[:, kept] / np.sqrt(values[kept])
    mean = sums / max(1, n)
    limit = float(2**62)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = _matrix(batch.column("_steps")) if batch.num_rows else np.empty((0, len(mean)), np.int64)
            far = (np.square(steps * float(n) - sums.astype(float)).sum(axis=1) >= limit) if batch.num_rows else np.empty(0, bool)
            exact = np.square(np.where(far[:, None], 0, steps) * n - np.where(far[:, None], 0, sums)).sum(axis=1)
            yield (
                batch.append_column("deviation", pa.array(exact, pa.int64(), mask=far))
                .append_column("whitened", pa.array(((steps - mean) @ scaled).tolist(), pa.list_(pa.float64())))
            )

    def projected(table: DataFrame) -> DataFrame:
        table = table.drop("deviation", "whitened")
        return table.mapInArrow(project, table.select("*", F.lit(0).cast("long").alias("deviation"), F.array(F.lit(0.0)).alias("whitened")).schema)

    error = None
    if len(values):
        whitened = covariance(projected(distinct), "whitened")[2]
        error = float(np.abs(whitened - np.eye(len(values))).max())
    explained = F.array(*[F.lit(float(value / np.trace(spread))) for value in values]).cast("array<double>")
    return projected(rows).drop("_steps").withColumns(
        {"n": F.lit(int(n)).cast("long"), "explained": explained, "identity_error": F.lit(error).cast("double")}
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each usable row of ``embeddings`` and each of its main components, numbered from 1."""
    table = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet").select("vec_id", "embedding")
    rows = whiten(table).select("vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error"
    )
