"""Exact top-k search by inner product through a metric tree of pages.

One more component makes all vectors equally long, and then a larger inner
product means a smaller distance, so bounds from the triangle inequality hold.
The tree has regions, cells in a region and pages in a cell. Regions and cells
have a routing object each; a cell knows its distance to its region's object, a
page the distances of its vectors to the cell's, and both how far they reach.
A query opens its nearest region first. The scores found there bound its search
of the others, where most pages and vectors are passed over by stored distances.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow.llm.common import checkpointed

SCALE = 64
# Bound of the sample that tasks get whole: it gives the routing objects and each query's first bound.
SAMPLE = 4_096
PAGE_ROWS = 1_024
BLOCK_QUERIES = 512
# Pages of a region that a block of queries meets under one key.
PAGES_PER_KEY = 64
# Distances are rounded; bounds are widened by this share of the vectors' length, so that rounding loses no result.
_SLACK = 1e-6
_NO_SCORE = np.iinfo(np.int64).min


def usable_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``point``, the components times ``scale`` rounded down. Rows with a null, or a component that is null or not finite, are left out."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    point = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad & (F.size("embedding") > 0)).select("vec_id", point.alias("point"))


def _matrix(points) -> np.ndarray:
    return np.stack([np.asarray(p, float) for p in points])


def _stretched(points: np.ndarray, longest: float) -> np.ndarray:
    """Points with the component that makes all of them as long as the longest."""
    rest = np.sqrt(np.maximum(longest - (points * points).sum(axis=1), 0))
    return np.column_stack((points, rest))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def _query_distances(asked: np.ndarray, objects: np.ndarray) -> np.ndarray:
    return _distances(np.column_stack((asked, np.zeros(len(asked)))), objects)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; in floating point where it holds them, which is faster."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def _reach(asked: np.ndarray, bounds: np.ndarray, longest: float) -> np.ndarray:
    """How far from each query a vector may lie to score its bound or more."""
    lengths = (asked * asked).sum(axis=1)
    reach = np.sqrt(np.maximum(lengths + longest - 2.0 * bounds, 0)) + _SLACK * (1 + np.sqrt(lengths + longest))
    return np.where(bounds == _NO_SCORE, np.inf, reach)


def _best(names: np.ndarray, bounds: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's ``k`` best of the scored vectors that reach its bound, other than itself."""
    row, column = np.nonzero((scores >= bounds[:, None]) & (names[:, None] != ids))
    found = scores[row, column]
    order = np.lexsort((ids[column], -found, row))
    row, column, found = row[order], column[order], found[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return pd.DataFrame({"query_id": names[row[kept]], "vec_id": ids[column[kept]], "score": found[kept]})


def routing_objects(sample: np.ndarray, longest: float, cells: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Objects of the regions and of the cells, each cell's region and its distance to that region's object."""
    distinct = np.unique(sample, axis=0)
    chosen = _stretched(distinct[np.random.default_rng(0).permutation(len(distinct))[:cells]], longest)
    regions = chosen[: math.isqrt(len(chosen) - 1) + 1]
    gaps = _distances(chosen, regions)
    parent = gaps.argmin(axis=1)
    # A region's object is the object of one of its own cells too, so none is without cells.
    parent[: len(regions)] = np.arange(len(regions))
    return regions, chosen, parent, gaps[np.arange(len(chosen)), parent]


def build_pages(points: DataFrame, tree: tuple, longest: float, copies: int, page_rows: int = PAGE_ROWS) -> DataFrame:
    """Pages ``region, cell, farthest, ids, gaps, data``: neighbouring vectors of a cell by their distance to its object.

    ``farthest`` is the greatest distance to the region's object. Of equal
    vectors that lie together, the ``copies`` smallest ids are kept: no search
    for fewer can return the others.
    """
    size = tree[0].shape[1] - 1
    shared = points.sparkSession.sparkContext.broadcast(tree)

    def place(frames):
        regions, cells, parent, _ = shared.value
        for frame in frames:
            if len(frame):
                stretched = _stretched(_matrix(frame["point"]), longest)
                above = _distances(stretched, regions)
                region = above.argmin(axis=1)
                cell, gap = np.zeros(len(frame), int), np.zeros(len(frame))
                for r in np.unique(region):
                    rows, own = np.flatnonzero(region == r), np.flatnonzero(parent == r)
                    gaps = _distances(stretched[rows], cells[own])
                    cell[rows], gap[rows] = own[gaps.argmin(axis=1)], gaps.min(axis=1)
                yield frame.assign(region=region, cell=cell, gap=gap, above=above[np.arange(len(frame)), region])

    def page(frames):
        for frame in frames:
            if not len(frame):
                continue
            data = frame["point"].map(lambda p: np.asarray(p, float).astype(np.int64).tobytes())
            frame = frame.assign(data=data).drop_duplicates(["vec_id", "data"])
            frame = frame[frame.groupby(["cell", "data"]).cumcount() < copies]
            for cell, rows in frame.groupby("cell"):
                for at in range(0, len(rows), page_rows):
                    part = rows.iloc[at : at + page_rows]
                    yield pd.DataFrame(
                        {
                            "region": [part["region"].iloc[0]],
                            "cell": [cell],
                            "farthest": [part["above"].max()],
                            "ids": [part["vec_id"].to_numpy(np.int64).tobytes()],
                            "gaps": [part["gap"].to_numpy(float).tobytes()],
                            "data": [b"".join(part["data"])],
                        }
                    )

    placed = points.where(F.size("point") == size).mapInPandas(
        place, "vec_id long, point array<double>, region int, cell int, gap double, above double"
    )
    ordered = placed.repartitionByRange("cell", "gap", "vec_id").sortWithinPartitions("cell", "gap", "vec_id")
    return ordered.mapInPandas(page, "region int, cell int, farthest double, ids binary, gaps binary, data binary")


def top_inner_products(points: DataFrame, queries: DataFrame, k: int, page_rows: int = PAGE_ROWS) -> DataFrame:
    """Each query's ``k`` best rows of ``points`` other than itself: ``query_id, rank, vec_id, score``.

    Both have ``vec_id`` and ``point`` of whole numbers; scores must fit a long.
    Ties go to the smaller id. Repeated rows count once, as queries and as
    matches. Vectors of another length than the first sampled one's take no part.
    """
    spark = points.sparkSession
    longest, rows = points.agg(F.max(F.aggregate("point", F.lit(0.0), lambda s, x: s + x * x)), F.count(F.lit(1))).first()
    if longest is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    sample = points.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas().drop_duplicates("vec_id")
    size = len(sample["point"].iloc[0])
    sample = sample[sample["point"].map(len) == size]
    known = _matrix(sample["point"])
    tree = routing_objects(known, longest, max(1, min(SAMPLE, rows // page_rows)))
    pages = build_pages(points, tree, longest, k + 1, page_rows)
    pages = checkpointed(pages.withColumn("slot", F.monotonically_increasing_id()))
    # One row per region, of which there are at most the square root of the sample's size.
    sizes = {r["region"]: (r["farthest"], -(-r["pages"] // PAGES_PER_KEY)) for r in pages.groupBy("region").agg(F.max("farthest").alias("farthest"), F.count("*").alias("pages")).collect()}
    start = spark.sparkContext.broadcast((sample["vec_id"].to_numpy(np.int64), known, tree, sizes))

    def first_bounds(frames):
        """Queries with their nearest region and the score that ``k`` sampled vectors reach."""
        ids, sampled, (regions, *_), held = start.value
        there = np.array(sorted(held))
        for frame in frames:
            for at in range(0, len(frame), BLOCK_QUERIES):
                part = frame.iloc[at : at + BLOCK_QUERIES]
                asked = _matrix(part["point"])
                scores = _products(asked, sampled)
                scores[part["vec_id"].to_numpy()[:, None] == ids] = _NO_SCORE
                bound = np.partition(scores, -k, axis=1)[:, -k] if len(ids) >= k else _NO_SCORE
                yield part.assign(bound=bound, nearest=there[_query_distances(asked, regions[there]).argmin(axis=1)])

    def visits(first: bool):
        """Blocks of the queries that have to open a region, for each key of its pages."""

        def plan(frames):
            (regions, *_), held = start.value[2:]
            for frame in frames:
                if not len(frame):
                    continue
                asked, names, bounds = _matrix(frame["point"]), frame["vec_id"].to_numpy(np.int64), frame["bound"].to_numpy(np.int64)
                gaps, reach, nearest = _query_distances(asked, regions), _reach(asked, bounds, longest), frame["nearest"].to_numpy()
                for region, (farthest, keys) in held.items():
                    own = nearest == region
                    wanted = np.flatnonzero(own if first else ~own & (gaps[:, region] - reach <= farthest))
                    for at in range(0, len(wanted), BLOCK_QUERIES):
                        part = wanted[at : at + BLOCK_QUERIES]
                        block = {
                            "query_ids": names[part].tobytes(), "bounds": bounds[part].tobytes(),
                            "above": gaps[part, region].tobytes(), "query_data": asked[part].tobytes(),
                        }
                        yield pd.DataFrame({"region": region, "key": np.arange(keys), **block})

        return plan

    def search(frames):
        """Each query's best rows of a page. What stored distances rule out isn't compared."""
        _, cells, _, to_region = start.value[2]
        for frame in frames:
            for row in frame.itertuples(index=False):
                names, bounds = np.frombuffer(row.query_ids, np.int64), np.frombuffer(row.bounds, np.int64)
                asked, gaps = np.frombuffer(row.query_data).reshape(len(names), size), np.frombuffer(row.gaps)
                reach = _reach(asked, bounds, longest)
                # By the distances to the region's object alone, before any to the cell's is computed.
                near = np.flatnonzero(np.abs(np.frombuffer(row.above) - to_region[row.cell]) - reach <= gaps[-1])
                if not len(near):
                    continue
                away = _query_distances(asked[near], cells[[row.cell]])[:, 0]
                least, most = away - reach[near], away + reach[near]
                opened = (least <= gaps[-1]) & (most >= gaps[0])
                if not opened.any():
                    continue
                near = near[opened]
                part = slice(np.searchsorted(gaps, least[opened].min()), np.searchsorted(gaps, most[opened].max(), "right"))
                ids = np.frombuffer(row.ids, np.int64)[part]
                data = np.frombuffer(row.data, np.int64).reshape(len(gaps), size)[part].astype(float)
                yield _best(names[near], bounds[near], _products(asked[near], data), ids, k)

    def found_in(asked: DataFrame, first: bool) -> DataFrame:
        blocks = asked.mapInPandas(
            visits(first), "region int, key long, query_ids binary, bounds binary, above binary, query_data binary"
        )
        keys = F.create_map(*(F.lit(x) for region, (_, n) in sizes.items() for x in (region, n)))
        keyed = pages.withColumn("key", F.pmod(F.xxhash64("slot"), keys[F.col("region")].cast("long")))
        return keyed.join(blocks, ["region", "key"]).mapInPandas(search, "query_id long, vec_id long, score long")

    def ranked(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    asked = queries.where(F.size("point") == size).distinct().mapInPandas(first_bounds, "vec_id long, point array<double>, bound long, nearest int")
    asked = checkpointed(asked)
    near = checkpointed(ranked(found_in(asked, True)))
    reached = near.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("reached"))
    tightened = asked.join(reached, "vec_id", "left").select("vec_id", "point", F.greatest("bound", "reached").alias("bound"), "nearest")
    return ranked(near.drop("rank").unionByName(found_in(tightened, False))).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches among all embeddings for every twentieth one."""
    points = usable_vectors(spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet"))
    return top_inner_products(points, points.where(F.col("vec_id") % 20 == 0), 20)
