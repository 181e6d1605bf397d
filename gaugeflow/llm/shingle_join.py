"""Join of near-duplicate texts by exact Jaccard similarity of their word shingles.

The join is a blocked sparse product of the matrix of documents by shingles with
itself. A document enters only the columns of its rarest shingles, as many as
its size asks for: two documents that are similar enough share one of them.
Shingles of passages that many documents hold come last in that order, so they
make no large columns. Overlaps are added up over the blocks of columns, pairs
that can't reach the overlap that their sizes ask for are dropped, and what is
left is compared exactly.

Texts with equal shingle sets count as one. Small columns give their pairs. Large
ones are laid out in tiles, and give as few pairs as connect the members whose
size and parity allow them to be similar. Sets that pairs connect are in one
cluster; clusters are laid out in tiles of neighbouring rows too, and sets are
compared within a tile. Clusters of several tiles, such as large groups of near
copies, are then compared tile by tile where their members aren't connected yet.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.common import documents, lower_words, shingle_hashes, small_batches, written
from gaugeflow.llm.components import connected_components

SHINGLE_WORDS = 5
LEAST_PERCENT = 80
# Slots with more shingles than this and twice the mean are those of common shingles.
COMMON_DOCUMENTS = 40
# Columns up to this size give all their pairs.
WHOLE_COLUMN = 64
# Rounds in which tiles give as few pairs as would connect their groups.
FEW_ROUNDS = 2
TILE_NODES = 512
_FILTER_BITS = 23
_PARITY_BITS = 2048
_SLOTS = 1 << 20
_SLOT_SHIFT = np.uint64(44)
_SLOT_PARTS = 4096


def least_overlap(sizes: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Least number of common shingles of two sets with so many in total."""
    return -(-percent * sizes // (100 + percent))


def _columns(size: int, percent: int) -> int:
    return size - -(-percent * size // 100) + 1 if size else 0


def crowded_slots(docs: DataFrame, width: int) -> np.ndarray:
    """Which slots, of a fixed number that all shingles fall into, hold far more of them than the mean.

    Those are the slots of shingles that very many documents hold.
    """

    def count(frames):
        counts = np.zeros(_SLOTS, np.int64)
        for frame in frames:
            if len(frame):
                hashes = np.concatenate([shingle_hashes(lower_words(text), width) for text in frame["text"]])
                counts += np.bincount((hashes >> _SLOT_SHIFT).astype(np.int64), minlength=_SLOTS)
        parts = counts.astype(np.int32).reshape(_SLOT_PARTS, -1)
        yield pd.DataFrame({"part": range(_SLOT_PARTS), "counts": [x.tobytes() for x in parts]})

    def add(frames):
        sums = {}
        for frame in frames:
            for part, counts in zip(frame["part"], frame["counts"]):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int32).astype(np.int64)
        yield pd.DataFrame({"part": list(sums), "counts": [x.tobytes() for x in sums.values()]})

    schema = "part int, counts binary"
    found = docs.select("text").mapInPandas(count, schema).repartition("part").mapInPandas(add, schema).toPandas()
    counts = np.zeros((_SLOT_PARTS, _SLOTS // _SLOT_PARTS), np.int64)
    for part, sums in zip(found["part"], found["counts"]):
        counts[part] = np.frombuffer(sums, np.int64)
    return counts.ravel() > COMMON_DOCUMENTS + 2 * counts.mean()


def shingle_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, set_id, columns``: a digest of the set, and the shingles under which it is joined."""
    shared = docs.sparkSession.sparkContext.broadcast(crowded_slots(docs, width))

    def describe(frames):
        for frame in frames:
            rows = []
            for text in frame["text"]:
                hashes = shingle_hashes(lower_words(text), width)
                wanted = _columns(len(hashes), percent)
                common = shared.value[hashes >> _SLOT_SHIFT]
                chosen = np.concatenate((hashes[~common][:wanted], hashes[common][:wanted]))[:wanted]
                rows.append((len(hashes), xxhash.xxh3_64_intdigest(hashes.tobytes()) - 2**63, chosen.view(np.int64)))
            yield pd.DataFrame({"doc_id": frame["doc_id"], **dict(zip(("n_shingles", "set_id", "columns"), map(list, zip(*rows))))})

    return docs.select("doc_id", "text").where("doc_id is not null").mapInPandas(describe, "doc_id long, n_shingles long, set_id long, columns array<long>")


def _column_pairs(percent: int):
    """Pairs of small columns with their number of common columns, and the entries of large ones, from entries sorted by column."""

    def flush(columns, nodes, sizes):
        starts = np.flatnonzero(np.concatenate(([True], columns[1:] != columns[:-1])))
        counts = np.diff(np.append(starts, len(columns)))
        firsts, seconds = [], []
        for count in np.unique(counts[(counts > 1) & (counts <= WHOLE_COLUMN)]):
            members = starts[counts == count][:, None] + np.arange(count)
            i, j = np.triu_indices(count, 1)
            firsts.append(members[:, i].ravel())
            seconds.append(members[:, j].ravel())
        if firsts:
            a, b = np.concatenate(firsts), np.concatenate(seconds)
            near = 100 * np.minimum(sizes[a], sizes[b]) >= percent * np.maximum(sizes[a], sizes[b])
            a, b = a[near], b[near]
            swap = nodes[a] > nodes[b]
            a, b = np.where(swap, b, a), np.where(swap, a, b)
            pairs = pd.DataFrame({"a": nodes[a], "b": nodes[b], "size_a": sizes[a], "size_b": sizes[b]})
            yield pairs.groupby(["a", "b", "size_a", "size_b"], as_index=False).size().rename(columns={"size": "common"})
        large = np.repeat(counts > WHOLE_COLUMN, counts)
        if large.any():
            yield pd.DataFrame({"a": nodes[large], "size_a": sizes[large], "column": columns[large]})

    def run(frames):
        kept, names = None, ["a", "b", "size_a", "size_b", "common", "column"]
        for frame in frames:
            part = [frame[c].to_numpy() for c in ("column", "node", "size")]
            kept = part if kept is None else [np.concatenate(x) for x in zip(kept, part)]
            # The last column may go on in the next batch. If it is all there is, it is handed on in parts that are large too.
            last = np.searchsorted(kept[0], kept[0][-1]) if len(kept[0]) else 0
            if last == 0 and len(kept[0]) > 2 * WHOLE_COLUMN + 1:
                last = len(kept[0]) - WHOLE_COLUMN - 1
            if last:
                for out in flush(*(x[:last] for x in kept)):
                    yield out.reindex(columns=names).astype("Int64")
                kept = [x[last:] for x in kept]
        if kept is not None and len(kept[0]):
            for out in flush(*kept):
                yield out.reindex(columns=names).astype("Int64")

    return run


def _could_be_similar(percent: int) -> Column:
    """What two sets have in common is at most their common columns and what the larger has outside its columns."""
    size = F.greatest("size_a", "size_b")
    outside = F.ceil(size * percent / 100) - 1
    return F.col("common") + outside >= F.ceil((F.col("size_a") + F.col("size_b")) * percent / (100 + percent) - 1e-9)


def _parity(hashes: np.ndarray, bits: int) -> bytes:
    return np.packbits(np.bincount((hashes & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).tobytes()


def _long_parities_fit(one: bytes, other: bytes, total: int, percent: int) -> bool:
    """Whether two sets with so many shingles in total can be similar enough by ``long_parity``; the longer one is folded to the other's length."""
    if not one or not other:
        return True
    x, y = sorted((np.frombuffer(one, np.uint8), np.frombuffer(other, np.uint8)), key=len)
    while len(y) > len(x):
        y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return np.bitwise_count(x ^ y).sum(dtype=np.int64) <= total - 2 * least_overlap(total, percent)


def _sets_of(nodes: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """``node, size, hashes, parity, long_parity`` of the documents whose ids ``nodes`` has.

    ``parity`` has a bit for each slot that an odd number of the hashes falls into.
    ``long_parity`` has the same for as many slots as a long text needs, and is empty for others.
    """
    # A bitmap of fixed size lets tasks pass over most other texts; joins with these sets leave out the rest.
    place = F.pmod(F.xxhash64("node"), F.lit(1 << _FILTER_BITS))
    bit = F.pow(F.lit(2.0), place % 32).cast("long")
    bits = nodes.groupBy(F.shiftright(place, 5).alias("at")).agg(F.bit_or(bit).alias("bits")).toPandas()
    bitmap = np.zeros(1 << (_FILTER_BITS - 5), np.int64)
    bitmap[bits["at"].to_numpy(np.int64)] = bits["bits"]
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def describe(frames):
        for frame in frames:
            at = frame["place"].to_numpy()
            frame = frame[(shared.value[at >> 5] >> (at & 31)) & 1 == 1]
            sets = [shingle_hashes(lower_words(text), width) for text in frame["text"]]
            yield pd.DataFrame(
                {
                    "node": frame["doc_id"],
                    "size": list(map(len, sets)),
                    "hashes": [x.tobytes() for x in sets],
                    "parity": [_parity(x, _PARITY_BITS) for x in sets],
                    "long_parity": [_parity(x, 1 << (2 * len(x)).bit_length()) if 2 * len(x) > _PARITY_BITS else b"" for x in sets],
                }
            )

    places = docs.where("doc_id is not null").select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(1 << _FILTER_BITS)).alias("place"))
    found = places.mapInPandas(describe, "node long, size long, hashes binary, parity binary, long_parity binary")
    with small_batches(docs.sparkSession):
        return written(found)


def _side(sets: DataFrame, name: str, *columns: str) -> DataFrame:
    return sets.select(F.col("node").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in columns))


def screened_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a, b`` that can be similar enough.

    Slots whose parity differs hold a shingle that only one of the sets has. A
    pair with more of them than its sizes allow is dropped before its sets move.
    """

    def screen(frames):
        for frame in frames:
            if len(frame):
                total = (frame["size_a"] + frame["size_b"]).to_numpy()
                x, y = (np.frombuffer(b"".join(frame[c]), np.uint8).reshape(len(frame), -1) for c in ("parity_a", "parity_b"))
                apart = np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64)
                near = apart <= total - 2 * least_overlap(total, percent)
                for i in np.flatnonzero(near & (total > _PARITY_BITS)):
                    near[i] = _long_parities_fit(frame["long_parity_a"].iat[i], frame["long_parity_b"].iat[i], total[i], percent)
                yield frame.loc[near, ["a", "b"]]

    parities = ("size", "parity", "long_parity")
    described = pairs.join(_side(sets, "a", *parities), "a").join(_side(sets, "b", *parities), "b")
    return written(described.mapInPandas(screen, "a long, b long"))


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a, b`` whose shingle sets are similar enough, compared exactly."""

    def compare(frames):
        for frame in frames:
            keep = [_similar(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), percent) for x, y in zip(frame["hashes_a"], frame["hashes_b"])]
            yield frame.loc[np.array(keep, bool), ["a", "b"]]

    # Written first, so that a short list of nodes goes to the sets instead of all sets being shuffled.
    nodes = written(pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))).distinct())
    compared = sets.join(nodes, "node", "left_semi")
    both = pairs.join(_side(compared, "a", "hashes"), "a").join(_side(compared, "b", "hashes"), "b")
    with small_batches(pairs.sparkSession):
        return written(both.mapInPandas(compare, "a long, b long"))


def _similar(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    both = np.sort(np.concatenate((one, other)))
    return np.count_nonzero(both[1:] == both[:-1]) >= least_overlap(len(one) + len(other), percent)


def _links(one: tuple, other: tuple, percent: int, every: bool = False) -> list[tuple[int, int]]:
    """Links between two lists of ``nodes, groups, sizes, parity, long_parity, sets``, as few as connect what they connect, or every one between groups.

    Without sets, pairs that can be similar enough count as links.
    """
    (nodes, groups, sizes, parity, long_parity, sets), (others, other_groups, other_sizes, other_parity, other_long_parity, other_sets) = one, other
    mine = groups.copy()
    theirs = mine if one is other else other_groups.copy()
    links = []
    for i in range(len(nodes)):
        first = i + 1 if one is other else 0
        fitting = 100 * np.minimum(sizes[i], other_sizes[first:]) >= percent * np.maximum(sizes[i], other_sizes[first:])
        at = np.flatnonzero(fitting & (theirs[first:] != mine[i])) + first
        if len(at):
            total = sizes[i] + other_sizes[at]
            apart = np.bitwise_count(parity[i] ^ other_parity[at]).sum(axis=1, dtype=np.int64)
            at = at[apart <= total - 2 * least_overlap(total, percent)]
        while len(at):
            j, at = at[0], at[1:]
            fits = _long_parities_fit(long_parity[i], other_long_parity[j], sizes[i] + other_sizes[j], percent)
            if fits and (sets is None or _similar(sets[i], other_sets[j], percent)):
                links.append((int(nodes[i]), int(others[j])))
                if not every:
                    joined = theirs[j]
                    mine[mine == joined] = mine[i]
                    theirs[theirs == joined] = mine[i]
                    at = at[theirs[at] != mine[i]]
    return links


def _in_order(sets: DataFrame, *order: str) -> DataFrame:
    return sets.repartitionByRange(*order).sortWithinPartitions(*order)


def _link_neighbours(percent: int):
    """Links within tiles of at most ``TILE_NODES`` neighbouring nodes of a cluster; each tile also links its first node to itself.

    Without ``hashes``, pairs that can be similar enough count as links.
    """

    def run(frames):
        for frame in frames:
            found = []
            for cluster, members in frame.groupby("cluster"):
                for at in range(0, len(members), TILE_NODES):
                    part = members.iloc[at : at + TILE_NODES]
                    nodes = part["node"].to_numpy(np.int64)
                    parity = np.frombuffer(b"".join(part["parity"]), np.uint64).reshape(len(nodes), -1)
                    sets = [np.frombuffer(x, np.uint64) for x in part["hashes"]] if "hashes" in part else None
                    tile = (nodes, nodes, part["size"].to_numpy(np.int64), parity, part["long_parity"].tolist(), sets)
                    found += [(cluster, a, b) for a, b in [(nodes[0], nodes[0]), *_links(tile, tile, percent)]]
            yield pd.DataFrame(found, columns=["cluster", "a", "b"], dtype="int64")

    return run


def _tile(frames):
    """Rows of at most ``TILE_NODES`` neighbouring nodes of one cluster."""
    for frame in frames:
        for cluster, nodes in frame.groupby("cluster"):
            for at in range(0, len(nodes), TILE_NODES):
                part = nodes.iloc[at : at + TILE_NODES]
                yield pd.DataFrame(
                    {
                        "cluster": [cluster],
                        "lowest": [part["component"].min()],
                        "highest": [part["component"].max()],
                        "smallest": [part["size"].min()],
                        "largest": [part["size"].max()],
                        "nodes": [part["node"].to_numpy(np.int64).tobytes()],
                        "components": [part["component"].to_numpy(np.int64).tobytes()],
                        "sizes": [part["size"].to_numpy(np.int64).tobytes()],
                        "parities": [b"".join(part["parity"])],
                        "long_parities": [part["long_parity"].tolist()],
                    }
                )


def _pairs_of_tiles(percent: int, every: bool):
    """Pairs of nodes of two tiles that can be similar enough: as few as would connect them, or every one between groups."""

    def run(frames):
        for frame in frames:
            pairs = []
            for row in frame.itertuples(index=False):
                sides = []
                for side in ("", "other_"):
                    nodes, groups, sizes = (np.frombuffer(getattr(row, f"{side}{c}"), np.int64) for c in ("nodes", "components", "sizes"))
                    parity = np.frombuffer(getattr(row, f"{side}parities"), np.uint64).reshape(len(nodes), -1)
                    sides.append((nodes, groups, sizes, parity, getattr(row, f"{side}long_parities"), None))
                pairs += _links(*sides, percent, every)
            yield pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")

    return run


def _pairs_across_tiles(placed: DataFrame, links: DataFrame, percent: int, every: bool) -> DataFrame:
    """Pairs ``a, b`` that can be similar enough within clusters of several tiles, between the groups that ``links`` connect.

    Tiles are compared by the parity of their members' sets; a pair of tiles that one group fills is passed over.
    """
    columns = "lowest long, highest long, smallest long, largest long, nodes binary, components binary, sizes binary, parities binary, long_parities array<binary>"
    grouped = placed.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    # Members of like size lie together, so most pairs of tiles can't hold similar sets.
    scaled = grouped.withColumn("scale", F.floor(F.log("size") / math.log(100 / percent)) if percent < 100 else F.col("size"))
    ordered = _in_order(scaled, "cluster", "scale", "component", "size", "node")
    tiles = written(ordered.mapInPandas(_tile, f"cluster long, {columns}").withColumn("tile", F.monotonically_increasing_id()))
    others = tiles.select("cluster", *(F.col(c).alias(f"other_{c}") for c in tiles.columns if c != "cluster"))
    one_group = (F.col("lowest") == F.col("highest")) & (F.col("lowest") == F.col("other_lowest")) & (F.col("lowest") == F.col("other_highest"))
    fitting = (100 * F.col("largest") >= percent * F.col("other_smallest")) & (100 * F.col("other_largest") >= percent * F.col("smallest"))
    tile_pairs = tiles.join(others, "cluster").where((F.col("tile") <= F.col("other_tile")) & fitting & ~one_group)
    found = tile_pairs.repartition(F.xxhash64("tile", "other_tile")).mapInPandas(_pairs_of_tiles(percent, every), "a long, b long")
    return written(found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _link_within_tiles(clusters: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links ``a, b`` within tiles of the clusters ``node, cluster``, and those clusters that span several tiles."""
    ordered = _in_order(sets.join(clusters, "node"), "cluster", "size", "node")
    found = written(ordered.mapInPandas(_link_neighbours(percent), "cluster long, a long, b long"))
    wide = found.where("a = b").groupBy("cluster").count().where("count > 1").select("cluster")
    return found.where("a != b").select("a", "b").distinct(), written(clusters.join(wide, "cluster", "left_semi"))


def plausible_links(columns: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that connect what can be similar enough within large columns ``node, cluster``, by size and parity alone."""
    described = sets.select("node", "size", "parity", "long_parity")
    links, spread = _link_within_tiles(columns, described, percent)
    if spread.isEmpty():
        return links
    return links.unionByName(_pairs_across_tiles(spread.join(described, "node"), links, percent, every=False))


def link_clusters(clusters: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that connect what is similar within clusters ``node, cluster``. Most clusters fit in a tile, so their sets move once.

    In wider ones, the first rounds compare the sets of as few pairs as would
    connect all groups that look similar. If all of these pairs are, nothing is
    left to connect. Otherwise few groups that look similar remain, and the
    last round compares every pair between them.
    """
    links, spread = _link_within_tiles(clusters, sets, percent)
    if spread.isEmpty():
        return links
    placed = written(sets.select("node", "size", "parity", "long_parity").join(spread, "node"))
    for turn in range(FEW_ROUNDS + 1):
        pairs = _pairs_across_tiles(placed, links, percent, every=turn == FEW_ROUNDS)
        found = similar_pairs(pairs, sets, percent)
        links = written(links.unionByName(found))
        if found.count() == pairs.count():
            break
    return links


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = LEAST_PERCENT) -> DataFrame:
    """Groups of ``doc_id, text`` that links of at least ``percent`` similarity connect.

    Returns ``doc_id, n_shingles, component_id``, the least id that links reach.
    Texts with fewer words than ``width`` are one shingle. Null and empty texts
    are linked with nothing. Rows with a null id are left out; rows that repeat
    an id are described each, and linked by any of their texts.
    """
    with small_batches(docs.sparkSession):
        described = written(shingle_sets(docs, width, percent))
    key = ["set_id", "n_shingles"]
    filled = described.where("n_shingles > 0")
    classes = filled.groupBy(*key).agg(F.min("doc_id").alias("node"), F.first("columns").alias("columns"))
    entries = classes.select(F.explode("columns").alias("column"), "node", F.col("n_shingles").alias("size"))
    product = entries.repartition("column").sortWithinPartitions("column").mapInPandas(
        _column_pairs(percent), "a long, b long, size_a long, size_b long, common long, column long"
    )
    product = written(product)
    pairs = product.where("column is null").groupBy("a", "b", "size_a", "size_b").agg(F.sum("common").alias("common"))
    # A pair may also share large columns, which aren't counted here.
    large = product.where("column is not null").select("column", F.col("a").alias("node"))
    in_large = large.groupBy("node").agg(F.count("*").alias("large"))
    pairs = pairs.join(in_large.withColumnRenamed("node", "a"), "a", "left").withColumn("common", F.col("common") + F.coalesce("large", F.lit(0)))
    candidates = written(pairs.where(_could_be_similar(percent)).select("a", "b").distinct())

    nodes = reduce(DataFrame.unionByName, (candidates.select(F.col(c).alias("node")) for c in ("a", "b")), large.select("node"))
    sets = _sets_of(nodes, docs, width)
    in_columns = plausible_links(large.select("node", F.col("column").alias("cluster")).distinct(), sets, percent)
    clusters = connected_components(screened_pairs(candidates, sets, percent).unionByName(in_columns))
    links = link_clusters(written(clusters.withColumnRenamed("component", "cluster")), sets, percent)

    same_set = filled.join(filled.groupBy(*key).agg(F.min("doc_id").alias("b")), key).select(F.col("doc_id").alias("a"), "b")
    groups = connected_components(links.unionByName(same_set))
    return described.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicates(documents(spark, tables_dir).select("doc_id", "text"))
