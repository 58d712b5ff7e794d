"""Approximate nearest neighbours with a forest of random-projection trees.

Every tree halves the space at the median projection on a random direction, again and
again.  A query goes down all trees with one shared priority queue: the branch it is
nearest to, in whichever tree, is opened next.  The vectors of the opened leaves are then
ranked by their exact distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import materialize

#: Vectors or queries that one task compares at a time.
BLOCK = 16_384


class Tree:
    """A complete binary tree of splits; node i has the children 2i+1 and 2i+2."""

    def __init__(self, sample: np.ndarray, depth: int, rng: np.random.Generator) -> None:
        self.depth = depth
        self.directions = rng.normal(size=(2 ** depth - 1, sample.shape[1]))
        self.directions /= np.linalg.norm(self.directions, axis=1, keepdims=True)
        self.limits = np.zeros(2 ** depth - 1)
        groups = [sample]
        for node in range(2 ** depth - 1):
            group = groups[node]
            along = group @ self.directions[node]
            self.limits[node] = np.median(along) if len(group) else 0.0
            groups += [group[along <= self.limits[node]], group[along > self.limits[node]]]
            groups[node] = None

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector, from 0."""
        node = np.zeros(len(vectors), np.int64)
        for _ in range(self.depth):
            right = np.einsum("ij,ij->i", vectors, self.directions[node]) > self.limits[node]
            node = 2 * node + 1 + right
        return node - (2 ** self.depth - 1)


def opened_leaves(trees: list[Tree], sizes: np.ndarray, query: np.ndarray, wanted: float) -> list[tuple[int, int]]:
    """Leaves to search, nearest branches first, until they hold ``wanted`` vectors.

    ``sizes[tree, leaf]`` counts vectors.  A branch is as far as the squared distances to
    the splits passed on its way add up to.
    """
    margins = [tree.directions @ query - tree.limits for tree in trees]
    queue, found, held = [(0.0, t, 0) for t in range(len(trees))], [], 0
    while queue and held < wanted:
        far, t, node = heapq.heappop(queue)
        inner = len(margins[t])
        while node < inner:
            margin = margins[t][node]
            right = margin > 0
            heapq.heappush(queue, (far + margin * margin, t, 2 * node + 2 - right))
            node = 2 * node + 1 + right
        found.append((t, node - inner))
        held += sizes[t, node - inner]
    return found


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not null or zero, all components finite."""
    return (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists(vector, lambda x: x != 0)


def nearest_vectors(spark: SparkSession, vectors: DataFrame, queries: Column, k: int = 10, trees: int = 4,
                    leaf_vectors: int = 64, search_share: float = 0.5, search_least: int = 4_000,
                    sample_rows: int = 20_000, seed: int = 5) -> DataFrame:
    """The ``k`` nearest other vectors found for every query, by Euclidean distance.

    ``vectors`` has ``id`` and ``vector``; ``queries`` is a condition on ``id``.  Splits are
    fitted to about ``sample_rows`` vectors, chosen by a hash of their id; every vector is
    indexed.  A query opens leaves until they hold ``search_least`` entries and
    ``search_share`` of the number of vectors: the more, the better the recall and the
    longer the search.  Vectors without structure need much of it; clustered ones little.

    Vectors that are null, zero or hold null or non-finite components take no part, and
    only vectors of the same length are compared.  Repeated rows count once.  Returns
    ``query_id``, ``rank`` from 1, ``id`` and ``distance``, ties to the smaller id.
    """
    rows = vectors.where(usable(F.col("vector")) & F.col("id").isNotNull()).select(
        "id", F.col("vector").cast("array<double>").alias("vector"), F.size("vector").alias("width"))
    results = [search_width(spark, rows.where(F.col("width") == r["width"]), r["count"], queries, k, trees, leaf_vectors,
                            search_share, search_least, sample_rows, seed) for r in rows.groupBy("width").count().collect()]
    empty = spark.createDataFrame([], "query_id long, rank int, id long, distance double")
    for result in results:
        empty = empty.union(result)
    return empty


def leaf_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deal leaves to groups of about BLOCK vectors: each leaf's first group and number of groups.

    A leaf that is larger by itself, as many copies of a vector make it, gets several groups.
    """
    first, parts = np.zeros_like(sizes), np.maximum(1, -(-sizes // BLOCK))
    group, held = 0, 0
    for at in np.ndindex(sizes.shape):
        if held and held + sizes[at] > BLOCK:
            group, held = group + 1, 0
        first[at] = group
        held += sizes[at]
        if parts[at] > 1:
            group, held = group + int(parts[at]), 0
    return first, parts


def search_width(spark: SparkSession, rows: DataFrame, count: int, queries: Column, k: int, trees: int,
                 leaf_vectors: int, search_share: float, search_least: int, sample_rows: int, seed: int) -> DataFrame:
    """:func:`nearest_vectors` for vectors of one length."""
    chosen = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(1_000_000 * min(1, sample_rows / count)) + 1
    sample = np.stack([np.asarray(r["vector"]) for r in rows.where(chosen).select("vector").collect()]
                      or [np.ones(rows.first()["width"])])
    depth = max(0, min(ceil(log2(count / leaf_vectors)), int(log2(max(len(sample) // 4, 1)))))
    forest = [Tree(sample, depth, np.random.default_rng([seed, t])) for t in range(trees)]

    @F.pandas_udf("array<int>")
    def leaves(vectors: pd.Series) -> pd.Series:
        found = np.stack([tree.leaves(np.stack(vectors)) for tree in forest], axis=1)
        return pd.Series(list(found.astype(np.int32)))

    index = materialize(spark, rows.dropDuplicates(["id", "vector"]).select("id", "vector", leaves("vector").alias("leaves")), "index")
    sizes = np.zeros((trees, 2 ** depth), np.int64)
    for r in index.select(F.posexplode("leaves").alias("tree", "leaf")).groupBy("tree", "leaf").count().collect():
        sizes[r["tree"], r["leaf"]] = r["count"]
    first, parts = leaf_groups(sizes)
    asked = index.where(queries)
    chunks = asked.count() // BLOCK + 1
    wanted = search_least + search_share * count

    def route(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for query_id, vector in zip(frame["id"], frame["vector"]):
                groups: dict[int, list[int]] = {}
                for t, leaf in opened_leaves(forest, sizes, np.asarray(vector), wanted):
                    for part in range(parts[t, leaf]):
                        groups.setdefault(int(first[t, leaf]) + part, []).append((t << depth) + leaf)
                out += [(g, query_id % chunks, query_id, vector, opened) for g, opened in groups.items()]
            yield pd.DataFrame(out, columns=["group", "chunk", "query_id", "vector", "opened"])

    routed = asked.select("id", "vector").mapInPandas(
        route, "group long, chunk long, query_id long, vector array<double>, opened array<long>")

    @F.pandas_udf("array<struct<group:long,leaf:long>>")
    def places(ids: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([[{"group": int(first[t, leaf] + i % parts[t, leaf]), "leaf": (t << depth) + int(leaf)}
                           for t, leaf in enumerate(own)] for i, own in zip(ids, found)])

    filed = (index.select("id", "vector", F.explode(places("id", "leaves")).alias("at"))
             .select("at.*", "id", "vector", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(chunks - 1).cast("long"))).alias("chunk")))

    def rank(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(held):
            held = held.sort_values("id", kind="stable")
            ids, leaf, vectors = held["id"].to_numpy(), held["leaf"].to_numpy(), np.stack(held["vector"])
            squares = (vectors * vectors).sum(1)
            for query_id, vector, opened in zip(asked["query_id"], asked["vector"], asked["opened"]):
                near = np.flatnonzero(np.isin(leaf, opened) & (ids != query_id))
                near = near[np.unique(ids[near], return_index=True)[1]]  # once, though in a leaf of every tree
                if len(near) > k:  # rounding may move equals apart, so all near the k-th are compared exactly
                    rough = squares[near] - 2 * (vectors[near] @ vector)
                    kth = np.partition(rough, k - 1)[k - 1]
                    near = near[rough <= kth + 1e-9 * (1 + abs(kth) + vector @ vector)]
                exact = np.sqrt(((vectors[near] - vector) ** 2).sum(1))
                best = np.argsort(exact, kind="stable")[:k]
                out += [(query_id, i, d) for i, d in zip(ids[near][best], exact[best])]
        return pd.DataFrame(out, columns=["query_id", "id", "distance"])

    found = routed.groupBy("group", "chunk").cogroup(filed.groupBy("group", "chunk")).applyInPandas(
        rank, "query_id long, id long, distance double")
    order = Window.partitionBy("query_id").orderBy("distance", "id")
    return (found.groupBy("query_id", "id").agg(F.min("distance").alias("distance"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "distance"))
