"""Approximate nearest neighbours with robust-pruned directed graphs.

Vectors are dealt out to shards of bounded size. In each shard a graph is built
in which a greedy walk from any query leads to its neighbours: searches propose
edges, and an edge goes where a kept neighbour is much closer to its end. Each
query searches the graph of every shard with a beam, and its best finds stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 6000
DEGREE, RELAXATION = 24, 1.2
BUILD_BEAM, BEAM = 48, 128
AT_ONCE = 256  # nodes or queries that walk side by side
EXPANDED = 4  # of a beam's nodes that are followed in one step


class Graph:
    """Nearest neighbours by inner product among distinct vectors.

    A further coordinate makes all vectors equally long, so that the nearest by
    distance are those of largest inner product with a query that has 0 there.
    """

    def __init__(self, vectors: np.ndarray, seed: int = 0):
        squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
        self.points = np.column_stack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))]).astype(np.float32)
        n, random = len(vectors), np.random.default_rng(seed)
        self.entry = int(((self.points - self.points.mean(axis=0)) ** 2).sum(axis=1).argmin())
        self.edges = random.integers(0, n, (n, min(DEGREE, max(1, n - 1)))).astype(np.int64)
        self.sizes = (self.points ** 2).sum(axis=1)
        for nodes in np.array_split(random.permutation(n), -(-n // AT_ONCE)):
            self._link(nodes)

    def _distances(self, origins: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Squared distances between each origin and its row of nodes; none for node -1."""
        found = self.sizes[nodes] - 2 * np.matmul(self.points[nodes], origins[:, :, None])[:, :, 0]
        found += (origins ** 2).sum(axis=1)[:, None]
        found[nodes < 0] = np.inf
        return found

    def search(self, origins: np.ndarray, beam: int = BEAM) -> np.ndarray:
        """For each origin, the nearest nodes found, nearest first; -1 where there are no more."""
        rows = np.arange(len(origins))[:, None]
        seen = np.zeros((len(origins), len(self.points) + 1), bool)  # the last column is for node -1
        nodes = np.full((len(origins), 1), self.entry)
        seen[:, [self.entry, -1]] = True
        far = self._distances(origins, nodes)
        followed = np.zeros(nodes.shape, bool)
        while True:
            waiting = np.where(followed | (nodes < 0), np.inf, far)
            nearest = np.argsort(waiting, axis=1)[:, :EXPANDED]
            live = np.isfinite(waiting[rows, nearest])
            if not live.any():
                return nodes
            followed[rows, nearest] = True
            ends = np.where(live[:, :, None], self.edges[nodes[rows, nearest]], -1).reshape(len(origins), -1)
            ends = np.sort(ends, axis=1)
            ends[:, 1:][ends[:, 1:] == ends[:, :-1]] = -1
            ends[seen[rows, ends]] = -1
            seen[rows, ends] = True
            nodes = np.concatenate([nodes, ends], axis=1)
            far = np.concatenate([far, self._distances(origins, ends)], axis=1)
            followed = np.concatenate([followed, np.zeros(ends.shape, bool)], axis=1)
            best = np.argsort(far, axis=1, kind="stable")[:, :beam]
            nodes, far, followed = nodes[rows, best], far[rows, best], followed[rows, best]

    def _prune(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Keep near and diverse candidates: each kept one rules out those much closer to it than to the node."""
        far = self._distances(self.points[nodes], np.where(candidates == nodes[:, None], -1, candidates))
        rows = np.arange(len(nodes))
        points, sizes = self.points[candidates], self.sizes[candidates]
        kept = np.full((len(nodes), self.edges.shape[1]), -1)
        for k in range(kept.shape[1]):
            nearest = far.argmin(axis=1)
            live = np.isfinite(far[rows, nearest])
            if not live.any():
                break
            kept[live, k] = candidates[rows, nearest][live]
            between = sizes + sizes[rows, nearest][:, None] - 2 * np.matmul(points, points[rows, nearest][:, :, None])[:, :, 0]
            far[RELAXATION ** 2 * between <= far] = np.inf
            far[candidates == candidates[rows, nearest][:, None]] = np.inf
        return kept

    def _link(self, nodes: np.ndarray) -> None:
        found = self.search(self.points[nodes], BUILD_BEAM)
        self.edges[nodes] = self._prune(nodes, np.concatenate([found, self.edges[nodes]], axis=1))
        # The way back: every new neighbour considers the node, nearest proposals first.
        start, end = np.repeat(nodes, self.edges.shape[1]), self.edges[nodes].reshape(-1)
        start, end = start[end >= 0], end[end >= 0]
        far = ((self.points[start] - self.points[end]) ** 2).sum(axis=1)
        order = np.lexsort((far, end))
        start, end = start[order], end[order]
        turn = np.arange(len(end)) - np.searchsorted(end, end)
        chosen = turn < self.edges.shape[1]
        targets, place = np.unique(end[chosen], return_inverse=True)
        if len(targets):
            proposed = np.full((len(targets), int(turn[chosen].max()) + 1), -1)
            proposed[place, turn[chosen]] = start[chosen]
            self.edges[targets] = self._prune(targets, np.concatenate([self.edges[targets], proposed], axis=1))


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    values = batch.column(column)
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def _nearest(graph: Graph, vectors: np.ndarray, ids: list[np.ndarray], queries: np.ndarray, query_ids: np.ndarray, k: int) -> pa.RecordBatch:
    """The k best of each query in this shard, by exact inner products of the original vectors."""
    found: list[tuple] = []
    for at in range(0, len(queries), AT_ONCE):
        block = queries[at:at + AT_ONCE]
        origins = np.column_stack([block, np.zeros(len(block))]).astype(np.float32)
        for query, own, nodes in zip(block, query_ids[at:at + AT_ONCE], graph.search(origins, max(BEAM, 2 * k)), strict=True):
            nodes = nodes[nodes >= 0]
            scores = vectors[nodes] @ query
            members = [ids[node] for node in nodes]
            near = np.concatenate(members)
            scores = np.repeat(scores, list(map(len, members)))
            near, scores = near[near != own], scores[near != own]
            best = np.lexsort((near, -scores))[:k]
            found.append((np.full(len(best), own), near[best], scores[best]))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])


def _search_shards(k: int):
    """Rows come by shard, its vectors first; queries are answered as they arrive."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, graph = None, [], None
        for batch in batches:
            kinds = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("space", "shard", "is_query")]).astype(np.int64)
            cuts = np.flatnonzero(np.any(kinds[1:] != kinds[:-1], axis=1)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(kinds)], strict=True):
                if b == a:
                    continue
                if shard != tuple(kinds[a, :2]):
                    shard, held, graph = tuple(kinds[a, :2]), [], None
                part = batch.slice(a, b - a)
                vectors, ids = _matrix(part, "embedding"), part.column("vec_id").to_numpy()
                if not kinds[a, 2]:
                    held.append((vectors, ids))
                elif held:
                    if graph is None:
                        whole, every = (np.concatenate(x) for x in zip(*held, strict=True))
                        distinct, place = np.unique(whole, axis=0, return_inverse=True)
                        order = np.argsort(place.reshape(-1), kind="stable")
                        members = np.split(every[order], np.flatnonzero(np.diff(place.reshape(-1)[order])) + 1)
                        graph = Graph(distinct)
                    yield _nearest(graph, distinct, members, vectors, ids, k)
    return run


def usable(vector: str) -> Column:
    """Whether a vector has a direction: not null or zero, and all components finite."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The k vectors of largest inner product found for each query: `query_id`, `rank`, `vec_id`, `score`.

    `vectors` has unique `vec_id` and `embedding`. All rows are candidates, but not for
    themselves; equal scores rank by smaller vec_id. Vectors that are null, zero or
    not finite take no part, nor do rows without an id. Vectors of different lengths
    aren't compared. Every shard is searched for every query.
    """
    known = vectors.where(usable("embedding") & F.col("vec_id").isNotNull()).select(
        "vec_id", "embedding", is_query.alias("is_query"), F.size("embedding").alias("space"))
    # No more than k + 1 of equal vectors, the first by id, can be among the results.
    equal = Window.partitionBy("embedding").orderBy("vec_id")
    indexed = known.withColumn("_n", F.row_number().over(equal)).where(F.col("_n") <= k + 1).drop("_n")
    shards = max(1, -(-vectors.count() // shard_rows))
    indexed = indexed.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards))).withColumn("is_query", F.lit(0))
    asked = known.where("is_query").withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    both = indexed.unionByName(asked.withColumn("is_query", F.lit(1)))
    placed = both.repartition(shards, "space", "shard").sortWithinPartitions("space", "shard", "is_query", "vec_id")
    found = placed.mapInArrow(_search_shards(k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
