"""Approximate nearest neighbours by inner product, from pruned graphs.

Vectors are dealt over shards of bounded size. Each shard links its vectors to a
directed graph. A greedy search for a vector proposes its neighbours. Of these,
the nearest stays, and drops all others that are much nearer to it than to the
vector; then the next nearest left, and so on. The edges that stay point in
different directions, some of them far. A beam search from some random nodes then
finds a query's neighbours in every shard after few steps, and the shards'
answers are merged.

Inner products become distances when every vector gets one more component that
brings all to the same length. Equal vectors are one node of the graph.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar.llm.storage import map_batches, struct
from isobar.llm.vectors import shard_count, stacked, vector_matrix, widened


class PrunedGraph:
    """A search graph over the rows of ``vectors``, which are different from each other."""

    def __init__(self, vectors: np.ndarray, degree: int = 32, beam: int = 64, relax: float = 1.2, seed: int = 5):
        length = np.einsum("ij,ij->i", vectors, vectors)
        lift = np.sqrt(np.maximum(length.max() - length, 0))
        self.points = np.column_stack([vectors, lift]).astype(np.float32)
        self.degree, self.beam, self.relax = degree, beam, relax
        count = len(vectors)
        self.edges = np.repeat(np.arange(count, dtype=np.int32)[:, None], degree, 1)  # an edge to itself is none
        order = np.random.default_rng(seed).permutation(count)
        self.starts = order[: min(count, beam)]
        # Batches double, so that each is searched in a graph at least as large as itself.
        done = min(count, 2 * degree)
        self._insert(order[:done], np.tile(order[:done], (done, 1)))
        while done < count:
            batch = order[done : done + min(done, 1024)]
            self._insert(batch, self.search(self.points[batch], beam))
            done += len(batch)

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """For each query the nearest nodes that a search with a beam of ``beam`` meets, nearest first; -1 fills up.

        All queries step together: each opens its nearest unopened node until none is left in its beam.
        """
        count = len(queries)
        nodes = np.full((count, beam), -1, np.int64)
        far = np.full((count, beam), np.inf, np.float32)
        opened = np.ones((count, beam), bool)
        first = len(self.starts)
        nodes[:, :first], opened[:, :first] = self.starts, False
        for column, start in enumerate(self.starts):
            far[:, column] = ((queries - self.points[start]) ** 2).sum(1)
        active = np.arange(count)
        while len(active):
            waiting = np.where(opened[active], np.inf, far[active])
            best = waiting.argmin(1)
            open_left = np.isfinite(waiting[np.arange(len(active)), best])
            active, best = active[open_left], best[open_left]
            if not len(active):
                break
            opened[active, best] = True
            near = self.edges[nodes[active, best]].astype(np.int64)
            gap = self.points[near] - queries[active, None]
            distance = np.einsum("ijk,ijk->ij", gap, gap)
            known = (near[:, :, None] == nodes[active][:, None, :]).any(2)
            order = np.sort(near * near.shape[1] + np.arange(near.shape[1]), axis=1)
            again = np.zeros_like(known)
            column = order % near.shape[1]
            value = order // near.shape[1]
            np.put_along_axis(again, column[:, 1:], value[:, 1:] == value[:, :-1], 1)
            distance[known | again] = np.inf
            everything = np.concatenate([far[active], distance], 1)
            keep = np.argpartition(everything, beam - 1, axis=1)[:, :beam]
            far[active] = np.take_along_axis(everything, keep, 1)
            nodes[active] = np.take_along_axis(np.concatenate([nodes[active], near], 1), keep, 1)
            fresh = np.concatenate([opened[active], np.zeros(near.shape, bool)], 1)
            opened[active] = np.take_along_axis(fresh, keep, 1) | ~np.isfinite(far[active])
        order = np.argsort(far, axis=1, kind="stable")
        far = np.take_along_axis(far, order, 1)
        return np.where(np.isfinite(far), np.take_along_axis(nodes, order, 1), -1)

    def _prune(self, targets: np.ndarray, proposed: np.ndarray) -> np.ndarray:
        """Of each target's ``proposed`` neighbours (-1: none), those that no nearer kept one covers."""
        proposed = np.where(proposed == targets[:, None], -1, proposed)
        points = self.points[proposed]
        gap = points - self.points[targets][:, None]
        distance = np.where(proposed < 0, np.inf, np.einsum("ijk,ijk->ij", gap, gap))
        kept = np.repeat(targets[:, None], self.degree, 1)
        rows = np.arange(len(targets))
        for k in range(self.degree):
            best = distance.argmin(1)
            left = np.isfinite(distance[rows, best])
            if not left.any():
                break
            kept[left, k] = proposed[rows, best][left]
            gap = points - points[rows, best][:, None]
            between = np.einsum("ijk,ijk->ij", gap, gap)
            distance[between * self.relax**2 <= distance] = np.inf
            distance[rows, best] = np.inf
        return kept

    def _insert(self, batch: np.ndarray, proposed: np.ndarray) -> None:
        self.edges[batch] = self._prune(batch, proposed)
        # Every new edge also leads back; a node with more than it may keep is pruned again.
        source = np.repeat(batch, self.degree)
        target = self.edges[batch].reshape(-1).astype(np.int64)
        real = source != target
        source, target = source[real], target[real]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        heads = np.flatnonzero(np.diff(target, prepend=-1))
        sizes = np.diff(np.append(heads, len(target)))
        for most in (self.degree, 8 * self.degree, 1 << 40):
            now = (sizes <= most) & (sizes > 0)
            for part in np.array_split(np.flatnonzero(now), max(1, int(now.sum()) // 512)):
                if not len(part):
                    continue
                width = int(sizes[part].max())
                back = np.full((len(part), width), -1, np.int64)
                for row, k in enumerate(part):
                    back[row, : sizes[k]] = source[heads[k] : heads[k] + sizes[k]]
                nodes = target[heads[part]]
                old = self.edges[nodes].astype(np.int64)
                self.edges[nodes] = self._prune(nodes, np.concatenate([old, back], 1))
            sizes = np.where(now, 0, sizes)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, shard_vectors: int = 32_768, beam: int = 128
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products of each query with other vectors.

    Both tables have ``vec_id`` and ``embedding``; a query is never its own
    neighbour. Ties go to the smaller ``vec_id``. Scores are computed in double
    precision from the original vectors. Rows whose vector is null, zero, or
    holds a null or a value that isn't finite take no part; other columns are
    ignored. A repeated row is one vector. Where fewer than ``k`` others are
    there, all are returned. A shorter vector counts as filled up with zeros.
    """

    def sound(df: DataFrame) -> DataFrame:
        good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        some = F.exists("embedding", lambda x: x != 0)
        plain = F.transform("embedding", lambda x: x.cast("double"))
        return df.where(good & some).select("vec_id", plain.alias("embedding"))

    # A vector that many rows share is one node with the ids that can be among k answers.
    rows = sound(vectors)
    nodes = rows.withColumn("name", F.xxhash64("embedding")).groupBy("embedding", "name", F.pmod("vec_id", F.lit(64)))
    nodes = nodes.agg(F.slice(F.sort_array(F.collect_set("vec_id")), 1, k + 1).alias("ids"))
    nodes = nodes.groupBy("embedding", "name").agg(F.flatten(F.collect_list("ids")).alias("ids"))
    nodes = nodes.withColumn("ids", F.slice(F.sort_array("ids"), 1, k + 1))
    shards = shard_count(vectors, vectors.count(), shard_vectors, 4096)
    dealt = nodes.select(F.pmod("name", F.lit(shards)).cast("int").alias("shard"), F.lit(None).cast("long").alias("query_id"), "embedding", "ids")
    asked = sound(queries).dropDuplicates(["vec_id"]).select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
        F.col("vec_id").cast("long").alias("query_id"),
        "embedding",
        F.lit(None).cast("array<bigint>").alias("ids"),
    )
    # The vectors of a shard come first, then the queries in batches: only the shard is held in memory.
    both = dealt.withColumn("ids", F.col("ids").cast("array<bigint>")).union(asked)
    both = both.repartitionById(shards, "shard").sortWithinPartitions("shard", F.col("query_id").asc_nulls_first())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, ids, graph, points = None, [], [], None, None
        for batch in batches:
            numbers = batch["shard"].to_numpy()
            for cut in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(numbers)) + 1):
                if not len(cut):
                    continue
                part = batch.slice(int(cut[0]), len(cut))
                if part["shard"][0].as_py() != shard:
                    shard, held, ids, graph = part["shard"][0].as_py(), [], [], None
                given = part["query_id"].null_count
                if given:
                    held.append(vector_matrix(part["embedding"].slice(0, given)))
                    ids += part["ids"].slice(0, given).to_pylist()
                if given == len(part) or not held:
                    continue
                if graph is None:
                    points = stacked(held)
                    graph = PrunedGraph(points)
                asking = part.slice(given)
                for row in range(0, len(asking), 1024):
                    yield answer(asking.slice(row, 1024), graph, points, ids)

    def answer(part: pa.RecordBatch, graph: PrunedGraph, points: np.ndarray, ids: list[list[int]]) -> pa.RecordBatch:
        wanted = widened(vector_matrix(part["embedding"]), points.shape[1])
        raised = np.column_stack([wanted, np.zeros(len(wanted))])
        # The nearest direction to a query doesn't depend on its length.
        raised *= np.linalg.norm(graph.points[0]) / np.maximum(np.linalg.norm(raised, axis=1, keepdims=True), 1e-300)
        found = graph.search(raised.astype(np.float32), max(2 * k, beam))
        out: list[tuple[int, int, float]] = []
        for query, vector, nodes in zip(part["query_id"].to_pylist(), wanted, found):
            nodes = nodes[nodes >= 0]
            scores = (points[nodes] * vector).sum(1)
            best = sorted((-s, i) for s, n in zip(scores.tolist(), nodes) for i in ids[n] if i != query)[:k]
            out += [(query, i, -s) for s, i in best]
        columns = zip(*out) if out else ((), (), ())
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["query_id", "vec_id", "score"])

    found = map_batches(both, search, struct(query_id=T.LongType(), vec_id=T.LongType(), score=T.DoubleType()))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")
