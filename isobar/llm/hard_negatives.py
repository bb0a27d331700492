"""Hard negatives: rows of another label that score nearly as high as an anchor's own.

Rows are dealt over shards, each with a cover tree. One more component brings all
vectors of a shard to the same length, so that a node's centre and covering
radius bound the angle, and with it the inner product, between a query and all
rows below. A search opens the node with the highest bound first. It skips the
nodes outside the scores it looks for, compares the rows of the leaves exactly,
and ends when no bound reaches the rows found. So it misses none.

The trees are searched twice: for each anchor's positives, then for the rows of
other labels in the window of scores below each positive.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar.llm.storage import map_batches, stored, struct
from isobar.llm.vectors import shard_count, stacked, vector_matrix, widened

_LEAF = 64
#: Centres after which a net that covers few rows more than these is given up.
_TRIED = 32


@dataclass
class CoverTree:
    """Rows below nodes: node ``k`` has the children ``children[k]`` or, as a leaf, the rows ``leaves[k]``."""

    ids: np.ndarray
    labels: np.ndarray
    points: np.ndarray
    length: float
    centres: np.ndarray
    angles: np.ndarray
    children: list[tuple[int, int]]
    leaves: list[tuple[int, int]]

    @classmethod
    def build(cls, ids: np.ndarray, labels: np.ndarray, points: np.ndarray) -> CoverTree:
        squares = np.einsum("ij,ij->i", points, points)
        length = float(np.sqrt(squares.max())) or 1.0
        raised = np.column_stack([points, np.sqrt(np.maximum(length**2 - squares, 0))])

        def distances(rows: np.ndarray, centre: int) -> np.ndarray:
            return np.sqrt(np.maximum(2 * length**2 - 2 * (raised[rows] @ raised[centre]), 0))

        everything = np.arange(len(ids))
        nodes = [(0, everything, distances(everything, 0))]
        children, leaves, order, done = [], [], [], 0
        for centre, rows, gaps in nodes:  # grows while it is read
            parts = [] if len(rows) <= _LEAF else cls._net(centre, rows, gaps, distances)
            children.append((len(nodes), len(nodes) + len(parts)))
            nodes += parts
            held = 0 if parts else len(rows)
            leaves.append((done, done + held))
            done += held
            order += [] if parts else [rows]
        order = np.concatenate(order)
        reach = np.array([gaps.max() for _, _, gaps in nodes])
        angles = 2 * np.arcsin(np.minimum(reach / (2 * length), 1))
        centres = points[[centre for centre, _, _ in nodes]]
        return cls(ids[order], labels[order], points[order], length, centres, angles, children, leaves)

    @staticmethod
    def _net(centre: int, rows: np.ndarray, gaps: np.ndarray, distances) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Centres more than half the node's radius apart, each with the rows within that half; none if that divides little."""
        radius = gaps.max() / 2
        near = gaps <= radius
        if near.all():
            return []
        parts, covered = [(centre, rows[near], gaps[near])], 0
        rows = rows[~near]
        while len(rows):
            gaps = distances(rows, rows[0])
            near = gaps <= radius
            near[0] = True
            parts.append((rows[0], rows[near], gaps[near]))
            covered += near.sum()
            rows = rows[~near]
            if len(parts) > _TRIED and covered < 2 * len(parts):
                return []
        return parts

    def search(
        self, query: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray, k: int
    ) -> list[list[tuple[float, int]]]:
        """For each window ``low <= 100 * score``, ``score <= high``: the ``k`` best allowed rows as ``(-score, id)``."""
        size = float(np.sqrt(query @ query)) * self.length
        slack = 1e-9 * size
        least = low / 100
        found: list[list[tuple[float, int]]] = [[] for _ in low]

        def bounds(first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
            angle = np.arccos(np.clip(self.centres[first:last] @ query / (size or 1.0), -1, 1))
            reach = self.angles[first:last]
            return size * np.cos(np.maximum(angle - reach, 0)) + slack, size * np.cos(np.minimum(angle + reach, np.pi)) - slack

        heap = [(-np.inf, 0)]
        while heap:
            above, node = heapq.heappop(heap)
            if -above < least.min():
                break
            first, last = self.children[node]
            if first < last:
                upper, lower = bounds(first, last)
                wanted = ((upper[:, None] >= least) & (lower[:, None] <= high)).any(1)
                for child in np.flatnonzero(wanted).tolist():
                    heapq.heappush(heap, (-upper[child], first + child))
                continue
            first, last = self.leaves[node]
            scores = self.points[first:last] @ query
            for w in range(len(low)):
                inside = (scores * 100 >= low[w]) & (scores <= high[w]) & (scores >= least[w] - slack) & allowed[first:last]
                some = np.flatnonzero(inside)
                if len(some):
                    best = some[np.lexsort((self.ids[first:last][some], -scores[some]))[:k]]
                    new = zip((-scores[best]).tolist(), self.ids[first:last][best].tolist())
                    found[w] = sorted([*found[w], *new])[:k]
                    if len(found[w]) == k:
                        least[w] = max(least[w], -found[w][-1][0])
        return found


def _sound(df: DataFrame) -> DataFrame:
    """Rows that take part, with labels as numbers; of those that share an identifier, the first in order of their values."""
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    plain = F.transform("embedding", lambda x: x.cast("double"))
    named = df.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & good)
    return named.select(F.col("vec_id").cast("long"), F.xxhash64("label").alias("label"), plain.alias("embedding"))


def _search_trees(trees: DataFrame, asked: DataFrame, shards: int, same_label: bool, k: int) -> DataFrame:
    """``anchor_id, positive_id, vec_id, score``: the ``k`` best rows of every shard for each window of ``asked``."""
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    both = trees.unionByName(asked.select(everywhere, *asked.columns), allowMissingColumns=True)
    # The tree of a shard comes first, then the anchors in batches: only the tree is held in memory.
    both = both.repartitionById(shards, "shard").sortWithinPartitions("shard", F.col("anchor_id").asc_nulls_first())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = None
        for batch in batches:
            out: list[tuple] = []
            for row in range(len(batch)):
                if (packed := batch["tree"][row]).is_valid:
                    tree = pickle.loads(packed.as_py())
                    continue
                if tree is None:  # no row was dealt to this shard
                    break
                anchor, label = batch["anchor_id"][row].as_py(), batch["label"][row].as_py()
                query = widened(vector_matrix(batch["embedding"].slice(row, 1)), tree.points.shape[1])[0]
                windows = batch["windows"][row].as_py()
                high = np.array([w["score"] for w in windows])
                low = np.array([w["low"] for w in windows])
                allowed = (tree.labels == label) == same_label
                if same_label:
                    allowed &= tree.ids != anchor
                for window, best in zip(windows, tree.search(query, allowed, low, high, k)):
                    out += [(anchor, window["positive_id"], i, -score) for score, i in best]
            columns = zip(*out) if out else ((),) * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], schema.names)

    schema = struct(anchor_id=T.LongType(), positive_id=T.LongType(), vec_id=T.LongType(), score=T.DoubleType())
    return map_batches(both, search, schema)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 5,
    low_percent: int = 80,
    shard_vectors: int = 32_768,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for each row of ``anchors``.

    Both tables have ``vec_id``, ``embedding`` and ``label``. Scores are inner
    products with the anchor, higher ones first, ties by the smaller ``vec_id``.
    An anchor's positives are its first ``positives`` other rows of the same label.
    For each, the first ``negatives`` rows of other labels are returned that score
    no higher, but at least ``low_percent`` hundredths of it. Where there are
    fewer, all are returned. Scores of whole numbers are exact below 2**53.

    Rows without an identifier, label or vector, or with a null or a component that
    isn't finite, take no part. A shorter vector counts as filled up with zeros.
    Rows that share a ``vec_id`` are one row. Other columns are ignored, and no
    rows give no rows. A task holds one shard of about ``shard_vectors`` rows.
    """
    rows = _sound(vectors)
    shards = shard_count(rows, rows.count(), shard_vectors, 4096)

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if len(batch)]
        if not held:
            return
        table = pa.Table.from_batches(held)
        ids, first = np.unique(table["vec_id"].to_numpy(), return_index=True)
        labels = table["label"].to_numpy()[first]
        points = stacked([vector_matrix(batch["embedding"]) for batch in held])[first]
        tree = pickle.dumps(CoverTree.build(ids, labels, points))
        yield pa.RecordBatch.from_arrays([table["shard"].chunk(0)[:1], pa.array([tree], pa.binary())], ["shard", "tree"])

    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard")
    dealt = rows.select(shard, "*").repartitionById(shards, "shard").sortWithinPartitions("vec_id", "label", "embedding")
    trees = stored(map_batches(dealt, plant, struct(shard=T.IntegerType(), tree=T.BinaryType())), "cover-trees")

    one = F.min(F.struct("label", "embedding")).alias("row")
    asking = _sound(anchors).groupBy(F.col("vec_id").alias("anchor_id")).agg(one).select("anchor_id", "row.*")
    window = "array(named_struct('positive_id', bigint(null), 'score', double('inf'), 'low', double('-inf')))"
    near = _search_trees(trees, asking.withColumn("windows", F.expr(window)), shards, True, positives)
    order = (F.desc("score"), F.asc("vec_id"))
    near = near.withColumn("rank", F.row_number().over(Window.partitionBy("anchor_id").orderBy(*order)))
    low = (F.col("score") * low_percent).alias("low")
    windows = near.where(F.col("rank") <= positives).groupBy("anchor_id").agg(
        F.collect_list(F.struct(F.col("vec_id").alias("positive_id"), "score", low)).alias("windows")
    )
    windows = stored(asking.join(windows, "anchor_id"), "positives")

    hard = _search_trees(trees, windows, shards, False, negatives)
    ranked = Window.partitionBy("anchor_id", "positive_id").orderBy(*order)
    hard = hard.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= negatives)
    scores = windows.select("anchor_id", F.explode("windows").alias("w")).select(
        "anchor_id", "w.positive_id", F.col("w.score").alias("positive_score")
    )
    return hard.join(scores, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
