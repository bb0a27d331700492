"""Hard negatives against a full comparison of made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from isobar.llm.hard_negatives import CoverTree, mine_hard_negatives


def plain_negatives(ids, labels, points, anchors):
    """Each anchor compared with every row."""
    for anchor in anchors:
        (at,) = np.flatnonzero(ids == anchor)
        scores = points @ points[at]
        order = np.lexsort((ids, -scores))
        same = labels[order] == labels[at]
        for positive in [i for i in order[same] if i != at][:5]:
            top = scores[positive]
            window = [i for i in order[~same] if 80 * top <= 100 * scores[i] <= 100 * top]
            for rank, i in enumerate(window[:5], 1):
                yield anchor, ids[positive], rank, ids[i], top, scores[i]


def _clustered(count, seed=1):
    draw = np.random.default_rng(seed)
    points = draw.normal(size=(9, 12))[draw.integers(0, 9, count)] * 20 + draw.normal(size=(count, 12)) * 6
    return np.floor(points * draw.uniform(0.2, 1.5, (count, 1))), draw.integers(0, 4, count)


@pytest.mark.parametrize("shard_vectors", [250, 10_000])
def test_negatives_are_those_of_a_full_comparison(spark, shard_vectors):
    points, labels = _clustered(900)
    points[100:180] = points[5]  # one vector under many labels
    points[300] = 0
    rows = [(k, p.tolist(), int(c), "x") for k, (p, c) in enumerate(zip(points, labels))]
    odd = [None, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] * 12]
    rows += [(1000 + k, v, 1, "x") for k, v in enumerate(odd)] + [(2000, points[0].tolist(), None, "x"), (None, [1.0] * 12, 1, "x")]
    df = spark.createDataFrame([*rows, *rows[:50]], "vec_id long, embedding array<double>, label int, rank string")
    got = mine_hard_negatives(df, df.where("vec_id % 20 = 0"), shard_vectors=shard_vectors).collect()
    assert sorted(map(tuple, got)) == sorted(plain_negatives(np.arange(900), labels, points, range(0, 900, 20)))


def test_few_rows_and_short_vectors(spark):
    rows = [(1, [2.0, 1.0], "a"), (2, [2.0], "a"), (3, [2.0, 0.0], "b"), (4, [2.0, 1.0, 9.0], "b"), (5, [], "b")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")
    got = mine_hard_negatives(df, df.where("vec_id = 1")).collect()
    assert [tuple(r) for r in got] == [(1, 2, 1, 3, 4.0, 4.0)]
    none = df.where("vec_id < 0")
    assert mine_hard_negatives(none, df).count() == mine_hard_negatives(df, none).count() == 0


def test_a_search_leaves_most_rows_of_separate_clusters_alone():
    points, labels = _clustered(20_000, seed=2)
    points = points / np.linalg.norm(points, axis=1, keepdims=True)
    tree = CoverTree.build(np.arange(len(points)), labels, points)
    assert sorted(tree.ids) == list(range(len(points)))
    opened = [last - first for first, last in tree.leaves if last > first]
    assert len(opened) > 20 and max(opened) < len(points) / 5
    scores = points @ points[3]
    (best,) = tree.search(points[3], np.ones(len(points), bool), np.array([-np.inf]), np.array([np.inf]), 7)
    assert [i for _, i in best] == np.lexsort((np.arange(len(points)), -scores))[:7].tolist()
