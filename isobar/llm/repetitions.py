"""Passages that repeat themselves at once, word for word, found in suffix order.

A run is a stretch of words with a smallest period, repeated some times in
direct succession, that no neighbouring word extends. Where one starts, the text
from there and the text one period on agree for the whole rest of the run.

So the suffixes of a text are sorted, and neighbours in that order are united
from the longest common prefix down. Each class keeps its positions in order.
Two positions that become neighbours in a class, no further apart than their
common prefix, are one period of a run. Positions between them would have been
there first if a smaller period held, so every run is found once, with its
smallest period. Only stretches whose word groups occur twice in a text are
sorted, which most words of most texts are no part of.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from isobar.llm.storage import map_batches, struct
from isobar.llm.words import Texts, hash_runs, hash_spans, mix, slices

#: Larger classes take smaller ones in by sorting, not word by word, from this size on.
_FEW = 16

RUNS = T.ArrayType(struct(start=T.LongType(), length=T.LongType(), period=T.LongType()))


def suffix_order(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``symbols`` in order, and the common prefix of each with the one before it.

    Ranks of twice as many symbols come from pairs of ranks. The last symbol occurs once.
    """
    _, rank = np.unique(symbols, return_inverse=True)
    levels = [rank.astype(np.int32)]
    while (count := int(levels[-1].max()) + 1) < len(symbols):
        rank, size = levels[-1].astype(np.int64), 1 << len(levels) - 1
        pairs = rank * (count + 1)
        pairs[:-size] += rank[size:] + 1
        _, rank = np.unique(pairs, return_inverse=True)
        levels.append(rank.astype(np.int32))
    order = np.empty(len(symbols), np.int64)
    order[levels[-1]] = np.arange(len(symbols))
    left, right = order[:-1].copy(), order[1:].copy()
    for k in reversed(range(len(levels))):
        # Both suffixes end in a symbol of their own, so neither runs over the end while they agree.
        same = levels[k][left] == levels[k][right]
        left[same] += 1 << k
        right[same] += 1 << k
    return order, np.append(0, left - order[:-1])


def periodic_pairs(order: np.ndarray, common: np.ndarray, shortest: int) -> Iterator[tuple[int, int, int]]:
    """Positions that become neighbours in a class of suffixes, and the common prefix at which they do.

    Only common prefixes of ``shortest`` or more count, and pairs no further apart than theirs.
    """
    links = np.flatnonzero(common >= shortest)
    links = links[np.argsort(-common[links], kind="stable")]
    parent: dict[int, int] = {}
    places: dict[int, list[int]] = {}

    def root(x: int) -> int:
        while (above := parent.get(x, x)) != x:
            parent[x] = x = parent.get(above, above)
        return x

    for a, b, depth in zip(order[links - 1].tolist(), order[links].tolist(), common[links].tolist()):
        a, b = root(a), root(b)
        large, small = places.pop(a, None) or [a], places.pop(b, None) or [b]
        if len(large) < len(small):
            a, b, large, small = b, a, small, large
        parent[b] = a
        places[a] = large
        if len(small) == 1 and small[0] > large[-1]:
            if small[0] - large[-1] <= depth:
                yield large[-1], small[0], depth
            large.append(small[0])
            continue
        at = [bisect_left(large, x) for x in small]
        for k, (x, i) in enumerate(zip(small, at)):
            if i and (k == 0 or at[k - 1] < i) and x - large[i - 1] <= depth:
                yield large[i - 1], x, depth
            if i < len(large) and (k == len(small) - 1 or at[k + 1] > i) and large[i] - x <= depth:
                yield x, large[i], depth
        if len(small) < _FEW:
            for x, i in zip(reversed(small), reversed(at)):
                large.insert(i, x)
        else:
            large += small
            large.sort()


def find_runs(words: np.ndarray, rows: np.ndarray, repeats: int, least: int) -> np.ndarray:
    """Every run in ``words``, which belong to ascending ``rows``, as first word, length and period; by word, then period."""
    shortest = min(max(least, repeats * period) - period for period in range(1, least + 1))
    names = mix(words + mix(rows.astype(np.uint64)))
    groups, first = hash_runs(names, rows, shortest)
    _, which, times = np.unique(groups, return_inverse=True, return_counts=True)
    again = first[times[which] > 1]
    change = np.bincount(again, minlength=len(words) + 1) - np.bincount(again + shortest, minlength=len(words) + 1)
    covered = np.flatnonzero(np.cumsum(change)[:-1])
    if not len(covered):
        return np.empty((0, 3), np.int64)
    # The stretches one after another, each between two symbols that occur nowhere else.
    stretch = np.cumsum(np.diff(covered, prepend=covered[0] - 2) > 1)
    symbols = np.arange(len(covered) + stretch[-1] + 1) + len(covered)
    _, known = np.unique(names[covered], return_inverse=True)
    place = np.arange(len(covered)) + stretch
    symbols[place] = known
    origin = np.zeros(len(symbols), np.int64)
    origin[place] = covered
    found = [
        (i, period + depth, period)
        for i, j, depth in periodic_pairs(*suffix_order(symbols), shortest)
        if depth >= (repeats - 1) * (period := j - i) and period + depth >= least and symbols[i - 1] != symbols[j - 1]
    ]
    runs = np.array(found, np.int64).reshape(-1, 3)
    runs[:, 0] = origin[runs[:, 0]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _joined(texts: Texts, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Each row's given words with one space between them."""
    edges = np.zeros(len(texts.data) + 1, np.int8)
    edges[starts] += 1
    edges[ends] -= 1
    kept = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    # A word with another behind it in its row is followed by a blank.
    blanks = ends[:-1][rows[:-1] == rows[1:]]
    data = texts.data.copy()
    data[blanks] = 32
    kept[blanks] = True
    sizes = np.append(0, np.cumsum(kept))[texts.bounds]
    buffers = [None, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(data[kept])]
    return pa.Array.from_buffers(pa.large_string(), len(texts), buffers).cast(pa.string())


def collapse_repetitions(docs: DataFrame, repeats: int = 4, least: int = 6) -> DataFrame:
    """``doc_id, runs, text`` for every row of ``docs`` (``doc_id``, ``text``): repetitions, and the text without them.

    A run has at least ``least`` words and ``repeats`` periods. ``runs`` has the
    number of its first word from 0, its length and its period in words, by first
    word, then period. Runs may overlap. ``text`` holds all words that no run has
    behind its first period, joined by one space. Words are what blanks and line
    ends part, compared exactly.

    A null or blank text has no runs and becomes empty. Repeated rows are
    returned each, other columns are ignored, and no rows give no rows. A text
    is read whole by one task, with some 100 bytes for each word of a repetition.
    """
    if repeats < 2 or least < 2:
        raise ValueError("a run has at least two periods and two words")
    schema = struct(doc_id=docs.schema["doc_id"].dataType, runs=RUNS, text=T.StringType())

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch["text"]):
                rows, starts, ends = texts.words()
                runs = find_runs(hash_spans(texts.data, starts, ends), rows, repeats, least)
                first, length, period = runs.T
                behind = np.bincount(first + period, minlength=len(rows) + 1)
                behind -= np.bincount(first + length, minlength=len(rows) + 1)
                keep = np.cumsum(behind)[:-1] == 0
                text = _joined(texts, rows[keep], starts[keep], ends[keep])
                owner = rows[first]
                offsets = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
                first = first - np.searchsorted(rows, owner)
                listed = pa.StructArray.from_arrays([pa.array(c) for c in (first, length, period)], ["start", "length", "period"])
                arrays = [batch["doc_id"].slice(row, len(texts)), pa.ListArray.from_arrays(offsets, listed), text]
                yield pa.RecordBatch.from_arrays(arrays, schema.names)

    return map_batches(docs.select("doc_id", "text"), collapse, schema)
