"""A small convolutional network over bytes that scores how good a text is.

Every byte falls into one of 16 classes. Each learned filter looks at every four
bytes in a row, and its rectified answers are averaged over chunks of the text
that overlap by half and together cover all of it. The largest average of each
filter goes into one logistic unit. Four bytes of 16 classes have 65,536
patterns, so the filters' answers to all of them are worked out once, and
scoring a text means looking its patterns up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar.llm.storage import map_batches, struct
from isobar.llm.words import Texts, hash_spans, slices

_WIDTH, _CLASSES, _HALF = 4, 16, 128


def _byte_classes() -> np.ndarray:
    table = np.full(256, 11, np.uint16)  # other punctuation
    table[:32], table[127] = 14, 14
    for kind, members in enumerate((b" \t", b"\n", b"aeiou", b"bcdfghjklmnpqrstvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")):
        table[np.frombuffer(members, np.uint8)] = kind
    for kind, members in enumerate((b"0123456789", b"!?", b"#$%&*@^~", b"|<>", b".", b",;:"), 5):
        table[np.frombuffer(members, np.uint8)] = kind
    table[0xC0:], table[0x80:0xC0] = 12, 13
    return table


_TABLE = _byte_classes()
_REPEATED = 15  # bytes of a word that equals the word before it


def text_patterns(texts: Texts) -> np.ndarray:
    """For each byte of the texts, the classes of it and the next three as one number."""
    kinds = _TABLE[texts.data]
    rows, starts, ends = texts.words()
    names = hash_spans(texts.data, starts, ends)
    same = np.flatnonzero((names[1:] == names[:-1]) & (rows[1:] == rows[:-1])) + 1
    edges = np.zeros(len(kinds) + 1, np.int8)
    edges[starts[same]] += 1
    edges[ends[same]] -= 1
    kinds[np.cumsum(edges[:-1]) > 0] = _REPEATED
    padded = np.concatenate([kinds, np.ones(_WIDTH - 1, np.uint16)])
    return sum(padded[k : k + len(kinds)] << np.uint16(4 * (_WIDTH - 1 - k)) for k in range(_WIDTH))


def _chunks(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Half chunks of texts that aren't empty: their starts, sizes, whether the next one belongs to the same text, and each text's first."""
    halves = -(-np.diff(bounds) // _HALF)
    heads = np.cumsum(halves) - halves
    within = np.arange(halves.sum()) - np.repeat(heads, halves)
    starts = np.repeat(bounds[:-1], halves) + within * _HALF
    sizes = np.diff(np.append(starts, bounds[-1]))
    return starts, sizes, within + 1 < np.repeat(halves, halves), heads


@dataclass
class QualityNet:
    """Weights of ``filters`` filters by place and byte class, and of the logistic unit."""

    filters: np.ndarray  # (width, class, filter)
    shift: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def answers(self) -> np.ndarray:
        """Each filter's rectified answer to every pattern."""
        f = self.filters
        total = f[0][:, None, None, None] + f[1][:, None, None] + f[2][:, None] + f[3]
        return np.maximum(total.reshape(-1, f.shape[2]) + self.shift, 0).astype(np.float32)

    def chunk_means(self, patterns: np.ndarray, bounds: np.ndarray, answers: np.ndarray) -> np.ndarray:
        """The mean answers of every chunk of two halves; a text's last half counts with the one before it too."""
        starts, sizes, more, _ = _chunks(bounds)
        sums = np.add.reduceat(answers[patterns], starts, axis=0)
        sizes = sizes.astype(np.float32)
        after, after_size = np.zeros_like(sums), np.zeros_like(sizes)
        after[:-1][more[:-1]], after_size[:-1][more[:-1]] = sums[1:][more[:-1]], sizes[1:][more[:-1]]
        return (sums + after) / (sizes + after_size)[:, None]

    def score(self, texts: Texts, answers: np.ndarray) -> np.ndarray:
        """The probability that each text is good; an empty one is scored as if no filter answers."""
        pooled = np.zeros((len(texts), len(self.weights)), np.float32)
        filled = np.flatnonzero(np.diff(texts.bounds))
        if len(filled):
            bounds = np.append(texts.bounds[filled], len(texts.data))
            means = self.chunk_means(text_patterns(texts), bounds, answers)
            pooled[filled] = np.maximum.reduceat(means, _chunks(bounds)[3], axis=0)
        return 1 / (1 + np.exp(-(pooled @ self.weights + self.bias).astype(np.float64)))


def train(texts: pa.Array, good: np.ndarray, filters: int = 12, steps: int = 500, seed: int = 3) -> QualityNet:
    """Fit a network to ``texts`` and their labels (1: good) by at least ``steps`` stochastic gradient steps.

    Without texts there is nothing to tell them apart by: every text then scores 0.5.
    """
    random = np.random.default_rng(seed)
    net = QualityNet(
        random.normal(0, 0.5, (_WIDTH, _CLASSES, filters)), np.zeros(filters), random.normal(0, 0.5, filters), np.zeros(1)
    )
    if not len(texts):
        net.weights[:] = 0
        return net
    (_, whole), = slices(texts, 1 << 62)
    patterns = text_patterns(whole)
    usable = np.flatnonzero(np.diff(whole.bounds))
    names = ("filters", "shift", "weights", "bias")
    speed = {name: np.zeros_like(getattr(net, name)) for name in names}
    power = {name: np.zeros_like(getattr(net, name)) for name in names}
    batches, step = max(1, len(usable) // 64), 0
    epochs = -(-steps // batches) if len(usable) else 0
    for epoch in range(epochs):
        for batch in np.array_split(random.permutation(usable), batches):
            parts = [patterns[whole.bounds[i] : whole.bounds[i + 1]] for i in batch]
            some, bounds = np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])
            answers = net.answers()
            means = net.chunk_means(some, bounds, answers)
            starts, _, _, heads = _chunks(bounds)
            ends = np.append(heads[1:], len(starts))
            best = np.stack([a + means[a:b].argmax(0) for a, b in zip(heads, ends)])
            pooled = np.take_along_axis(means, best, 0)
            miss = 1 / (1 + np.exp(-(pooled @ net.weights + net.bias))) - good[batch]
            miss /= len(batch)
            # Only the chunk with the largest mean learns, through each of its patterns.
            flow = miss[:, None] * net.weights
            grown = np.zeros((len(answers), filters))
            for f in range(filters):
                begin = starts[best[:, f]]
                stop = np.minimum(begin + 2 * _HALF, bounds[1:])
                at = np.concatenate([some[a:b] for a, b in zip(begin, stop)])
                share = np.repeat(flow[:, f] / (stop - begin), stop - begin)
                grown[:, f] = np.bincount(at, share, len(answers))
            grown = (grown * (answers > 0)).reshape(*[_CLASSES] * _WIDTH, filters)
            others = [tuple(j for j in range(_WIDTH) if j != k) for k in range(_WIDTH)]
            slopes = {
                "filters": np.stack([grown.sum(axes) for axes in others]),
                "shift": grown.sum((0, 1, 2, 3)),
                "weights": miss @ pooled,
                "bias": miss.sum(keepdims=True),
            }
            step += 1
            rate = 0.03 * (1 - epoch / epochs)
            for name, slope in slopes.items():
                speed[name] = 0.9 * speed[name] + 0.1 * slope
                power[name] = 0.99 * power[name] + 0.01 * slope**2
                change = speed[name] / (1 - 0.9**step) / (np.sqrt(power[name] / (1 - 0.99**step)) + 1e-8)
                setattr(net, name, getattr(net, name) - rate * change)
    return net


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = 4000, longest: int = 20_000) -> tuple[pa.Array, np.ndarray]:
    """Texts and labels to learn from: at most ``most`` rows of ``labels`` (``doc_id``, ``quality``), drawn by hash.

    Only texts of up to ``longest`` characters are taken, which bounds the memory.
    """
    drawn = labels.where("quality is not null").select("doc_id", "quality")
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    sample = sample.where(F.length("text") <= longest).orderBy("doc_id", "text").limit(most)
    sample = sample.select("text", "quality").toArrow()
    return sample["text"].combine_chunks(), sample["quality"].to_numpy().astype(float)


def score_quality(docs: DataFrame, net: QualityNet) -> DataFrame:
    """``doc_id, score`` for each row of ``docs`` (``doc_id``, ``text``), read whole.

    Null reads as empty; repeated rows are scored each, other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        answers = net.answers()
        for batch in batches:
            for row, texts in slices(batch["text"], 1 << 19):
                scores = pa.array(net.score(texts, answers))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, len(texts)), scores], ["doc_id", "score"])

    schema = struct(doc_id=docs.schema["doc_id"].dataType, score=T.DoubleType())
    return map_batches(docs.select("doc_id", "text"), score, schema)
