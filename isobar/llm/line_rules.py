"""Quality rules: lines that spread over a host's documents, and what documents have besides them.

A line is hashed in lower case with every digit as 0, and its documents are
counted per host. A line that more of them have than allowed is removed, unless
it is part of an article that was copied as a whole. Navigation, notices and
slogans, of one line or several, stand in documents that have much text of their
own, or between ever different lines. The copies of an article share nearly all
their text, in the same order. A document left with too little is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar.llm.storage import map_batches, stored, struct, take_lines_out
from isobar.llm.words import FOLDED, U64, Texts, hash_runs, hash_spans, mix, per_row, separators, slices

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CONTINUED = separators((0x80, 0xBF))
_WINDOW = 5
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _again(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value has an equal one in its row, and whether an equal one stands earlier there."""
    order = np.argsort(keys := mix(values + mix(rows.astype(U64))), kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    any_other, earlier = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:]] = same
    any_other[order[1:]] = same
    any_other[order[:-1]] |= same
    return any_other, earlier


def describe_texts(texts: Texts) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]]:
    """Counts of each row, and of each line with a word its row, number, hash, neighbours and words."""
    count = len(texts)
    rows, starts, ends = texts.words()
    chars = np.concatenate([[0], np.cumsum(~_CONTINUED[texts.data])])
    symbols = np.concatenate([[0], np.cumsum(_SYMBOLS[texts.data])])

    runs, first = hash_runs(hash_spans(texts.data, starts, ends), rows, _WINDOW)
    found = first[_again(runs, rows[first])[0]]
    edges = np.bincount(found, minlength=len(rows) + _WINDOW) - np.bincount(found + _WINDOW, minlength=len(rows) + _WINDOW)
    repeated = np.cumsum(edges)[: len(rows)] > 0

    lines = texts.line_of(starts, rows)
    head = np.flatnonzero(np.diff(lines, prepend=-1))
    tail = np.append(head[1:], len(lines))[: len(head)] - 1
    breaks = np.concatenate([[-1], np.flatnonzero(texts.data == 10), [len(texts.data)]])
    at = np.searchsorted(breaks, starts[head])
    owner = rows[head]
    begin = np.maximum(breaks[at - 1] + 1, texts.bounds[owner])
    raw = hash_spans(texts.data, begin, np.minimum(breaks[at], texts.bounds[owner + 1]))
    folded = hash_spans(texts.data, starts[head], ends[tail], FOLDED)
    before, after = np.zeros(len(head), U64), np.zeros(len(head), U64)
    near = owner[1:] == owner[:-1]
    before[1:][near], after[:-1][near] = folded[:-1][near], folded[1:][near]
    line_zero = np.searchsorted(breaks[1:-1], texts.bounds[:-1]) + np.arange(count)
    per_document = {
        "n_words": per_row(rows, count),
        "word_chars": per_row(rows, count, chars[ends] - chars[starts]),
        "n_symbols": np.diff(symbols[texts.bounds]),
        "n_dup_lines": per_row(owner, count, _again(raw, owner)[1]),
        "n_repeat_words": per_row(rows, count, repeated),
    }
    return per_document, {
        "row": owner,
        "number": lines[head] - line_zero[owner],
        "line": folded.view(np.int64),
        "around": mix(before + mix(after)).view(np.int64),
        "words": tail - head + 1,
        "fresh": ~_again(folded, owner)[1],
    }


def line_rules(
    docs: DataFrame,
    most_documents: int = 20,
    most_neighbours: int = 20,
    least_words: int = 10,
    most_repeated_percent: int = 20,
    least_left_percent: int = 10,
    least_own_percent: int = 20,
) -> DataFrame:
    """Counts and verdict for each row of ``docs`` (``doc_id``, ``text``, ``source``, which is the host).

    Returns ``doc_id``, ``n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words``, ``base_failed`` (fewer than ``least_words`` words, or more
    than ``most_repeated_percent`` of them in repeated runs of five),
    ``removed_lines`` (numbers of the lines above the limits, from 0) and
    ``kept``: not failed, and left with at least ``least_left_percent`` of its
    words.

    A line is above the limits if more than ``most_documents`` documents of the
    host have it, and either as many have at least ``least_own_percent`` of their
    words in lines of their own, or it has more than ``most_neighbours`` different
    pairs of neighbours. Lines of up to half ``most_documents`` documents count as
    their own, so that copies with small changes still count as copies. A null text has no words; null is a host
    like any other. Repeated rows are returned each, and count each as a
    document. Other columns are ignored, and no rows give no rows.
    """
    key = docs.schema["doc_id"].dataType
    line = struct(
        number=T.LongType(), line=T.LongType(), around=T.LongType(), words=T.LongType(), fresh=T.BooleanType()
    )
    counts = {name: T.LongType() for name in _COUNTS}
    schema = struct(doc_id=key, source=docs.schema["source"].dataType, **counts, lines=T.ArrayType(line))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch["text"]):
                documents, lines = describe_texts(texts)
                bounds = np.searchsorted(lines.pop("row"), np.arange(len(texts) + 1))
                items = pa.StructArray.from_arrays([pa.array(v) for v in lines.values()], list(lines))
                listed = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), items)
                keys = [batch[name].slice(row, len(texts)) for name in ("doc_id", "source")]
                counted = [pa.array(documents[name]) for name in _COUNTS]
                yield pa.RecordBatch.from_arrays([*keys, *counted, listed], schema.names)

    described = map_batches(docs.select("doc_id", "source", "text"), describe, schema)
    described = stored(described.withColumn("row", F.monotonically_increasing_id()), "line-rules")
    lines = described.select("row", "source", "n_words", F.explode("lines").alias("l")).select(
        "row", "n_words", F.xxhash64("source", "l.line").alias("host_line"), "l.number", "l.around", "l.words", "l.fresh"
    )
    common = (
        lines.where("fresh")
        .groupBy("host_line", "around")
        .agg(F.count("*").alias("documents"))
        .groupBy("host_line")
        .agg(F.sum("documents").alias("documents"), F.count("*").alias("neighbours"))
        .where(F.col("documents") > most_documents // 2)
    )
    own = F.col("n_words") - F.sum("words").over(Window.partitionBy("row"))
    shared = (
        lines.drop("around")
        .join(common, "host_line")
        .withColumn("among_own", own * 100 >= F.col("n_words") * least_own_percent)
        .where(F.col("documents") > most_documents)
        .select("row", "host_line", "number", "words", "neighbours", (F.col("fresh") & F.col("among_own")).alias("apart"))
    )
    shared = stored(shared, "common-lines")
    spread = (
        shared.groupBy("host_line")
        .agg(F.count_if("apart").alias("apart"), F.first("neighbours").alias("neighbours"))
        .where((F.col("apart") > most_documents) | (F.col("neighbours") > most_neighbours))
        .select("host_line")
    )
    removed = (
        shared.join(spread, "host_line")
        .groupBy("row")
        .agg(F.sum("words").alias("lost"), F.sort_array(F.collect_list("number")).alias("removed_lines"))
    )
    repeated = F.col("n_repeat_words") * 100 > F.col("n_words") * most_repeated_percent
    left = F.col("n_words") - F.coalesce("lost", F.lit(0))
    enough = left * 100 >= F.col("n_words") * least_left_percent
    return (
        described.drop("lines")
        .join(removed, "row", "left")
        .withColumn("base_failed", (F.col("n_words") < least_words) | repeated)
        .withColumn("kept", ~F.col("base_failed") & enough)
        .select("doc_id", *_COUNTS, "base_failed", "removed_lines", "kept")
    )


def apply_line_rules(docs: DataFrame) -> DataFrame:
    """The documents that ``line_rules`` keeps, without their lines above the limits.

    Each row meets the verdict on its own text, also where identifiers are null or shared.
    """
    key = F.struct("doc_id", "source", F.xxhash64("text").alias("text"))
    verdicts = line_rules(docs.select(key.alias("doc_id"), "source", "text")).where("kept")
    verdicts = verdicts.select(F.col("doc_id").alias("_key"), F.col("removed_lines").alias("_removed"))
    judged = docs.withColumn("_key", key).join(verdicts.dropDuplicates(["_key"]), "_key")
    return take_lines_out(judged, "_removed").select(docs.columns)
