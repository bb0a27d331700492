"""License notices in documents: set phrases, and texts that contain most of a notice.

A notice is a set of words, and a block is any run of words not much longer than
the notice. A block matches when it holds at least the given share of the
notice's words. The words are ordered by how many times the whole corpus has
them, the rarest first. A match that may miss ``m`` words must have one of the
notice's ``m + 1`` rarest, so only documents with one of those are looked at
(prefix filter). They also need enough of the notice's words at all (length
filter), and enough of them around the rare one (positional filter). What is
left is counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar.llm.storage import map_batches, struct
from isobar.llm.words import LOWER, NOT_ALPHANUMERIC, hash_spans, per_row, slices

#: Phrases that name a license wherever their words stand together.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Common notices: their label, and the words that a copy of them has.
NOTICES = {
    "all-rights-reserved": "all rights reserved",
    "apache-2.0": "licensed under the apache license version 2 0",
    "apache-2.0-header": "licensed under the apache license version 2 0 you may not use this file except in compliance "
    "with the license you may obtain a copy of the license at http www apache org licenses license 2 0",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided "
    "that the following conditions are met",
    "cc-by-nc-4.0": "licensed under cc by nc 4 0",
    "cc-by-sa": "creative commons attribution sharealike license",
    "gpl-3.0": "this work is licensed under the gnu general public license version 3",
    "gpl-header": "this program is free software you can redistribute it and or modify it under the terms of the gnu "
    "general public license as published by the free software foundation",
    "mit-notice": "released under the mit license",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files to deal in the software without restriction",
}

#: Words that tell a notice from those of other versions and licenses: no match is without them.
TELLING = {
    "apache-2.0": "apache 2",
    "apache-2.0-header": "apache 2",
    "cc-by-nc-4.0": "cc by nc 4",
    "cc-by-sa": "commons sharealike",
    "gpl-3.0": "general 3",
    "mit-notice": "mit",
}


def _hashes(words: list[str]) -> np.ndarray:
    (_, texts), = slices(pa.array([" ".join(words)]))
    _, starts, ends = texts.words()
    return hash_spans(texts.data, starts, ends)


def _best_run(places: np.ndarray, tokens: np.ndarray, length: int, telling: set[int]) -> int:
    """The most different ``tokens``, all of ``telling`` among them, whose ``places`` lie within ``length`` words."""
    best, start, inside = 0, 0, {}
    for place, token in zip(places.tolist(), tokens.tolist()):
        inside[token] = inside.get(token, 0) + 1
        while places[start] <= place - length:
            gone = int(tokens[start])
            inside[gone] -= 1
            if not inside[gone]:
                del inside[gone]
            start += 1
        if len(inside) > best and telling <= inside.keys():
            best = len(inside)
    return best


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    telling: dict[str, str] = TELLING,
    percent: int = 85,
    spread_percent: int = 125,
) -> DataFrame:
    """``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score`` for each row of ``docs``.

    Words are runs of letters and digits, ASCII letters in lower case. The
    ``base`` columns tell where ``phrases`` stand: how many places, and their
    smallest and largest first word, from 0. ``labels`` adds each of ``notices``
    of which some run of words, at most ``spread_percent`` hundredths of the
    notice's length, holds ``percent`` hundredths of the words and all those that
    ``telling`` lists for the notice. ``score`` is the
    largest share that such a run holds, 1 with a phrase, and 0 where nothing is
    found. Null and empty texts have no words; repeated rows are returned each,
    and other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    wanted = sorted({word for notice in notices.values() for word in notice.split()})
    names = _hashes(wanted)
    order = np.argsort(names)

    def locate(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the notices' words among ``words``, and which they are."""
        at = np.minimum(np.searchsorted(names[order], words), len(order) - 1)
        places = np.flatnonzero(names[order][at] == words)
        return places, order[at[places]]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for _, texts in slices(batch["text"]):
                _, starts, ends = texts.words(NOT_ALPHANUMERIC)
                total += np.bincount(locate(hash_spans(texts.data, starts, ends, LOWER))[1], minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(total)], ["word", "n"])

    # As many rows as the notices have different words.
    counted = map_batches(docs.select("text"), count, struct(word=T.LongType(), n=T.LongType()))
    frequency = dict(counted.groupBy("word").agg(F.sum("n")).collect())
    templates = []
    for label, notice in notices.items():
        tokens = np.array(sorted({wanted.index(w) for w in notice.split()}, key=lambda w: (frequency.get(w, 0), w)))
        need = -(-len(tokens) * percent // 100)
        length = max(len(notice.split()) * spread_percent // 100, 1)
        must = {wanted.index(w) for w in telling.get(label, "").split()}
        templates.append((label, tokens, tokens[: len(tokens) - need + 1], need, length, must))
    spelled = [(_hashes(phrase.split()), label) for phrase, label in phrases.items()]

    schema = struct(
        doc_id=docs.schema["doc_id"].dataType,
        n_words=T.LongType(),
        n_base=T.LongType(),
        first_word=T.LongType(),
        last_word=T.LongType(),
        base_labels=T.StringType(),
        labels=T.StringType(),
        score=T.DoubleType(),
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch["text"]):
                size = len(texts)
                rows, starts, ends = texts.words(NOT_ALPHANUMERIC)
                words = hash_spans(texts.data, starts, ends, LOWER)
                bounds = np.searchsorted(rows, np.arange(size + 1))
                base: list[set[str]] = [set() for _ in range(size)]
                hits = []
                for phrase, label in spelled:
                    n = len(phrase)
                    found = np.flatnonzero(words[: max(len(words) - n + 1, 0)] == phrase[0])
                    found = found[rows[found] == rows[found + n - 1]]
                    for k in range(1, n):
                        found = found[words[found + k] == phrase[k]]
                    for r in np.unique(rows[found]):
                        base[r].add(label)
                    hits.append(found)
                hits = np.sort(np.concatenate([np.empty(0, np.int64), *hits]))
                n_base = per_row(rows[hits], size)
                own = hits - bounds[rows[hits]]
                ends_at = np.cumsum(n_base)
                first = [int(own[e - n]) if n else None for e, n in zip(ends_at, n_base)]
                last = [int(own[e - 1]) if n else None for e, n in zip(ends_at, n_base)]

                labels, scores = [set(b) for b in base], [1.0 if b else 0.0 for b in base]
                places, tokens = locate(words)
                for label, notice, rare, need, length, must in templates:
                    mine = np.isin(tokens, notice)
                    at, which = places[mine], tokens[mine]
                    rarest = at[np.isin(which, rare)]
                    within = np.searchsorted(at, rarest + length) - np.searchsorted(at, rarest - length, side="right")
                    for r in np.unique(rows[rarest[within >= need]]):
                        part = slice(*np.searchsorted(at, bounds[r : r + 2]))
                        share = _best_run(at[part], which[part], length, must)
                        if share >= need:
                            labels[r].add(label)
                            scores[r] = max(scores[r], share / len(notice))
                columns = [
                    pa.array(np.diff(bounds)),
                    pa.array(n_base),
                    pa.array(first, pa.int64()),
                    pa.array(last, pa.int64()),
                    pa.array([",".join(sorted(b)) for b in base]),
                    pa.array([",".join(sorted(b)) for b in labels]),
                    pa.array(scores),
                ]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, size), *columns], schema.names)

    return map_batches(docs, scan, schema)
