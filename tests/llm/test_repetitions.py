"""Runs of repeated words against a search of every start and period."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

import numpy as np

from isobar.llm.repetitions import collapse_repetitions, find_runs

from .conftest import ODD


def plain_runs(words, repeats=4, least=6):
    """Every run, by trying all periods at all words."""
    found = set()
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, repeats * period):
                found.add((start, end - start, period))
            start = max(start + 1, end - period + 1)
    # A stretch with a smaller period that divides this one is that one's run.
    return sorted(r for r in found if not any(r[:2] == s[:2] and s[2] < r[2] for s in found))


_blocks = st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=6), st.integers(1, 9)), max_size=6)


@settings(max_examples=400, deadline=None)
@given(st.lists(_blocks, min_size=1, max_size=3), st.sampled_from([(4, 6), (2, 2), (3, 9), (2, 12)]))
def test_runs_are_those_of_a_full_search(texts, bounds):
    texts = [[w for unit, times in blocks for w in unit * times] for blocks in texts]
    words = np.array([w for t in texts for w in t], np.uint64)
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    want, at = [], 0
    for text in texts:
        want += [(s + at, n, p) for s, n, p in plain_runs(text, *bounds)]
        at += len(text)
    assert [tuple(r) for r in find_runs(words, rows, *bounds).tolist()] == want


def test_texts_keep_the_first_period_alone(rows):
    tail = " ".join(["chorus line"] * 5)
    texts = [*ODD, f"a\tstart  {tail} chorus end", "é " * 5000, "x y z " * 3, "no no no no no", "no " * 6, tail, tail]
    got = {r.doc_id: r for r in collapse_repetitions(rows(texts)).collect()}
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = plain_runs(words) if len(words) < 10_000 else [(0, 60_000, 977)]
        dropped = {i for s, n, p in want for i in range(s + p, s + n)}
        assert [tuple(r) for r in got[k].runs] == want
        assert got[k].text == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert got[len(ODD)].text == "a start chorus line end" and got[len(ODD) + 1].text == "é"
    assert collapse_repetitions(rows(["x"]).where("doc_id < 0")).count() == 0
