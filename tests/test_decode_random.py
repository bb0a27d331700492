"""The decoder against the Python decoder on randomly generated documents."""

from __future__ import annotations

import json
import random

from isobar.operators import decode
from tests.helpers import load_object, observation

# Made-up leaf values for the test, of every JSON type and some awkward texts.
LEAVES = [
    "Zahlé", " Beirut ", "", "ÄÖÜ", "line\nbreak", 'quo"te', "é", 0, -7, 60, 2**31, -(2**31) - 1,
    1.5, -0.0, 1e2, 1e300, 12.50, True, False, None, [], [1], {}, {"a": 1},
]


def _leaf(rng):
    return rng.choice(LEAVES)


def _doc(rng):
    doc = {}
    if rng.random() < 0.9:
        doc["name"] = _leaf(rng)
    for key, inner in (("sys", ["country"]), ("main", ["temp", "humidity", "pressure"]), ("wind", ["speed", "deg"])):
        r = rng.random()
        if r < 0.7:
            doc[key] = {k: _leaf(rng) for k in inner if rng.random() < 0.8}
        elif r < 0.8:
            doc[key] = None
        elif r < 0.9:
            doc[key] = _leaf(rng)
    r = rng.random()
    if r < 0.6:
        doc["weather"] = [
            {"id": 800, "description": _leaf(rng)} if rng.random() < 0.8 else _leaf(rng)
            for _ in range(rng.randrange(0, 3))
        ]
    elif r < 0.7:
        doc["weather"] = _leaf(rng)
    if rng.random() < 0.3:
        doc["extra"] = {"nested": [_leaf(rng), _leaf(rng)]}
    return doc


def _payload(rng):
    text = json.dumps(_doc(rng), ensure_ascii=rng.random() < 0.5)
    r = rng.random()
    if r < 0.05:
        return text[: rng.randrange(0, len(text))]  # cut off
    if r < 0.08:
        return text + rng.choice([" junk", "}", ",", "\n"])
    if r < 0.10:
        return rng.choice(["[]", "null", "5", '"text"', "<html></html>", "", "NaN"])
    if r < 0.12:
        return text.replace("1.5", "NaN")
    return text


def _same(got, expected) -> bool:
    if got == expected:
        return True
    # A fractional number in a text field keeps its value; Spark spells it its own way.
    if isinstance(got, str) and isinstance(expected, str):
        try:
            fractional = "." in expected or "e" in expected.lower()
            return fractional and float(got) == float(expected)
        except ValueError:
            return False
    return False


def test_random_documents_match_python_decoder(spark):
    rng = random.Random(20260301)
    payloads = [_payload(rng) for _ in range(4000)]
    rows = [(i, p.encode("utf-8")) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "i int, payload binary")
    got = {r[0]: tuple(r)[1:] for r in decode.flatten_observations(df, keep=("i",)).collect()}
    bad = {r[0] for r in decode.undecodable_messages(df).collect()}
    mismatches = []
    for i, p in enumerate(payloads):
        doc = load_object(p)
        expected = observation(doc)
        # A text field holding an object, array or boolean has no fixed text; skip those leaves.
        pairs = [(g, e) for g, e in zip(got[i], expected) if e != "<other>"]
        if not all(_same(g, e) for g, e in pairs):
            mismatches.append((p, got[i], expected))
        assert (i in bad) == (doc is None), p
    assert not mismatches, mismatches[:3]
