"""Secrets against the plain patterns, and random strings against words. All secrets here are made up."""

from __future__ import annotations

import random
import re
import string

from isobar.llm.secrets import KINDS, find_secrets, is_random

from .conftest import ODD

PLAIN = {
    "assign": (r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def _plain(text):
    found = []
    for kind, (pattern, group, least) in PLAIN.items():
        found += [(kind, *m.span()) for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _key(draw, size, letters=string.ascii_letters + string.digits):
    return "".join(draw.choices(letters, k=size))


def test_spans_match_the_plain_patterns(rows, tokenizer):
    draw = random.Random(3)
    parts = ["é 🎉", "token", "Password:", "API_KEY = '", "secret", '": "', "=", " ", "AKIA", "short", "0123456789abcdef" * 2, "\n"]
    texts = ["".join(draw.choice([*parts, _key(draw, 9), _key(draw, 14, "ABCDEF01")]) for _ in range(30)) for _ in range(300)]
    texts += ["token: token: abcdefghij", "ſecret: abcdefgh1", "x" * 50_000 + " password=" + "p" * 20_000, *ODD]
    found = find_secrets(rows(texts), tokenizer("byte_bpe_50k.tiktoken")).collect()
    assert len(found) == len(texts)
    for r in found:
        assert [tuple(s) for s in r.spans if s.kind != "random"] == _plain(texts[r.doc_id])
        assert [tuple(s) for s in r.spans] == sorted(map(tuple, r.spans), key=lambda s: (s[1], KINDS.index(s[0])))


def test_random_strings_are_told_from_words_digests_and_identifiers(rows, tokenizer):
    path, draw = tokenizer("byte_bpe_50k.tiktoken"), random.Random(4)
    keys = [_key(draw, size) for size in range(20, 60) for _ in range(5)]
    assert sum(is_random(k, path, 2.0) for k in keys) >= 0.97 * len(keys)
    others = [
        "internationalization2", "getUserProfileById_version2", "release-notes-2024-final-draft", "Donaudampfschifffahrtsgesellschaft1",
        "0b96a8c8d79c4a5085c919698889f59b72ab7bb6", "550e8400-e29b-41d4-a716-446655440000", "DE89370400440532013000",
        "sha256-47DEQpj8HBSa+/TImW+5JCeuQeRkm5NMpJWZG3hSuFU=", "4929123412341234123412", "qzxvkjwqpzxvbnmqwrtpsdf",
    ]
    assert not [s for s in others if is_random(s, path, 2.0)]
    key = _key(draw, 32)
    found = find_secrets(rows([f"é key {key}.", f"token={key}", None]), path).orderBy("doc_id").collect()
    assert [[tuple(s) for s in r.spans] for r in found] == [[("random", 6, 38)], [("assign", 0, 38)], []]
    assert find_secrets(rows(["x"]).where("doc_id < 0"), path).count() == 0
