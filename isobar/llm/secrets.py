"""Secrets in texts: by their form, and by how badly a language model's vocabulary fits them.

Passwords behind a telling name, access keys and long hexadecimal strings have a
fixed form. Other keys are random characters. A vocabulary learned from language
has long tokens for words and names but only short ones for random strings, so
few characters per token give them away. Digests and identifiers are random too
and no secrets. They are known by their form and left out.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from isobar.llm.storage import map_batches, struct
from isobar.llm.words import separators, slices

#: The kinds of spans, in the order in which those with one start are listed.
KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

_KEY = re.compile(r"[A-Za-z0-9+/_=-]+")
#: All bytes but those of ``_KEY``.
_NO_KEY = separators((0x00, 0x2A), (0x2C, 0x2E), (0x3A, 0x3C), (0x3E, 0x40), (0x5B, 0x5E), (0x60, 0x60), (0x7B, 0xFF))
_NO_KEY[ord("-")] = False
#: Digests by their length, UUIDs, integrity values, bank accounts, and what has no letter or no digit.
_KNOWN = re.compile(
    r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
    r"|(?:md5|sha\d+)[-=_][a-z0-9+/_=-]+"
    r"|[a-z]{2}\d{2}[a-z]{0,4}\d{10,}"
    r"|[^0-9]*|[^a-z]*)",
    re.IGNORECASE | re.ASCII,
)
#: How the vocabulary's byte pairs expect a text to be cut.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def vocabulary(path: str):
    """The byte-pair encoding whose ranks are in the file ``path``, loaded once a worker."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("vocabulary", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def is_random(string: str, path: str, ratio: float) -> bool:
    """True for a string with fewer than ``ratio`` characters per token that is no known digest or identifier."""
    return not _KNOWN.fullmatch(string) and len(string) < ratio * len(vocabulary(path).encode_ordinary(string))


def secret_spans(text: str, has_long: bool, path: str, shortest: int, ratio: float) -> list[tuple[str, int, int]]:
    """Kind, start and end of each secret of ``text``; only a text that ``has_long`` is searched for random strings."""
    found = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    if has_long:
        found += [("hex", *m.span()) for m in _HEX.finditer(text)]
        formed = found.copy()
        for m in _KEY.finditer(text):
            start, end = m.span()
            if end - start < shortest or any(start < b and a < end for _, a, b in formed):
                continue
            if is_random(m[0], path, ratio):
                found.append(("random", start, end))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame, vocabulary_file: str, shortest: int = 20, ratio: float = 2.0) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs`` (``doc_id``, ``text``).

    ``spans`` holds the ``kind`` of each secret and its ``start`` and ``end`` in
    code points, the end excluded, by start, then kind:

    - ``assign``: a password, secret, token or key named as such, with 8 characters or more;
    - ``access``: an access key id, with 16 or more;
    - ``hex``: 32 or more lower-case hexadecimal digits;
    - ``random``: ``shortest`` or more letters, digits and ``+/_=-`` with fewer
      than ``ratio`` characters per token, outside the others.

    ``vocabulary_file`` has a token in base64 and its rank on each line; every
    worker reads it. A null or empty text has no spans, repeated rows are returned
    each, texts are searched whole, other columns are ignored, and no rows give
    no rows.
    """
    span = struct(kind=T.StringType(), start=T.LongType(), end=T.LongType())
    schema = struct(doc_id=docs.schema["doc_id"].dataType, spans=T.ArrayType(span))
    least = min(shortest, 32)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch["text"]):
                rows, starts, ends = texts.words(_NO_KEY)
                long = np.zeros(len(texts), bool)
                long[rows[ends - starts >= least]] = True
                column = batch["text"].slice(row, len(texts))
                spans = [
                    [dict(zip(("kind", "start", "end"), s)) for s in secret_spans(text or "", has, vocabulary_file, shortest, ratio)]
                    for text, has in zip(column.to_pylist(), long)
                ]
                kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, len(texts)), pa.array(spans, kind)], schema.names)

    return map_batches(docs.select("doc_id", "text"), search, schema)
