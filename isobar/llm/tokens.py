"""Token ids of whole texts from a tokenizer file, with the ids of words seen before kept.

A tokenizer treats the text on both sides of a single blank between two other
characters apart from each other, so a text's ids are those of its words, each
taken with the blank before it, one after another.

Arrow parts the texts of a batch and numbers their different words, so Python
handles each different word once a batch. Words never met before are encoded
many at a time, with a character between them that the tokenizer joins with
no other.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space for tokenizers.
_BLANK = r"\t-\r \x{85}\p{Z}"
#: Stands between words.
_BREAK = "\0"
#: Words that a break keeps apart: a blank, then none.
_LONE_WORD = rf"^[ \n][^{_BLANK}]+$"


def _parted(texts: pa.Array) -> pa.Array:
    """The texts with a break before each space or line end that has no other blank beside it."""
    for blank in " \n":
        texts = pc.replace_substring(texts, blank, _BREAK + blank)
    # A run of blanks is encoded as a whole.
    texts = pc.replace_substring_regex(texts, rf"([{_BLANK}])\x00", r"\1")
    return pc.replace_substring_regex(texts, rf"\x00([ \n](?:[{_BLANK}]|$))", r"\1")


class WordEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids.

    Works for tokenizers that split at white space before they merge, as
    byte-level ones do. ``most_words`` bounds the kept words; when it is
    reached they are forgotten, which changes the speed alone.
    """

    def __init__(self, path: str, most_words: int = 800_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        if hasattr(self.tokenizer.model, "_resize_cache"):
            self.tokenizer.model._resize_cache(0)
        self.most_words = most_words
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        # The ids of a break as a word of its own; none if its last token could be part of another.
        found = self.tokenizer.encode(" " + _BREAK, add_special_tokens=False)
        alone = found.ids and sum(found.tokens[-1] in token for token in self.tokenizer.get_vocab()) == 1
        self.break_ids = found.ids if alone else []

    def encode(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """The ids of each text; null has none."""
        column = pa.array(texts, pa.large_string()) if isinstance(texts, list) else texts.cast(pa.large_string())
        texts = pc.fill_null(column, "")
        broken = pc.match_substring(texts, _BREAK)
        split = pc.split_pattern(_parted(pc.if_else(broken, "", texts)), _BREAK)
        words = split.flatten().dictionary_encode()
        ids = pa.array(self._ids_of(words.dictionary), pa.large_binary()).take(words.indices)
        _, ends, data = ids.buffers()
        ends = np.frombuffer(ends, np.int64)[split.offsets.to_numpy()].tolist()
        data = memoryview(data or b"")
        found = [bytes(data[a:b]) for a, b in pairwise(ends)]
        for k in np.flatnonzero(broken):
            found[k] = self._encoded([texts[k].as_py()])[0]
        return found

    def _ids_of(self, words: pa.Array) -> list[bytes]:
        """The ids of different words."""
        if len(self.known) > self.most_words // 2:
            self.known, self.older = {}, self.known
        names = words.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.known.get, names))
        missing = [k for k, ids in enumerate(found) if ids is None]
        for k in missing:
            found[k] = self.older.get(names[k])
        new = np.array([k for k in missing if found[k] is None], np.int64)
        lone = pc.match_substring_regex(words.take(pa.array(new)), _LONE_WORD).to_numpy(zero_copy_only=False)
        for rows, learn in ((new[lone], self._encoded_together), (new[~lone], self._encoded)):
            for start in range(0, len(rows), 10_000):
                part = rows[start : start + 10_000].tolist()
                for k, ids in zip(part, learn([names[k] for k in part])):
                    found[k] = ids
        self.known.update((names[k], found[k]) for k in missing)
        return found

    def _encoded(self, texts: list[str]) -> list[bytes]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in encodings]

    def _encoded_together(self, words: list[str]) -> list[bytes]:
        """What ``_encoded`` gives for words that a break keeps apart, with fewer calls."""
        if not self.break_ids:
            return self._encoded(words)
        texts = [f" {_BREAK}".join([*words[k : k + 100], ""]) for k in range(0, len(words), 100)]
        data = b"".join(self._encoded(texts))
        starts = (4 * np.flatnonzero(np.frombuffer(data, "<u4") == self.break_ids[-1]) + 4).tolist()
        if len(starts) != len(words):  # the break's id also stands for unknown characters
            return self._encoded(words)
        return [data[a : b - 4 * len(self.break_ids)] for a, b in pairwise([0, *starts])]


@cache
def word_encoder(path: str, most_words: int) -> WordEncoder:
    """The encoder of one tokenizer file, shared by the tasks that a worker process runs in turn."""
    return WordEncoder(path, most_words)


def encoded(
    path: str, column: pa.Array, end_id: int, most_words: int, most: int = 1 << 22
) -> Iterator[tuple[int, np.ndarray]]:
    """Row index and ids of each text of ``column``, ``end_id`` behind them; about ``most`` characters at a time."""
    encoder, end, row = word_encoder(path, most_words), np.array([end_id], "<u4").tobytes(), 0
    size = np.cumsum(pc.fill_null(pc.utf8_length(column), 0).to_numpy(zero_copy_only=False))
    while row < len(column):
        before = size[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(size, before + most, side="right")))
        for ids in encoder.encode(column[row:stop]):
            yield row, np.frombuffer(ids + end, "<u4")
            row += 1
