"""Best-fit packing of documents into token sequences of one length.

Every task packs the documents of its partition as they come. It keeps a fixed
number of sequences open, in a bitset keyed by their free space, so that the
sequence a piece fits best is found without a search. When one more would be
open, the fullest closes. Memory doesn't depend on the partition's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from isobar.llm.storage import map_batches, struct
from isobar.llm.tokens import encoded


class OpenSequences:
    """The sequences that still take pieces. Bit ``f`` of ``spaces`` is set while one with ``f`` free tokens is open."""

    def __init__(self, length: int, most_open: int):
        self.length, self.most_open = length, most_open
        self.spaces, self.open, self.begun = 0, 0, 0
        self.by_space: list[list[int]] = [[] for _ in range(length + 1)]

    def _take(self, space: int) -> int:
        self.open -= 1
        number = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces &= ~(1 << space)
        return number

    def place(self, size: int) -> tuple[int, int]:
        """Number of the sequence that takes a piece of ``size`` tokens, and the piece's offset in it."""
        fitting = self.spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            number = self._take(space)
        else:
            space, number = self.length, self.begun
            self.begun += 1
        if left := space - size:
            self.by_space[left].append(number)
            self.spaces |= 1 << left
            self.open += 1
            if self.open > self.most_open:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
        return number, self.length - space


def pieces_of(n_tokens: int, length: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: itself if it fits, else full pieces behind a shorter first one."""
    first = n_tokens % length or length
    return [(0, first), *((start, length) for start in range(first, n_tokens, length))]


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    length: int = 2048,
    most_open: int = 1024,
    most_words: int = 600_000,
) -> DataFrame:
    """Pack the texts of ``docs`` (``doc_id``, ``text``) into sequences of at most ``length`` tokens.

    One row per piece: ``doc_id, piece, start, length, sequence_id, offset`` and
    ``ids``, its token ids as little-endian unsigned 32-bit integers. A document
    is its text's ids, then ``end_id``; only one longer than a sequence is cut.
    A null or empty text is the end id alone, repeated rows are packed each, and
    other columns are ignored. No rows give no rows. A worker keeps the ids of up to
    ``most_words`` words, at some 200 bytes each.
    """
    schema = struct(
        doc_id=docs.schema["doc_id"].dataType,
        piece=T.IntegerType(),
        start=T.LongType(),
        length=T.LongType(),
        sequence_id=T.LongType(),
        offset=T.LongType(),
        ids=T.BinaryType(),
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(length, most_open)
        first_number = TaskContext.get().partitionId() << 40
        for batch in batches:
            rows: list[tuple] = []
            size = 0

            def flush() -> pa.RecordBatch:
                at, *columns = zip(*rows)
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                arrays = [pa.array(c, kind) for c, kind in zip(columns, kinds)]
                return pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(at)), *arrays], schema.names)

            for row, ids in encoded(tokenizer, batch["text"], end_id, most_words):
                for piece, (start, n) in enumerate(pieces_of(len(ids), length)):
                    number, offset = sequences.place(n)
                    rows.append((row, piece, start, n, first_number + number, offset, ids[start : start + n].tobytes()))
                size += len(ids)
                if size > 1 << 22:
                    yield flush()
                    rows, size = [], 0
            if rows:
                yield flush()

    return map_batches(docs.select("doc_id", "text"), pack, schema)
