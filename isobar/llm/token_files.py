"""Token ids of a corpus as compact binary blocks in document order.

A block holds some whole documents. Its ids are replaced by their frequency
rank inside the block, the most frequent id first, and each rank takes one to
four bytes. The lengths stand apart from the values: one control byte has the
lengths of four ranks, two bits each, lowest first. A reader looks the control
bytes up in a table and decodes a whole block at once.

Blocks are rows of Parquet files. Spark's own committer writes them, so a task
that is lost and repeated leaves neither gaps nor second copies. Every block
carries its ranking and can be read without any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar.llm.storage import map_batches, struct
from isobar.llm.tokens import encoded

#: For each control byte, the byte counts of its four values.
_LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + 1
_MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def encode_values(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit ``values``."""
    values = np.ascontiguousarray(values, "<u4")
    codes = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    data = values.view(np.uint8).reshape(-1, 4)[np.arange(4) <= codes[:, None]]
    four = np.zeros((len(values) + 3) // 4 * 4, np.uint8)
    four[: len(codes)] = codes
    four = four.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)
    return np.bitwise_or.reduce(four, axis=1).astype(np.uint8).tobytes(), data.tobytes()


def decode_values(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` values that ``encode_values`` wrote."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    ends = np.cumsum(lengths, dtype=np.int64)
    padded = np.frombuffer(data + b"\0\0\0\0", np.uint8)
    words = np.ndarray((len(padded) - 3,), "<u4", padded, strides=(1,))
    return words[ends - lengths] & _MASKS[lengths]


def _block(doc_ids: list, documents: list[np.ndarray]) -> tuple:
    ids = np.concatenate(documents)
    counts = np.bincount(ids)
    ranking = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].astype("<u4")
    rank = np.zeros(len(counts), np.uint32)
    rank[ranking] = np.arange(len(ranking))
    return doc_ids, [len(d) for d in documents], ranking.tobytes(), *encode_values(rank[ids])


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    block_tokens: int = 1 << 22,
    most_words: int = 1_600_000,
) -> None:
    """Encode the texts of ``docs`` (``doc_id``, ``text``) and write them to ``path`` in ascending ``doc_id`` order.

    Shards ascend by their number and blocks by their place in the shard.
    ``end_id`` follows each document's ids; a null or empty text is that id
    alone. Repeated rows are written each, other columns are ignored, and no
    rows leave an empty table. A block closes at ``block_tokens``.
    A worker keeps the ids of up to ``most_words`` words, at some 200 bytes each.
    """
    key = docs.schema["doc_id"].dataType
    schema = struct(
        shard=T.IntegerType(),
        shard_start=T.LongType(),
        n_tokens=T.LongType(),
        doc_ids=T.ArrayType(key),
        lengths=T.ArrayType(T.LongType()),
        ranking=T.BinaryType(),
        control=T.BinaryType(),
        data=T.BinaryType(),
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, done, held = 0, 0, 0
        doc_ids: list = []
        documents: list[np.ndarray] = []
        kinds = None

        def block() -> pa.RecordBatch:
            values = (shard, done, held, *_block(doc_ids, documents))
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], schema.names)

        for batch in batches:
            shard = batch["shard"][0].as_py() if len(batch) else shard
            listed = pa.list_(batch.schema.field("doc_id").type)
            kinds = (pa.int32(), pa.int64(), pa.int64(), listed, pa.list_(pa.int64()), *[pa.binary()] * 3)
            keys = batch["doc_id"].to_pylist()
            for row, ids in encoded(tokenizer, batch["text"], end_id, most_words):
                doc_ids.append(keys[row])
                documents.append(ids)
                held += len(ids)
                if held >= block_tokens:
                    yield block()
                    done, held, doc_ids, documents = done + held, 0, [], []
        if documents:
            yield block()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered = ordered.withColumn("shard", F.spark_partition_id())
    map_batches(ordered, encode, schema).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it in the whole corpus;
    ``ids`` are little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(path)
    # One row a shard, so as many as there are write tasks.
    totals = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    key = blocks.schema["doc_ids"].dataType.elementType
    schema = struct(
        doc_id=key,
        start=T.LongType(),
        n_tokens=T.LongType(),
        ids=T.BinaryType(),
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                part = {name: batch[name][row] for name in batch.schema.names}
                lengths = part["lengths"].values.to_numpy()
                ranks = decode_values(part["control"].as_py(), part["data"].as_py(), int(lengths.sum()))
                ids = np.frombuffer(part["ranking"].as_py(), "<u4")[ranks].tobytes()
                ends = np.cumsum(lengths)
                starts = ends - lengths
                texts = pa.array([ids[4 * a : 4 * b] for a, b in zip(starts, ends)], pa.binary())
                starts = pa.array(starts + part["base"].as_py() + part["shard_start"].as_py())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_ids"].values, starts, pa.array(lengths), texts], schema.names
                )

    return map_batches(blocks.join(bases, "shard").drop("shard", "n_tokens"), decode, schema)
