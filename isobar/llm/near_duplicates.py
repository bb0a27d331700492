"""Groups of documents whose word shingles overlap: an exact Jaccard join.

Two sets that nearly agree differ in few shingles. If the range of hash values
is cut into more slices than the shingles in which two linked sets can differ,
some slice holds the same shingles in both. Documents that agree in a slice
meet with their sketches: a sketch has one bit for every few shingles, and two
sets differ in at least as many shingles as their sketches do in bits. Where
that still allows a link, directly or through others, the documents form a
block, and no link leads out of a block.

Inside a block, similar documents form small groups, each stored as the union
of its members' shingles. A document's overlap with that union is a bound on
its overlap with every member; only where the bound allows a link is the group
opened and compared member by member. Groups too large for one task are cut
into parts, and every two parts meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar.llm.components import connected_components
from isobar.llm.storage import map_batches, stored, struct
from isobar.llm.words import LOWER, U64, Texts, hash_runs, hash_spans, mix, slices

#: Slices beyond those that can differ, so that some equal slice also holds a shingle: some, and a share of the size.
_SPARE = 2
_SPARE_PERCENT = 3
_GROUP = 32


def shingle_sets(texts: Texts, n: int) -> list[np.ndarray]:
    """Each row's distinct ``n``-word shingles as sorted hashes.

    ASCII letters count in lower case. A row with fewer words has all of them
    as one shingle, and a row without words has none.
    """
    rows, starts, ends = texts.words()
    words = hash_spans(texts.data, starts, ends, LOWER)
    runs, first = hash_runs(words, rows, n)
    bounds = np.searchsorted(rows[first], np.arange(len(texts) + 1))
    of_words = np.searchsorted(rows, np.arange(len(texts) + 1))
    sets = []
    for k in range(len(texts)):
        found = runs[bounds[k] : bounds[k + 1]]
        if not len(found) and (short := of_words[k + 1] - of_words[k]):
            at = slice(of_words[k], of_words[k + 1])
            found, _ = hash_runs(words[at], rows[at], short)
        sets.append(np.unique(found))
    return sets


@cache
def _size_classes(percent: int) -> np.ndarray:
    # The smallest size of each class; linked sets lie in one class or in two neighbouring ones.
    sizes = [1]
    while sizes[-1] < 1 << 40:
        sizes.append(sizes[-1] * 100 // percent + 1)
    return np.array(sizes)


def slice_keys(tokens: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the set's slices; two sets with a Jaccard similarity of ``percent`` or more share one."""
    classes, keys = _size_classes(percent), []
    own = int(np.searchsorted(classes, len(tokens), side="right")) - 1
    sums = np.concatenate([np.zeros(1, U64), np.cumsum(mix(tokens), dtype=U64)])
    for larger in (own, own + 1):
        largest = int(classes[larger + 1]) - 1
        spare = _SPARE + largest * _SPARE_PERCENT // 100
        count = 2 * largest * (100 - percent) // (100 + percent) + 1 + spare
        edges = np.arange(1, count, dtype=U64) * U64((1 << 64) // count)
        edges = np.concatenate([[0], np.searchsorted(tokens, edges), [len(tokens)]])
        names = mix(np.arange(count, dtype=U64) + U64(larger << 40))
        made = mix(sums[edges[1:]] - sums[edges[:-1]] + names)
        filled = edges[1:] > edges[:-1]
        # Empty slices are equal in unrelated sets; they are needed only where more are empty than spare.
        keys.append(made[filled] if count - filled.sum() <= spare else made)
    return np.concatenate(keys)


def parity_sketch(tokens: np.ndarray) -> np.ndarray:
    """Bits that say whether an odd number of the set's hashes falls on them, as 64-bit words; at least two a hash."""
    size = max(64, 1 << (2 * len(tokens) - 1).bit_length())
    odd = np.bincount((tokens & U64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(U64)


def possible_links(sketches: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each set the index of one that stands for all it may be linked with, as far as the sketches tell."""
    # A sketch of half the size is the two halves of the larger one, laid over each other.
    least = min(map(len, sketches))
    bits = np.array([np.bitwise_xor.reduce(s.reshape(-1, least)) for s in sketches])
    root = np.arange(len(sketches))
    for i in range(len(sketches) - 1):
        others = i + 1 + np.flatnonzero(root[i + 1 :] != root[i])
        differing = np.bitwise_count(bits[others] ^ bits[i]).sum(1, dtype=np.int64)
        near = others[differing * (100 + percent) <= (sizes[others] + sizes[i]) * (100 - percent)]
        if len(near):
            root[np.isin(root, root[near])] = root[i]
    return root


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the index of one that stands for all it is linked with, directly or through others."""
    root = np.arange(len(sets))
    order = np.argsort(np.array([s[0] for s in sets]), kind="stable")
    sizes = np.array([len(s) for s in sets])
    for k in range(0, len(sets), _GROUP):
        members = order[k : k + _GROUP]
        union = np.unique(np.concatenate([sets[i] for i in members]))
        asking = order[k:]
        if (root[members] == root[members[0]]).all():
            asking = asking[root[asking] != root[members[0]]]
        own, group = sizes[asking], sizes[members]
        asking = asking[(own * 100 >= percent * group.min()) & (own * percent <= 100 * group.max())]
        for part in range(0, len(asking), 512):
            some = asking[part : part + 512]
            tokens = np.concatenate([sets[i] for i in some])
            ends = np.cumsum(sizes[some])
            place = np.minimum(np.searchsorted(union, tokens), len(union) - 1)
            shared = union[place] == tokens
            bound = np.add.reduceat(shared, ends - sizes[some], dtype=np.int64)
            opened = np.flatnonzero(bound * 100 >= percent * sizes[some])
            if not len(opened):
                continue
            has = np.zeros((len(union), len(members)), np.float32)
            for column, i in enumerate(members):
                has[np.searchsorted(union, sets[i]), column] = 1
            for row in opened:
                own = slice(ends[row] - sizes[some[row]], ends[row])
                common = has[place[own][shared[own]]].sum(0)
                linked = common * 100 >= percent * (sizes[some[row]] + group - common)
                joined = np.unique(root[np.append(members[linked], some[row])])
                if len(joined) > 1:
                    root[np.isin(root, joined)] = joined[0]
    return root


def _links(found: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*found) if found else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _meetings(members: DataFrame, most: int) -> DataFrame:
    """``members`` (``group``, ``set``, ``weight``, ...) once for each ``meeting`` they attend.

    Any two members of a group meet, and a meeting weighs about twice ``most`` at the most.
    """
    totals = members.groupBy("group").agg(F.ceil(F.sum("weight") / most).cast("int").alias("parts"))
    members = members.join(totals, "group").withColumn("part", F.pmod(F.xxhash64("set"), F.col("parts")).cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    meeting = F.xxhash64("group", F.least("part", "other"), F.greatest("part", "other"))
    return members.withColumn("meeting", meeting).drop("group", "weight", "parts", "part", "other")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, part_shingles: int = 250_000) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked when the Jaccard similarity of their sets of
    ``words``-word shingles is at least ``percent`` hundredths;
    ``component_id`` is the smallest ``doc_id`` that links reach. A null or
    blank text has no shingles and is linked with nothing. Repeated rows are
    returned each. Other columns are ignored, and no rows give no rows.
    """
    key = docs.schema["doc_id"].dataType
    docs = docs.select("doc_id", "text")
    link_schema = struct(a=T.LongType(), b=T.LongType())

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # exact copies need no second set of keys; forgetting some does no harm
        for batch in batches:
            for row, texts in slices(batch["text"]):
                sets = shingle_sets(texts, words)
                names, keys, sketches = [], [], []
                for s in sets:
                    names.append(int((mix(s).sum(dtype=U64) + U64(len(s))).view(np.int64)) if len(s) else None)
                    new = len(s) and names[-1] not in seen
                    keys.append(slice_keys(s, percent).view(np.int64) if new else None)
                    sketches.append(parity_sketch(s).tobytes() if new else None)
                    seen.add(names[-1])
                if len(seen) > 1_000_000:
                    seen.clear()
                columns = [pa.array(names, pa.int64()), pa.array([len(s) for s in sets], pa.int64())]
                columns += [pa.array(keys, pa.list_(pa.int64())), pa.array(sketches, pa.binary())]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, len(texts)), *columns], schema.names)

    schema = struct(
        doc_id=key,
        set=T.LongType(),
        n_shingles=T.LongType(),
        keys=T.ArrayType(T.LongType()),
        sketch=T.BinaryType(),
    )
    described = stored(map_batches(docs, describe, schema), "near-duplicates")

    # All sets that share a key meet in the group of the smallest of them.
    keyed = described.select("set", F.explode("keys").alias("key"))
    sharing = Window.partitionBy("key")
    keyed = keyed.select("set", F.min("set").over(sharing).alias("group"), F.max("set").over(sharing).alias("last"))
    grouped = keyed.where("group <> last").select("group", "set").distinct()
    sketched = described.where("sketch is not null").select("set", "n_shingles", "sketch")
    weighed = grouped.join(sketched.select("set", (F.col("n_shingles") + 64).alias("weight"), "n_shingles", "sketch"), "set")

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found: list[tuple[int, int]] = []
        for _, met in groupby(rows, key=itemgetter(0)):
            _, names, sizes, sketches = zip(*met)
            root = possible_links([np.frombuffer(s, U64) for s in sketches], np.array(sizes), percent)
            found += [(names[i], names[r]) for i, r in enumerate(root) if i != r]
        yield _links(found)

    met = _meetings(weighed, 4 * part_shingles).select("meeting", "set", "n_shingles", "sketch")
    pairs = map_batches(met.repartition("meeting").sortWithinPartitions("meeting"), sift, link_schema)
    block_of = connected_components(pairs)
    blocks = block_of.union(block_of.select("root", "root").distinct()).toDF("set", "group")
    sets = described.where("n_shingles > 0").groupBy("set").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("weight")
    )
    meetings = _meetings(sets.join(blocks, "set"), part_shingles).select("doc_id", "meeting")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple[int, np.ndarray]]:
            for batch in batches:
                numbers = batch["meeting"].to_pylist()
                for row, texts in slices(batch["text"]):
                    yield from zip(numbers[row:], shingle_sets(texts, words))

        found: list[tuple[int, int]] = []
        for _, met in groupby(rows(), key=lambda r: r[0]):
            sets = [s for _, s in met if len(s)]
            if len(sets) > 1:
                names = [int((mix(s).sum(dtype=U64) + U64(len(s))).view(np.int64)) for s in sets]
                root = link_sets(sets, percent)
                found += [(names[i], names[r]) for i, r in enumerate(root) if i != r]
        yield _links(found)

    texts = docs.join(meetings, "doc_id").repartition("meeting").sortWithinPartitions("meeting")
    links = map_batches(texts.select("meeting", "text"), compare, link_schema)
    roots = connected_components(links).toDF("set", "root")
    rooted = sets.join(roots, "set", "left").withColumn("root", F.coalesce("root", "set"))
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    labels = rooted.join(smallest, "root").select("set", "component_id")
    return described.join(labels, "set", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
