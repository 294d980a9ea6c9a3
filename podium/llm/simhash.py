"""Near-duplicates by SimHash fingerprints and covering locality-sensitive hashing.

A text's fingerprint is the bitwise majority of the XXH64 digests of its word
shingles.  Two fingerprints are linked when they differ in at most ``radius``
bits.  Links are found without comparing everything: every bit position gets a
code of ``radius + 1`` bits, and each non-zero vector of that length makes a
table which keeps the positions whose code has an odd inner product with it.
For any ``radius`` positions some vector is orthogonal to all their codes, so a
pair within the radius agrees on all kept bits of at least one table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.components import components, local_roots
from podium.llm.tables import settled
from podium.llm.words import lanes, slices, split_words, text_bytes

_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    11400714785074694791, 14029467366897019727, 1609587929392839161,
    9650029242287828579, 2870177450012600261))  # the primes of XXH64
#: Fingerprints of one bucket that are compared pair by pair; larger buckets look up changed bits.
PAIRWISE = 64
#: Text fingerprinted at once; working arrays take some fifty times as much.
SLICE_BYTES = 1 << 19


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` per row of ``docs(doc_id, text)``; the fingerprint is a long of 64 bits.

    A-Z is lower-cased and white space between words counts as one space.  A
    text with fewer words than ``shingle`` has one shingle of all its words; a
    null text or one without words has fingerprint zero.  Repeated shingles
    count each time.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, most_bytes=SLICE_BYTES):
            prints = text_fingerprints(rows.column("text"), shingle)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(prints.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def text_fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    words = split_words(_single_spaced(texts), lower=True)
    counts = words.counts
    spans = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(spans)])
    owner = np.repeat(np.arange(len(counts)), spans)
    first = words.first[owner] + np.arange(bounds[-1]) - bounds[owner]
    last = np.minimum(first + shingle, words.first[owner + 1]) - 1
    digests = xxh64(words.data, words.starts[first], words.ends[last])
    out = np.zeros(len(counts), np.uint64)
    some = np.flatnonzero(spans)
    if len(some):
        majority = np.empty((len(some), 8), np.uint8)
        for k, byte in enumerate(digests.view(np.uint8).reshape(-1, 8).T):  # one at a time: bits take much room
            bits = np.unpackbits(byte[:, None], axis=1, bitorder="little")
            ones = np.add.reduceat(bits, bounds[some], axis=0, dtype=np.int32)
            majority[:, k] = np.packbits(2 * ones > spans[some][:, None], axis=1, bitorder="little")[:, 0]
        out[some] = majority.view("<u8").ravel()
    return out


def _single_spaced(texts: pa.Array) -> pa.Array:
    """The same words with exactly one space after each of them."""
    words = split_words(texts)
    keep = np.zeros(len(words.data) + 1, np.int64)
    np.add.at(keep, words.starts, 1)
    np.add.at(keep, words.ends, -1)
    inside = np.cumsum(keep)[:-1] > 0
    lengths = words.ends - words.starts + 1
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    data = np.full(offsets[-1], 32, np.uint8)
    spaces = np.zeros(offsets[-1], bool)
    spaces[offsets[1:] - 1] = True
    data[~spaces] = words.data[inside]
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets[words.first]), pa.py_buffer(data))


def xxh64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 42) -> np.ndarray:
    """XXH64 of many byte spans; spans of 32 bytes or more are left to the xxhash library."""
    lengths = ends - starts
    eight = lanes(data)
    out = np.uint64(seed) + _P5 + lengths.astype(np.uint64)
    at = starts.copy()
    for lane in range(3):
        some = np.flatnonzero(lengths >= 8 * (lane + 1))
        out[some] = _turned(out[some] ^ _turned(eight[at[some]] * _P2, 31) * _P1, 27) * _P1 + _P4
        at[some] += 8
    some = np.flatnonzero(lengths & 4)
    out[some] = _turned(out[some] ^ (eight[at[some]] & np.uint64(0xFFFFFFFF)) * _P1, 23) * _P2 + _P3
    at[some] += 4
    for left in range(3):
        some = np.flatnonzero((lengths & 3) > left)
        out[some] = _turned(out[some] ^ (eight[at[some]] & np.uint64(0xFF)) * _P5, 11) * _P1
        at[some] += 1
    out = (out ^ (out >> np.uint64(33))) * _P2
    out = (out ^ (out >> np.uint64(29))) * _P3
    out ^= out >> np.uint64(32)
    long = np.flatnonzero(lengths >= 32)
    view = memoryview(np.ascontiguousarray(data))
    digest = xxhash.xxh64_intdigest
    out[long] = np.fromiter((digest(view[s:e], seed) for s, e in zip(starts[long].tolist(), ends[long].tolist())),
                            np.uint64, len(long))
    return out


def _turned(values: np.ndarray, by: int) -> np.ndarray:
    return (values << np.uint64(by)) | (values >> np.uint64(64 - by))


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which at least one avoids any ``radius`` of the 64 positions."""
    codes = [1 + (position * 2654435761 >> 7) % (2 ** (radius + 1) - 1) for position in range(64)]
    return [sum(1 << position for position, code in enumerate(codes) if (code & vector).bit_count() % 2)
            for vector in range(1, 2 ** (radius + 1))]


def linked_fingerprints(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect all different fingerprints within ``radius`` bits of each other.

    ``prints`` has one column of different fingerprints.  Only links that join
    two groups are returned, never all pairs of a group; following the links
    reaches exactly what following all pairs would.
    """
    signed = [mask - (mask >> 63 << 64) for mask in covering_masks(radius)]
    keys = F.array(*[F.struct(F.lit(table).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("kept"))
                     for table, mask in enumerate(signed)])
    cast = (prints.select("fingerprint", F.explode(keys).alias("key"))
            .select(F.xxhash64("key.table", "key.kept").alias("bucket"), "fingerprint"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buckets, values in _whole_buckets(batches):
            a, b = _close_pairs(buckets, values, radius)
            nodes, index = np.unique(np.concatenate([values[a], values[b]]), return_inverse=True)
            roots = local_roots(len(nodes), index[: len(a)], index[len(a):])
            moved = roots != np.arange(len(nodes))
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes[moved].view(np.int64)), pa.array(nodes[roots[moved]].view(np.int64))], names=["a", "b"])

    return cast.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, "a long, b long")


def _whole_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Join sorted batches so that no bucket is cut."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        buckets, values = (batch.column(k).to_numpy() for k in (0, 1))
        if not len(buckets):
            continue
        cut = int(np.searchsorted(buckets, buckets[-1]))
        if cut or (held and held[-1][0][-1] != buckets[0]):
            held.append((buckets[:cut], values[:cut]))
            yield tuple(np.concatenate(part) for part in zip(*held))
            held = []
        held.append((buckets[cut:], values[cut:]))
    if held:
        yield tuple(np.concatenate(part) for part in zip(*held))


def _close_pairs(buckets: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs within the radius that share a bucket; ``buckets`` is sorted."""
    values = values.view(np.uint64)
    begins = np.flatnonzero(np.concatenate([[True], buckets[1:] != buckets[:-1]]))
    sizes = np.diff(np.append(begins, len(buckets)))
    small = np.repeat(sizes <= PAIRWISE, sizes)
    found = []
    for lag in range(1, min(PAIRWISE, int(sizes.max()))):
        a = np.flatnonzero((buckets[lag:] == buckets[:-lag]) & small[lag:])
        if not len(a):
            break
        a = a[np.bitwise_count(values[a] ^ values[a + lag]) <= radius]
        found.append((a, a + lag))
    flips = [np.uint64(sum(1 << p for p in bits)) for n in range(1, radius + 1) for bits in combinations(range(64), n)]
    for begin, size in zip(begins[sizes > PAIRWISE], sizes[sizes > PAIRWISE]):
        order = np.argsort(values[begin: begin + size])
        group = values[begin: begin + size][order]
        varying = np.bitwise_or.reduce(group) ^ np.bitwise_and.reduce(group)
        for flip in flips:
            if flip & ~varying:
                continue
            at = np.minimum(np.searchsorted(group, group ^ flip), size - 1)
            hit = np.flatnonzero(group[at] == group ^ flip)
            found.append((begin + order[hit], begin + order[at[hit]]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` that links of at most
    ``radius`` bits reach, the row's own included.  Equal texts share a
    fingerprint and are never compared with each other.  Rows without a
    ``doc_id`` take part and get the id of their group, null if it has none.
    Other columns are ignored; an empty table gives an empty result.
    """
    prints = settled(fingerprints(docs, shingle), "fingerprints")
    different = settled(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("low")), "different")
    roots = components(linked_fingerprints(different.select("fingerprint"), radius))
    grouped = (different.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .withColumn("root", F.coalesce("root", "fingerprint")))
    grouped = settled(grouped, "grouped")
    lowest = settled(grouped.groupBy("root").agg(F.min("low").alias("component_id")), "lowest")
    named = settled(grouped.join(lowest, "root").select("fingerprint", "component_id"), "named")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one document of every group, the one with the smallest ``doc_id``.

    Of rows that share a ``doc_id`` one stays.  Rows without a ``doc_id`` all
    stay, as none of them can be named as a copy.
    """
    groups = near_duplicate_groups(docs, shingle, radius)
    named = groups.groupBy("doc_id").agg(F.min("component_id").alias("component_id"), F.count("*").alias("n"))
    marked = settled(named.where("doc_id <> component_id or n > 1"), "copies")
    single = docs.join(marked.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    repeated = marked.where("doc_id = component_id").select("doc_id")
    return single.union(docs.join(repeated, "doc_id").select(docs.columns).dropDuplicates(["doc_id"]))


def hex_digits(fingerprint: str) -> F.Column:
    """A fingerprint column as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))
