"""Removal of passages that an earlier document holds as well, by a distributed suffix array.

A passage counts from ``LENGTH`` bytes on.  Sorting the suffix at every byte
would move each text dozens of times, so two things narrow the work without
losing a match.  Each window of ``LENGTH`` bytes is filed under its anchor, the
run of ``GRAM`` bytes in it with the smallest digest; equal windows have equal
anchors.  And a bitmap of anchors that occur more than once rules out windows
that cannot have an equal.  What is left is range-partitioned by the anchor's
leading bytes at sampled splitters, so equal windows meet in one bucket and
none have to be compared across buckets.  Buckets sort their suffixes by
multikey quicksort, eight bytes at a time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.tables import settled
from podium.llm.words import lanes, mixed, restored, slices, squeezed, text_bytes

LENGTH = 50
GRAM = 24
#: Places of the bitmap of repeated anchors; beyond some billion anchors it lets more windows through.
PLACES = 1 << 30
#: Ranges the bitmap is computed in.
RANGES = 128
#: An anchor found in this share of all slices is spread by its windows instead of its leading bytes.
HOT_SHARE = 0.2
#: Anchors drawn to place the splitters: four a bucket, within these bounds.
SAMPLE, LARGEST_SAMPLE = 20_000, 2_000_000
BUCKET_BYTES = 8 << 20
#: Text whose documents' spans are merged together.
GROUP_BYTES = 64 << 20
#: Spans a task gathers before it sends them on.
_SPANS = 1 << 20
_SLICE = 4 << 20
_PIECE = 1 << 19
_WINDOW = LENGTH - GRAM + 1
_PLACE_SHIFT = np.uint64(64 - (PLACES.bit_length() - 1))
_FACTORS = [np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def _blocks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same anchor: first window, number of windows, anchor position and anchor digest."""
    out = []
    for begin in range(0, max(len(data) - LENGTH + 1, 0), _PIECE - LENGTH + 1):
        eight = lanes(data[begin: begin + _PIECE])
        n = min(len(data) - begin, _PIECE) - GRAM + 1
        digest = eight[:n] * _FACTORS[0] + eight[8: n + 8] * _FACTORS[1]
        digest += eight[16: n + 16] * _FACTORS[2]
        digest = (digest ^ (digest >> np.uint64(31))) * _FACTORS[0]
        lowest = (digest & np.uint64(0xFFFFFFFFFF000000)) | np.arange(n, dtype=np.uint64)
        for step in (1, 2, 4, 8):
            lowest = np.minimum(lowest[:-step], lowest[step:])
        lowest = np.minimum(lowest[: n - _WINDOW + 1], lowest[_WINDOW - 16: n - 15])
        anchor = (lowest & np.uint64(0xFFFFFF)).astype(np.int64)
        at = np.arange(begin, begin + len(anchor))
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(np.clip(offsets, begin, begin + len(anchor))))
        fits = at + LENGTH <= offsets[text + 1]
        change = np.ones(len(anchor), bool)
        change[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
        first = np.flatnonzero(change & fits)
        counts = np.add.reduceat(fits, np.flatnonzero(change), dtype=np.int64)
        out.append((at[first], counts[counts > 0], anchor[first] + begin, digest[anchor[first]]))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)


def _place(digests: np.ndarray) -> np.ndarray:
    return mixed(digests) >> _PLACE_SHIFT


def _repeated_anchors(docs: DataFrame) -> tuple[list[bytes], np.ndarray]:
    """A bitmap of the places that anchors of two or more documents fall on, and the places found almost everywhere.

    The bitmap comes in compressed ranges: it is mostly zeros and goes to every task.
    """
    width = PLACES // RANGES

    def seen(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, most_bytes=_SLICE):
            data, offsets = text_bytes(rows.column("text"))
            first, _, _, digest = _blocks(data, offsets)
            text = np.searchsorted(offsets, first, "right") - 1
            pairs = np.unique((_place(digest) << np.uint64(24)) | text.astype(np.uint64)) >> np.uint64(24)
            places, times = np.unique(pairs.astype(np.int64), return_counts=True)
            places = 2 * places + (times > 1)
            cuts = np.searchsorted(places, 2 * width * np.arange(RANGES + 1))
            parts = [squeezed(np.diff(places[a:b], prepend=2 * width * k).astype(np.uint32))
                     for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(RANGES)), pa.array(parts, pa.binary())],
                                             names=["range", "places"])

    def joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((k.as_py(), part.as_py()) for batch in batches for k, part in zip(batch.column("range"), batch.column("places")))
        for k, parts in groupby(rows, key=itemgetter(0)):
            count, slices_ = np.zeros(width, np.uint32), 0
            for _, part in parts:
                places = np.cumsum(restored(part, np.uint32), dtype=np.uint32)
                count[places >> 1] += 1 + ((places & 1) << 24)
                slices_ += 1
            hot = np.flatnonzero((count & 0xFFFFFF) > max(HOT_SHARE * slices_, 8)) + k * width
            yield pa.RecordBatch.from_arrays(
                [pa.array([k]), pa.array([zlib.compress(np.packbits(count > 1, bitorder="little"), 1)], pa.binary()),
                 pa.array([hot])], names=["range", "bits", "hot"])

    parts = (docs.select("text").mapInArrow(seen, "range long, places binary").repartition(RANGES, "range")
             .sortWithinPartitions("range").mapInArrow(joined, "range long, bits binary, hot array<long>"))
    bits = [zlib.compress(bytes(width // 8), 1)] * RANGES
    hot = [np.zeros(0, np.int64)]
    for row in parts.toLocalIterator():
        bits[row["range"]] = bytes(row["bits"])
        hot.append(np.array(row["hot"], np.int64))
    return bits, np.sort(np.concatenate(hot))


def _splitters(docs: DataFrame, buckets: int) -> np.ndarray:
    """Leading bytes of anchors that cut a sample of documents into equal parts.

    The sample is drawn from the anchors of all partitions and holds a few for every bucket.
    """
    def leads(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            data, offsets = text_bytes(rows.column("text"))
            lead = lanes(data)[_blocks(data, offsets)[2]].byteswap()
            draw = mixed(lead ^ mixed(np.arange(len(lead), dtype=np.uint64)))
            some = slice(None, None, len(lead) // 200 + 1)
            yield pa.RecordBatch.from_arrays([pa.array(x[some].view(np.int64)) for x in (lead, draw)], names=["lead", "draw"])

    sample = docs.select("text").where(F.pmod(F.xxhash64("doc_id"), F.lit(50)) == 0).mapInArrow(leads, "lead long, draw long")
    size = min(max(SAMPLE, 4 * buckets), LARGEST_SAMPLE)
    leads_ = np.sort(np.array([row[0] for row in sample.orderBy("draw").limit(size).collect()], np.int64).view(np.uint64))
    return np.unique(leads_[np.linspace(0, len(leads_), buckets, endpoint=False).astype(int)[1:]]) if len(leads_) else leads_


def repeated_spans(docs: DataFrame, text_size: int) -> DataFrame:
    """``(doc_id, begin, end)``: where the bytes covered by windows that also start in a smaller ``doc_id`` lie.

    Takes ``docs(doc_id, text, version)``; the version tells apart different
    texts under one ``doc_id`` and is added to their bounds, shifted by 32 bits.
    One row a ``doc_id`` that has any spans, with their bounds in order; they
    neither touch nor overlap.  ``text_size`` is the bytes of all texts; it sets
    the number of buckets.
    """
    buckets = max(64, text_size // BUCKET_BYTES)
    groups = max(64, text_size // GROUP_BYTES)
    shared = docs.sparkSession.sparkContext.broadcast((*_repeated_anchors(docs), _splitters(docs, buckets)))

    def suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges, hot, splitters = shared.value
        bits = np.empty(PLACES // 8, np.uint8)
        for part, packed_bits in zip(np.split(bits, RANGES), ranges):
            part[:] = np.frombuffer(zlib.decompress(packed_bits), np.uint8)
        for rows in slices(batches, most_bytes=_SLICE):
            data, offsets = text_bytes(rows.column("text"))
            ids, version = (rows.column(name).to_numpy(zero_copy_only=False).astype(np.int64) for name in ("doc_id", "version"))
            first, count, anchor, digest = _blocks(data, offsets)
            place = _place(digest).astype(np.int64)
            kept = np.flatnonzero(bits[place >> 3] >> (place & 7).astype(np.uint8) & 1)
            first, count, anchor, place = (x[kept] for x in (first, count, anchor, place))
            often = np.isin(place, hot)
            eight = lanes(data)
            bucket = np.searchsorted(splitters, eight[anchor].byteswap(), "right")
            # windows of very common anchors go out one by one
            single = np.repeat(first[often], count[often]) + np.arange(count[often].sum()) - np.repeat(
                np.cumsum(count[often]) - count[often], count[often])
            first = np.concatenate([first[~often], single])
            count = np.concatenate([count[~often], np.ones(len(single), np.int64)])
            digest = _content(eight, first, first + count + LENGTH - 1)
            bucket = np.concatenate([bucket[~often], digest[len(bucket) - often.sum():] % np.uint64(buckets)]).astype(np.int64)
            text = np.searchsorted(offsets, first, "right") - 1
            doc = ids[text]
            # of equal blocks only those of the smallest document travel; the others are covered by it
            order = np.lexsort((doc, digest))
            new = np.ones(len(order), bool)
            new[1:] = digest[order][1:] != digest[order][:-1]
            least = doc[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
            copy = order[doc[order] > least]
            begin = first - offsets[text] + (version[text] << 32)
            yield _covered(_merged(doc[copy], begin[copy], begin[copy] + count[copy] + LENGTH - 1))
            order = order[doc[order] == least]
            order = order[np.lexsort((eight[first[order] + LENGTH // 2].byteswap(), bucket[order]))]
            cuts = np.append(np.flatnonzero(np.diff(bucket[order], prepend=-1)), len(order))
            for k in range(0, len(cuts) - 1, 64):
                yield _packed(bucket, doc, begin, count, data, first, order, cuts[k: k + 65])

    def matched(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        held, bucket = [], None
        for batch in batches:
            for row in batch.to_pylist():
                if row["bucket"] < 0:
                    yield restored(row["doc"], np.int64).reshape(3, -1)
                    continue
                if row["bucket"] != bucket and held:
                    yield _matches(held)
                    held = []
                bucket = row["bucket"]
                held.append(row)
        if held:
            yield _matches(held)

    def sorted_(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for spans in matched(batches):
            held.append(spans)
            size += spans.shape[1]
            if size > _SPANS:
                yield _grouped(held, groups)
                held, size = [], 0
        if size:
            yield _grouped(held, groups)

    packed = docs.where("doc_id is not null").select("doc_id", "text", "version").mapInArrow(
        suffixes, "bucket long, doc binary, begin binary, size binary, bytes binary")
    route = F.when(F.col("bucket") < 0, F.xxhash64("doc")).otherwise(F.col("bucket"))
    return (packed.repartition(route).sortWithinPartitions("bucket")
            .mapInArrow(sorted_, "part long, spans binary")
            .repartition("part").sortWithinPartitions("part")
            .mapInArrow(_by_document, "doc_id long, begin array<long>, end array<long>"))


def _merged(doc: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Spans by text and place, those that touch or overlap made one: rows of documents, begins and ends."""
    order = np.lexsort((begin, doc))
    doc, begin, end = doc[order], begin[order], end[order]
    new = np.ones(len(doc), bool)
    version = begin >> 32
    new[1:] = (doc[1:] != doc[:-1]) | (version[1:] != version[:-1])
    base = (np.cumsum(new) - version) << 32  # keeps the texts apart; each is shorter
    reach = np.maximum.accumulate(base + end)
    new[1:] |= (base + begin)[1:] > reach[:-1]
    opens = np.flatnonzero(new)
    last = np.append(opens[1:], len(doc))[: len(opens)] - 1
    return np.stack([doc[opens], begin[opens], (reach - base)[last]])


def _grouped(spans: list[np.ndarray], groups: int) -> pa.RecordBatch:
    """One row for each group of documents with their spans."""
    spans = _merged(*np.concatenate(spans, axis=1))
    group = (mixed(spans[0].view(np.uint64)) % np.uint64(groups)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    opens = np.flatnonzero(np.diff(group[order], prepend=-1))
    parts = [squeezed(spans[:, some].ravel()) for some in np.split(order, opens[1:])]
    return pa.RecordBatch.from_arrays([pa.array(group[order][opens]), pa.array(parts, pa.binary())], names=["part", "spans"])


def _by_document(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the spans of each document; rows come sorted by ``part``."""
    rows = ((row["part"], row["spans"]) for batch in batches for row in batch.to_pylist())
    for _, part in groupby(rows, key=itemgetter(0)):
        doc, begin, end = _merged(*np.concatenate([restored(spans, np.int64).reshape(3, -1) for _, spans in part], axis=1))
        opens = np.flatnonzero(np.diff(doc, prepend=doc[0] - 1))
        bounds = pa.array(np.append(opens, len(doc)), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[opens]), *(pa.ListArray.from_arrays(bounds, pa.array(x)) for x in (begin, end))],
            names=["doc_id", "begin", "end"])


def _content(eight: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Digests of spans of ``LENGTH`` bytes or more."""
    digest = (ends - starts).astype(np.uint64)
    for at in range(0, 2 * LENGTH, 8):
        digest = mixed(digest + eight[np.minimum(starts + at, ends - 8)])
    return digest


def _covered(spans: np.ndarray) -> pa.RecordBatch:
    """Spans known to be covered, as a row for the exchange."""
    some = spans.shape[1] > 0
    columns = [pa.array([-1][:some], pa.int64()), pa.array([squeezed(spans.ravel())][:some], pa.binary())]
    return pa.RecordBatch.from_arrays(columns + [pa.array([b""][:some], pa.binary())] * 3,
                                      names=["bucket", "doc", "begin", "size", "bytes"])


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of some spans, one span after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _packed(bucket, doc, begin, count, data, first, order, cuts) -> pa.RecordBatch:
    """One row a bucket with the blocks it gets."""
    columns = {name: [] for name in ("bucket", "doc", "begin", "size", "bytes")}
    for a, b in zip(cuts, cuts[1:]):
        some = order[a:b]
        columns["bucket"].append(int(bucket[some[0]]))
        columns["doc"].append(squeezed(doc[some]))
        columns["begin"].append(squeezed(begin[some]))
        columns["size"].append(squeezed(count[some].astype(np.uint8)))
        columns["bytes"].append(squeezed(data[_spread(first[some], count[some] + LENGTH - 1)]))
    types = [pa.int64()] + [pa.binary()] * 4
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(columns.values(), types)], names=list(columns))


def _matches(rows: list[dict]) -> np.ndarray:
    """Sort a bucket's suffixes and return what windows with an equal in a smaller document cover."""
    doc, begin, size, text = (np.concatenate([restored(row[name], kind) for row in rows]) for name, kind in (
        ("doc", np.int64), ("begin", np.int64), ("size", np.uint8), ("bytes", np.uint8)))
    size = size.astype(np.int64)
    eight = lanes(text)
    stored = np.cumsum(size + LENGTH - 1) - (size + LENGTH - 1)
    # Of equal blocks only one of the smallest document is sorted.  It covers those of other documents,
    # and what is found for it also holds for the document's own repeats.
    digest = _content(eight, stored, stored + size + LENGTH - 1)
    order = np.lexsort((doc, digest))
    new = np.ones(len(order), bool)
    new[1:] = digest[order][1:] != digest[order][:-1]
    sorted_one = np.empty(len(order), np.int64)
    sorted_one[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    copy, rest = np.flatnonzero(doc > doc[sorted_one]), np.sort(order[new])
    copies = np.stack([doc[copy], begin[copy], begin[copy] + size[copy] + LENGTH - 1])
    suffix = _spread(stored[rest], size[rest])
    owner = np.repeat(doc[rest], size[rest])
    order, group = multikey_sorted(eight, suffix)
    least = np.full(len(suffix), np.iinfo(np.int64).max)
    np.minimum.at(least, group, owner[order])
    hit = np.zeros(len(suffix), bool)
    hit[order] = owner[order] > least[group]
    first = np.zeros(len(doc), np.int64)
    first[rest] = np.cumsum(size[rest]) - size[rest]
    some = np.flatnonzero((doc == doc[sorted_one]) & (np.add.reduceat(hit, first[rest], dtype=np.int64) > 0)[
        np.searchsorted(rest, sorted_one)])
    doc, begin, size, first = doc[some], begin[some], size[some], first[sorted_one[some]]
    block = np.repeat(np.arange(len(doc)), size)
    start = _spread(begin, size)
    hit = np.flatnonzero(hit[_spread(first, size)])
    new = np.ones(len(hit), bool)
    new[1:] = (np.diff(hit) != 1) | (np.diff(block[hit]) != 0)
    opens = np.flatnonzero(new)
    last = hit[np.append(opens[1:], len(hit)) - 1] if len(hit) else hit
    found = np.stack([doc[block[hit[opens]]], start[hit[opens]], start[last] + LENGTH])
    return np.concatenate([copies, found], axis=1)


def multikey_sorted(eight: np.ndarray, suffix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that share ``LENGTH`` bytes with another one, sorted, and a number for each set of equals.

    The suffixes are sorted by their first eight bytes; only those that tie
    are sorted on by the next eight, within their tie.
    """
    order, group = np.arange(len(suffix)), np.zeros(len(suffix), np.int64)
    for at in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
        letters = eight[suffix[order] + at].byteswap()
        by = np.lexsort((letters, group)) if at else np.argsort(letters)
        order, group, letters = order[by], group[by], letters[by]
        differs = np.ones(len(order) + 1, bool)
        differs[1:-1] = (group[1:] != group[:-1]) | (letters[1:] != letters[:-1])
        tied = ~(differs[:-1] & differs[1:])
        group = np.cumsum(differs[:-1])[tied] - 1
        order = order[tied]
    return order, group


def _versions(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text, version)``: different texts under one ``doc_id`` are numbered from 0."""
    digest = F.xxhash64(F.coalesce("text", F.lit("")))
    docs = docs.select("doc_id", "text")
    keys = docs.where("doc_id is not null").select("doc_id", digest.alias("digest"))
    several = keys.groupBy("doc_id").agg(F.min("digest").alias("least"), F.max("digest").alias("most")).where("least < most")
    several = settled(several.select("doc_id"), "several-texts")
    if several.isEmpty():
        return docs.withColumn("version", F.lit(0).cast("long"))
    number = F.row_number().over(Window.partitionBy("doc_id").orderBy("digest")) - 1
    versions = settled(keys.join(several, "doc_id").distinct().withColumn("version", number.cast("long")), "versions")
    return docs.withColumn("digest", digest).join(versions, ["doc_id", "digest"], "left").select(
        "doc_id", "text", F.coalesce("version", F.lit(0)).cast("long").alias("version"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` per row of ``docs(doc_id, text)``.

    Removes each byte covered by a string of 50 bytes that also starts in a
    document with a smaller ``doc_id``, judged on the input.  ``kept`` holds the
    remaining bytes.  Null texts count as empty.  Rows without a ``doc_id`` are
    returned whole; rows under one ``doc_id`` are cut each by its own text, as
    neither has the smaller id.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    docs = _versions(docs)
    spans = settled(repeated_spans(docs, size), "spans")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, most_bytes=_SLICE):
            data, offsets = text_bytes(rows.column("text"))
            change = np.zeros(len(data) + 1, np.int64)
            version = rows.column("version").to_numpy()
            for name, way in (("begin", 1), ("end", -1)):
                lists = rows.column(name)
                owner = np.repeat(np.arange(len(rows)), lists.value_lengths().fill_null(0).to_numpy())
                at = lists.flatten().to_numpy() - (version[owner] << 32)
                own = (at >= 0) & (at < 1 << 32)
                np.add.at(change, np.minimum(at + offsets[owner], offsets[owner + 1])[own], way)
            gone = np.cumsum(change)[:-1] > 0
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            opens[offsets[:-1][np.diff(offsets) > 0]] |= gone[offsets[:-1][np.diff(offsets) > 0]]
            total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
            left = np.concatenate([[0], np.cumsum(total(~gone))])
            kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(left), pa.py_buffer(data[~gone])])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(offsets)), pa.array(total(gone)), pa.array(total(opens)),
                 kept.cast(pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.join(spans, "doc_id", "left").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
