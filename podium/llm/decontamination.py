"""Benchmark decontamination: short test items found inside long documents.

An item is in a document if the document holds most of its shingles.  A document
that does can lack only a few, so it holds one of the item's least shingles under
any fixed order, provided there are more of them than it may lack.  Items are
partitioned by that number: the MinHash sketch of a short item is its one or two
least shingles, that of a long one has more.  The order puts shingles that few
documents hold before common ones and is random among the rest.  Documents that
hold a shingle of an item's sketch are verified by the share of the item's shingles
they contain.  No item is too short for this, and no pair is left to chance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.tables import settled
from podium.llm.words import Words, mixed, slices, split_words

SHINGLE = 5
CONTAINED = 0.8
#: Shingles of documents are first looked up in a filter of the items' shingles, of so many bits at most.
FILTER_BITS = 1 << 27


def _runs(words: Words, lengths: range) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length, the first words and digests of all runs of so many words; the digests differ between lengths."""
    for length in lengths:
        at, digests = words.shingles(length)
        yield length, at, digests if length == SHINGLE else mixed(digests + np.uint64(length))


def _item_rows(batches: Iterable[pa.RecordBatch], least_words: int) -> Iterator[pa.RecordBatch]:
    """The different shingles of every item; one of fewer than five words is a single shingle."""
    for rows in slices(batches):
        words = split_words(rows.column("text"), lower=True)
        for length, at, digests in _runs(words, range(least_words, SHINGLE + 1)):
            owner = words.owner[at]
            own = words.counts[owner] >= SHINGLE if length == SHINGLE else words.counts[owner] == length
            owner, digests = owner[own], digests[own]
            bounds = np.searchsorted(owner, np.arange(len(rows) + 1))
            full = np.flatnonzero(np.diff(bounds))
            if len(full):
                different = [np.unique(digests[bounds[k]: bounds[k + 1]]).view(np.int64) for k in full]
                yield pa.RecordBatch.from_arrays([rows.column("item_id").take(pa.array(full)), pa.array(different)],
                                                 names=["item_id", "shingles"])


def _shingle_filter(items: DataFrame) -> np.ndarray:
    """A bitmap of the items' shingles; its size is fixed, so it can go to every task."""
    bits = min(FILTER_BITS, 1 << max(16, (4096 * items.agg(F.sum(F.size("shingles"))).first()[0]).bit_length()))
    table = np.zeros(bits // 8, np.uint8)
    rows = (items.select(F.explode("shingles").alias("shingle"))
            .select(F.pmod("shingle", F.lit(bits)).cast("int").alias("place")).groupBy(F.floor(F.col("place") / 8).alias("byte"))
            .agg(F.bit_or(F.expr("shiftleft(1, place % 8)")).alias("bits")))
    for row in rows.toLocalIterator():
        table[row["byte"]] = row["bits"]
    return table


def _sketches(items: DataFrame, spread: DataFrame, contained: float) -> DataFrame:
    """``(item, shingle)``: the least shingles of every item, one more than a document may lack.

    ``spread(shingle, n)`` says how many documents hold a shingle.
    """
    size = F.size("shingles")
    parts = items.select("item", (size - F.ceil(size * F.lit(contained) - 1e-9) + 1).cast("int").alias("least"),
                         F.explode("shingles").alias("shingle"))
    order = F.struct(F.log2(F.coalesce("n", F.lit(0)) + 1).cast("int").alias("common"), F.xxhash64("shingle").alias("hash"), "shingle")
    ranked = parts.join(spread, "shingle", "left").groupBy("least", "item").agg(F.sort_array(F.collect_list(order)).alias("ranked"))
    return ranked.select("item", F.explode(F.slice("ranked", F.lit(1), F.col("least"))).alias("key")).select("item", "key.shingle")


def leaked_items(docs: DataFrame, items: DataFrame, contained: float = CONTAINED, least_words: int = SHINGLE) -> DataFrame:
    """``(doc_id, item_id, containment)`` for each item of ``items(item_id, text)`` found in ``docs(doc_id, text)``.

    An item is found in a document that holds at least ``contained`` of its
    different five-word shingles, A-Z and a-z being the same.  Items of fewer
    than ``least_words`` words are left out, by default those of less than five,
    which occur by chance; with a smaller number, items of up to four words are
    found where all their words stand in a row.  Null items are never found.
    Repeated rows give one pair.  Other columns are ignored.
    """
    spark = docs.sparkSession
    kind, item_kind = (df.schema[name].dataType.simpleString() for df, name in ((docs, "doc_id"), (items, "item_id")))
    lengths = range(max(least_words, 1), SHINGLE + 1)
    items = settled(items.select("item_id", "text").mapInArrow(
        lambda batches: _item_rows(batches, lengths.start), f"item_id {item_kind}, shingles array<long>").withColumn("item", F.monotonically_increasing_id()), "items")
    if items.isEmpty():
        return spark.createDataFrame([], f"doc_id {kind}, item_id {item_kind}, containment double")
    known = spark.sparkContext.broadcast(_shingle_filter(items))

    def shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The different shingles that documents share with items, for documents that share any."""
        bits = known.value
        for rows in slices(batches):
            words = split_words(rows.column("text"), lower=True)
            found = []
            for _, at, digests in _runs(words, lengths):
                place = digests & np.uint64(8 * len(bits) - 1)
                hits = np.flatnonzero(bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1)
                found.append((words.owner[at[hits]], digests[hits]))
            owner, digests = (np.concatenate(part) for part in zip(*found))
            order = np.argsort(owner, kind="stable")
            owner, digests = owner[order], digests[order]
            bounds = np.searchsorted(owner, np.arange(len(rows) + 1))
            found = np.flatnonzero(np.diff(bounds))
            if len(found):
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(found)),
                     pa.array([np.unique(digests[bounds[k]: bounds[k + 1]]).view(np.int64) for k in found])],
                    names=["doc_id", "shingles"])

    suspects = settled(docs.select("doc_id", "text").mapInArrow(shared, f"doc_id {kind}, shingles array<long>")
                       .withColumn("doc", F.monotonically_increasing_id()), "suspects")
    held = suspects.select("doc", F.explode("shingles").alias("shingle"))
    wanted = items.select("item", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    spread = settled(held.groupBy("shingle").agg(F.count("*").alias("n")), "spread")
    keys = settled(_sketches(items, spread, contained), "sketches")
    met = settled(held.join(keys, "shingle").select("doc", "item").distinct(), "met")
    found = (met.join(wanted, "item").join(held, ["doc", "shingle"]).groupBy("doc", "item", "size")
             .agg((F.count("*") / F.col("size")).alias("containment")).where(F.col("containment") >= contained))
    return (found.join(suspects.select("doc", "doc_id"), "doc").join(items.select("item", "item_id"), "item")
            .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment")))
