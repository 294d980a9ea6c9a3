"""What each filter of a chain removes, for every order the filters could run in.

Which filters a document fails is a bit mask.  For one mask, the outcome of all
orders is known: each order removes the document at its first failing filter.
These outcomes are written into one wide integer with a 64-bit field per order and
step.  Adding such integers, each times its number of documents, counts all steps
of all orders at once; a field holds more documents than a table can, so none
runs over into the next.

Documents are measured once.  Copies are found through a digest of the text and
the smallest id that has it, so the texts themselves are never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.tables import settled
from podium.llm.words import mixed, slices, split_words, sums

#: Filters by letter: few words, few distinct words, many capitals, symbols, copies of an earlier document.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
FEWEST_WORDS, DISTINCT_PERCENT, CAPITALS_PERCENT = 200, 50, 3

ORDERS = ["".join(order) for order in permutations(FILTERS)]
FIELD_BYTES = 8

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#$%&*|")] = True


def text_masks(texts: pa.Array) -> np.ndarray:
    """Which of the filters that look at a single text each text fails, as a bit mask."""
    words = split_words(texts)
    keys = mixed(words.digests) + words.owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    distinct = np.bincount(words.owner[np.unique(keys, return_index=True)[1]], minlength=len(words.counts))
    count = lambda found: sums(found, words.offsets)
    capitals = count((words.data >= ord("A")) & (words.data <= ord("Z")))
    characters = count((words.data & 0xC0) != 0x80)
    failed = [words.counts < FEWEST_WORDS, 100 * distinct < DISTINCT_PERCENT * words.counts,
              100 * capitals > CAPITALS_PERCENT * characters, count(_SYMBOL[words.data]) > 0]
    return sum(fails.astype(np.int32) << bit for bit, fails in enumerate(failed))


def _measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in slices(batches):
        texts = rows.column("text").cast(pa.large_binary()).fill_null(b"")
        digests = [hashlib.sha256(text.as_buffer()).digest() for text in texts]
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), rows.column("part"), pa.array(text_masks(rows.column("text")).astype(np.int32)),
             pa.array(digests, pa.binary())], names=["doc_id", "part", "mask", "digest"])


def failing_masks(docs: DataFrame) -> DataFrame:
    """``(doc_id, part, mask)``: all filters that each row of ``docs(doc_id, text, part)`` fails.

    Null texts count as empty.  A text fails the copy filter if a smaller ``doc_id``
    has an identical one, whether or not another filter removes that document.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    measured = settled(docs.select("doc_id", "text", F.coalesce("part", F.lit("")).alias("part")).mapInArrow(
        _measure, f"doc_id {kind}, part string, mask int, digest binary"), "measured")
    firsts = measured.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(0))
    return measured.join(firsts, ["doc_id", "digest"], "left").select(
        "doc_id", "part", F.col("mask").bitwiseOR(F.coalesce("first", F.lit(COPY))).alias("mask"))


@lru_cache(maxsize=None)
def packed_removals(mask: int) -> int:
    """One field per order and step, 1 where a document with this mask is removed."""
    total = 0
    for at, order in enumerate(ORDERS):
        for step, letter in enumerate(order):
            if mask >> FILTERS.index(letter) & 1:
                total |= 1 << 8 * FIELD_BYTES * (at * len(FILTERS) + step)
                break
    return total


def _unpacked(total: int) -> np.ndarray:
    """The fields of a packed total, one row per order and one column per step."""
    fields = len(ORDERS) * len(FILTERS)
    return np.frombuffer(total.to_bytes(FIELD_BYTES * fields, "little"), "<u8").astype(np.int64).reshape(len(ORDERS), -1)


def part_report(tally: pd.DataFrame) -> pd.DataFrame:
    """The report of one part from its rows ``(part, mask, good, toxic, docs)``."""
    def removals(rows: pd.DataFrame) -> np.ndarray:
        return _unpacked(sum(packed_removals(mask) * docs for mask, docs in zip(rows["mask"].tolist(), rows["docs"].tolist())))

    masks, docs = tally["mask"].to_numpy(), tally["docs"].to_numpy()
    removed = removals(tally)
    letters = np.array([[FILTERS.index(letter) for letter in order] for order in ORDERS])
    failing = np.array([docs[masks >> bit & 1 == 1].sum() for bit in range(len(FILTERS))])
    alone = np.array([docs[masks == 1 << bit].sum() for bit in range(len(FILTERS))])
    shapley = np.array([removed[letters == bit].sum() for bit in range(len(FILTERS))])
    flat = lambda values: values.ravel().astype(np.int64)
    return pd.DataFrame({
        "part": tally["part"].iloc[0], "filter_order": np.repeat(ORDERS, len(FILTERS)),
        "step": np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(ORDERS)),
        "kept": flat(docs.sum() - removed.cumsum(axis=1)), "removed": flat(removed),
        "redundant": flat(failing[letters] - removed), "unique_fails": flat(alone[letters]),
        "good_lost": flat(removals(tally[tally["good"]])), "toxic_lost": flat(removals(tally[tally["toxic"]])),
        "shapley": flat(shapley[letters]),
    })


def audit(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """Count, per part, filter order and step, what the step's filter removes and what it would remove anyway.

    Takes ``masks(doc_id, part, mask)`` and ``labels(doc_id, quality, toxic)``; a
    document labelled more than once has its highest labels.  ``kept`` documents
    remain after the step and ``removed`` ones go in it; ``redundant`` ones fail its
    filter but went before; ``unique_fails`` fail no other filter; ``good_lost`` and
    ``toxic_lost`` are removed ones labelled so; ``shapley`` is what the filter
    removes over all orders.  Without documents there are no rows.
    """
    marked = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    is_one = lambda name: F.coalesce(F.col(name) == 1, F.lit(False))
    tallies = masks.join(marked, "doc_id", "left").groupBy(
        "part", "mask", is_one("quality").alias("good"), is_one("toxic").alias("toxic")).agg(F.count("*").alias("docs"))
    return tallies.groupBy("part").applyInPandas(
        part_report, "part string, filter_order string, step int, kept long, removed long, redundant long, "
                     "unique_fails long, good_lost long, toxic_lost long, shapley long")
