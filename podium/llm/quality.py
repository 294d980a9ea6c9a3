"""Text quality by regularised quadratic discriminant analysis.

Every text is described by a few transformed statistics of its characters, words
and lines.  Good and poor texts are each modelled by a normal distribution over
them; a class covariance estimated from few texts is shrunk towards the pooled
one and its own diagonal.  The score compares the two log densities, whose
Mahalanobis distances are solved with Cholesky factors computed once per model.

All labelled texts count: tasks send sums of the statistics and of their
products, never texts or rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.words import Words, mixed, slices, split_words, sums

STATISTICS = [
    "words", "word_length", "word_length_spread", "capitals", "symbols", "exclamations", "digits", "stops",
    "same_word_again", "repeated_triples", "distinct_words", "line_length", "foreign_letters",
]

#: Weight of the pooled covariance in each class's own, and of the diagonal in the result.
POOLED, DIAGONAL = 0.3, 0.05
#: Ordinary words that every text is taken to hold beside its own.
EXTRA_WORDS = 10


def _table(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_CAPITALS = _table(bytes(range(65, 91)))
_DIGITS = _table(b"0123456789")
_SYMBOLS = _table(b"#$%&*|<>[]{}=+~^@\\/_")
_EXCLAMATIONS = _table(b"!?")
_STOPS = _table(b".,;:")


def _distinct(words: Words, values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each (text, value) occurs, at every position, and distinct values per text."""
    _, first, back, times = np.unique(mixed(values) + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15),
                                      return_index=True, return_inverse=True, return_counts=True)
    return times[back], np.bincount(owner[first], minlength=len(words.counts))


def statistics(texts: pa.Array) -> np.ndarray:
    """One row per text with a column per entry of ``STATISTICS``; null counts as empty.

    Shares and means count a few ordinary words and characters beside those of the
    text, so that a text of two words is not an outlier.
    """
    words = split_words(texts)
    n = words.counts
    length = (words.ends - words.starts).astype(float)
    total, squares = sums(length, words.first), sums(length ** 2, words.first)
    mean = (total + 5.0 * EXTRA_WORDS) / (n + EXTRA_WORDS)
    spread = np.sqrt(np.maximum((squares + 34.0 * EXTRA_WORDS) / (n + EXTRA_WORDS) - mean ** 2, 0))
    characters = sums((words.data & 0xC0) != 0x80, words.offsets) + 6.0 * EXTRA_WORDS
    of_characters = lambda found: np.sqrt(sums(found, words.offsets) / characters)
    of_words = lambda found: np.sqrt(found / (n + EXTRA_WORDS))
    same = np.zeros(len(length), bool)
    same[1:] = (words.digests[1:] == words.digests[:-1]) & (words.owner[1:] == words.owner[:-1])
    at, triples = words.shingles(3)
    times, _ = _distinct(words, triples, words.owner[at])
    _, distinct = _distinct(words, words.digests, words.owner)
    lines = 1 + sums(words.data == ord("\n"), words.offsets)
    return np.stack([
        np.log(n + EXTRA_WORDS), np.log(mean), np.log1p(spread),
        *[of_characters(table[words.data]) for table in (_CAPITALS, _SYMBOLS, _EXCLAMATIONS, _DIGITS, _STOPS)],
        of_words(sums(same, words.first)), of_words(np.bincount(words.owner[at], times > 1, len(n))),
        np.log((distinct + EXTRA_WORDS) / (n + EXTRA_WORDS)), np.log((n + EXTRA_WORDS) / lines),
        of_characters(words.data >= 0xC0),
    ], axis=1)


@dataclass(frozen=True)
class Model:
    """Both classes, poor first; ``whiten`` holds inverse Cholesky factors of the class covariances."""

    means: np.ndarray
    whiten: np.ndarray
    constants: np.ndarray  # log share of the class less half the log determinant

    def log_ratio(self, rows: np.ndarray) -> np.ndarray:
        """Log density of good texts less that of poor ones, per row of statistics."""
        good, poor = (
            self.constants[k] - 0.5 * np.square((rows - self.means[k]) @ self.whiten[k].T).sum(axis=1) for k in (1, 0))
        return good - poor


def describe(docs: DataFrame) -> DataFrame:
    """``(doc_id, statistics)`` per row of ``docs(doc_id, text)``; other columns are ignored."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            values = pa.array(statistics(rows.column("text")).ravel())
            offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * len(STATISTICS))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.ListArray.from_arrays(offsets, values)],
                                             names=["doc_id", "statistics"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, statistics array<double>")


def _matrix(rows: pa.RecordBatch) -> np.ndarray:
    return rows.column("statistics").flatten().to_numpy().reshape(len(rows), -1)


def _moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per class of a batch: the number of rows, the sums and the sums of products, numbered."""
    for rows in batches:
        x = np.column_stack([np.ones(len(rows)), _matrix(rows)])
        good = rows.column("quality").to_numpy()
        for quality in (0, 1):
            own = x[good == quality]
            values = (own.T @ own).ravel()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(values), quality, np.int32)), pa.array(np.arange(len(values), dtype=np.int32)),
                 pa.array(values)], names=["quality", "place", "value"])


def fit(described: DataFrame, labels: DataFrame) -> Model | None:
    """Learn both classes from ``described`` and ``labels(doc_id, quality)``.

    All labelled texts take part; labels other than 0 and 1 are ignored.  Returns
    None if either class has no text.
    """
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    sums_ = (described.join(known, "doc_id").select("quality", "statistics")
             .mapInArrow(_moments, "quality int, place int, value double")
             .groupBy("quality", "place").agg(F.sum("value").alias("value")).orderBy("quality", "place").collect())
    width = 1 + len(STATISTICS)
    products = np.array([r["value"] for r in sums_]).reshape(-1, width, width)
    if len(products) < 2 or not products[:, 0, 0].all():
        return None
    sizes = products[:, 0, 0]
    means = products[:, 0, 1:] / sizes[:, None]
    own = products[:, 1:, 1:] / sizes[:, None, None] - means[:, :, None] * means[:, None, :]
    pooled = np.average(own, axis=0, weights=sizes)
    floor = np.diag(np.diag(pooled) * 1e-3 + 1e-6)
    whiten, constants = [], []
    for covariance, size in zip(own, sizes):
        shrunk = (1 - POOLED) * covariance + POOLED * pooled
        shrunk = (1 - DIAGONAL) * shrunk + DIAGONAL * np.diag(np.diag(shrunk)) + floor
        factor = np.linalg.cholesky(shrunk)
        whiten.append(np.linalg.inv(factor))
        constants.append(np.log(size / sizes.sum()) - np.log(np.diag(factor)).sum())
    return Model(means, np.array(whiten), np.array(constants))


def score(described: DataFrame, model: Model | None) -> DataFrame:
    """``(doc_id, score)`` per described text: near 1 for good texts, near 0 for poor ones.

    The log density ratio is shared out over the statistics, which overlap too much
    to count as separate evidence.  Without a model every text scores 0.5.
    """
    if model is None:
        return described.select("doc_id", F.lit(0.5).alias("score"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            evidence = np.clip(model.log_ratio(_matrix(rows)) / len(STATISTICS), -500, 500)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(1 / (1 + np.exp(-evidence)))],
                                             names=["doc_id", "score"])

    kind = described.schema["doc_id"].dataType.simpleString()
    return described.mapInArrow(run, f"doc_id {kind}, score double")
