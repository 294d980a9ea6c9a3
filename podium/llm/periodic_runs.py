"""Stretches of words that repeat themselves, and texts without the repeats.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q``
apart are identical) that holds at least four periods and six words and that no
neighbouring word extends.

Runs are searched at dyadic scales.  At scale ``B`` the text is cut into blocks of
``B`` words, and each block is compared with all places ``B`` to ``2B - 1`` words
further on.  With words as numbers, a block occurs at a place where the sum of
squared differences is zero; expanding the square leaves one convolution, which a
number-theoretic transform computes for all places at once, exactly modulo a
prime.  A run of period ``q`` in ``[B, 2B)`` makes at least two neighbouring blocks
occur ``q`` words further on.  Such chains of blocks are seeds; they are extended
word by word, by binary search over fingerprints, to whole runs.

All texts of a slice are searched together, separated by numbers that occur once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from podium.llm.words import Words, slices, split_words

FEWEST_PERIODS, FEWEST_WORDS = 4, 6

#: A prime of the form 15 * 2^27 + 1, and a generator of its multiplicative group.
PRIME, GENERATOR = 2013265921, 31
_P = np.uint64(PRIME)
#: Bases of the two fingerprints that compare stretches during extension.
BASES = (1234567891, 987654321)
#: Numbers transformed at a time.
CHUNK = 1 << 20

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _powers(base: int, count: int) -> np.ndarray:
    """``base ** k`` modulo the prime for k below ``count``."""
    out = np.ones(count, np.uint64)
    done = 1
    while done < count:
        more = min(done, count - done)
        out[done: done + more] = out[:more] * np.uint64(pow(base, done, PRIME)) % _P
        done += more
    return out


@lru_cache(maxsize=64)
def _roots(half: int, inverse: bool) -> np.ndarray:
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    return _powers(pow(root, -1, PRIME) if inverse else root, half)


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of every row, in bit-reversed order; the length is a power of two."""
    rows = rows.copy()
    half = rows.shape[1] // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        even, odd = pairs[:, :, 0].copy(), pairs[:, :, 1].copy()
        pairs[:, :, 0] = (even + odd) % _P
        pairs[:, :, 1] = (even + _P - odd) * _roots(half, False) % _P
        half //= 2
    return rows


def inverse_transform(rows: np.ndarray) -> np.ndarray:
    """Undo :func:`transform`."""
    rows = rows.copy()
    size, half = rows.shape[1], 1
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        even, odd = pairs[:, :, 0].copy(), pairs[:, :, 1] * _roots(half, True) % _P
        pairs[:, :, 0] = (even + odd) % _P
        pairs[:, :, 1] = (even + _P - odd) % _P
        half *= 2
    return rows * np.uint64(pow(size, -1, PRIME)) % _P


def occurrences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Where each block of ``B`` numbers occurs in its window of ``2B``: a boolean per block and shift below ``B``.

    The squared differences add up to zero modulo the prime at every occurrence,
    and elsewhere only if their sum happens to be a multiple of it.
    """
    size = blocks.shape[1]
    turned = np.zeros_like(windows)
    turned[:, 0] = blocks[:, 0]
    turned[:, 2 * size - np.arange(1, size)] = blocks[:, 1:]
    products = inverse_transform(transform(turned) * transform(windows) % _P)[:, :size]
    squares = np.zeros((len(windows), 2 * size + 1), np.uint64)
    np.cumsum(windows * windows % _P, axis=1, out=squares[:, 1:])
    theirs = squares[:, size: 2 * size] - squares[:, :size]
    own = (blocks * blocks % _P).sum(axis=1, keepdims=True)
    return (own + theirs) % _P == 2 * products % _P


def _seeds(padded: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks (by number) and distances at which they occur again, for the blocks at ``starts``."""
    found = []
    step = max(CHUNK // (2 * size), 1)
    for at in range(0, len(starts), step):
        part = starts[at: at + step, None]
        block, shift = np.nonzero(occurrences(padded[part + np.arange(size)], padded[part + np.arange(size, 3 * size)]))
        found.append((part[block, 0] // size, shift + size))
    return tuple(np.concatenate(column) for column in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


class _Fingerprints:
    """Tells in constant time whether two stretches of numbers are equal."""

    def __init__(self, numbers: np.ndarray):
        self.powers = [_powers(base, len(numbers) + 1) for base in BASES]
        self.prefixes = []
        for powers in self.powers:
            prefix = np.zeros(len(numbers) + 1, np.uint64)
            np.cumsum(numbers * powers[:-1] % _P, out=prefix[1:])
            self.prefixes.append(prefix % _P)

    def equal(self, left: np.ndarray, distance: np.ndarray, length: int) -> np.ndarray:
        """Whether ``length`` numbers from ``left`` on recur ``distance`` further on; false beyond either end."""
        last = len(self.prefixes[0]) - 1
        inside = (left >= 0) & (left + distance + length <= last)
        left = np.where(inside, left, 0)
        right = np.where(inside, left + distance, 0)
        for powers, prefix in zip(self.powers, self.prefixes):
            here = (prefix[np.minimum(left + length, last)] + _P - prefix[left]) * powers[distance] % _P
            inside &= here == (prefix[np.minimum(right + length, last)] + _P - prefix[right]) % _P
        return inside


def find_runs(numbers: np.ndarray, longest: int) -> np.ndarray:
    """All runs of a sequence of positive numbers below the prime: rows of start, end and period.

    ``longest`` bounds the length of any run.  Rows are ordered by start, then period.
    """
    numbers = numbers.astype(np.uint64)
    order = np.argsort(numbers, kind="stable")
    again = np.full(len(numbers), len(numbers) + 1)  # distance to the next equal number
    same = numbers[order[1:]] == numbers[order[:-1]]
    again[order[:-1][same]] = np.diff(order)[same]
    padded = np.concatenate([numbers, np.zeros(3 * max(longest, 1) + 2, np.uint64)])
    fingerprints, found, size, farthest = None, [], 1, again
    while FEWEST_PERIODS * size <= longest:
        # A block can only occur within reach if each of its numbers does, and one block is not a chain.
        near = farthest < 2 * size
        neighbour = np.zeros(len(near) + 2, bool)
        neighbour[1:-1] = near
        starts = size * np.flatnonzero(near & (neighbour[:-2] | neighbour[2:]))
        block, period = _seeds(padded, starts, size)
        order = np.lexsort((block, period))
        block, period = block[order], period[order]
        opens = np.flatnonzero((np.diff(block, prepend=-2) != 1) | (np.diff(period, prepend=0) != 0))
        closes = np.append(opens[1:], len(block)) - 1
        chain = closes > opens
        begin, end, period = size * block[opens[chain]], size * (block[closes[chain]] + 1), period[opens[chain]]
        if len(begin):
            fingerprints = fingerprints or _Fingerprints(numbers)
            step = size
            while step:
                begin = begin - step * fingerprints.equal(begin - step, period, step)
                end = end + step * fingerprints.equal(end, period, step)
                step //= 2
            end = end + period
            enough = end - begin >= np.maximum(FEWEST_PERIODS * period, FEWEST_WORDS)
            found.append(np.stack([begin, end, period], axis=1)[enough])
        if len(farthest) % 2:
            farthest = np.append(farthest, len(numbers) + 1)
        farthest = farthest.reshape(-1, 2).max(axis=1)
        size *= 2
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    # Multiples of a smaller period cover the very same words.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    repeated = np.zeros(len(runs), bool)
    repeated[1:] = (np.diff(runs[:, :2], axis=0) == 0).all(axis=1)
    runs = runs[~repeated]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _word_numbers(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Words as numbers, equal for equal words, a number of its own after every text; and where texts begin."""
    _, kinds = np.unique(words.digests, return_inverse=True)
    texts = len(words.counts)
    numbers = np.zeros(len(kinds) + texts, np.int64)
    numbers[np.arange(len(kinds)) + words.owner] = kinds + texts + 1
    begins = words.first[:-1] + np.arange(texts)
    numbers[begins + words.counts] = np.arange(texts) + 1
    return numbers, begins


def _without(words: Words, dropped: np.ndarray) -> pa.Array:
    """The texts of the words not dropped, one space between them."""
    kept = np.flatnonzero(~dropped)
    followed = np.zeros(len(kept), bool)
    followed[:-1] = words.owner[kept[1:]] == words.owner[kept[:-1]]
    data = np.append(words.data, np.uint8(0))
    data[words.ends[kept[followed]]] = ord(" ")
    edges = np.zeros(len(data) + 1, np.int32)
    edges[words.starts[kept]] += 1
    edges[words.ends[kept] + followed] -= 1
    chosen = np.cumsum(edges[:-1]) > 0
    offsets = np.concatenate([[0], np.cumsum(chosen)])[words.offsets]
    return pa.Array.from_buffers(pa.large_string(), len(words.counts), [
        None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[chosen])]).cast(pa.string())


def _search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in slices(batches):
        words = split_words(rows.column("text"))
        numbers, begins = _word_numbers(words)
        runs = find_runs(numbers, int(words.counts.max(initial=0)))
        text = np.searchsorted(begins, runs[:, 0], "right") - 1
        edges = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2] - text, 1)
        np.add.at(edges, runs[:, 1] - text, -1)
        listed = pa.StructArray.from_arrays(
            [pa.array(runs[:, 0] - begins[text]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])], fields=list(RUN))
        offsets = np.searchsorted(text, np.arange(len(rows) + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), listed),
             _without(words, np.cumsum(edges[:-1]) > 0)], names=["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, runs, collapsed)`` per row of ``docs(doc_id, text)``; other columns are ignored.

    ``runs`` lists start (a word's number from 0), length and period of every run, by
    start, then period.  ``collapsed`` is the text with the first period of every run
    only, its words joined by single spaces.  Null and empty texts have no runs and
    collapse to an empty text.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _search, f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
