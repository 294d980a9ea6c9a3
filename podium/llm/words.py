"""Vectorised word splitting over Arrow text columns, for use inside tasks.

Words are runs of bytes other than the space and the controls 9 to 13.  All
positions are byte offsets into the UTF-8 text of a whole slice of rows, so a
task handles thousands of texts with a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"): ord("Z") + 1] += 32

_LANE_MASK = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)
_PIECE = 512


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds about ``most_bytes`` of text; a longer text stands alone."""
    for batch in batches:
        ends = text_bytes(batch.column(column))[1][1:]
        at = 0
        while at < len(batch):
            begin = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, begin + most_bytes, "right")))
            yield batch.slice(at, stop - at)
            at = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column end to end, and the offsets of its rows; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if offsets is None or len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, kind)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[bounds[0]: bounds[-1]], bounds - bounds[0]


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    values = (values ^ (values >> _SHIFT)) * _MULTIPLIER
    return (values ^ (values >> np.uint64(32))) * _MULTIPLIER


def lanes(data: np.ndarray) -> np.ndarray:
    """Eight bytes from every position of ``data`` on as one number, zeros beyond the end."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[: len(data)] = data
    return np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))


def span_digests(eight: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit digests of byte spans; ``eight`` comes from :func:`lanes`.  Equal bytes give equal digests.

    Long spans are digested in pieces, all at once, so one of many megabytes costs
    no more than as many short ones.
    """
    lengths = ends - starts
    digests = mixed((eight[starts] & _LANE_MASK[np.minimum(lengths, 8)]) ^ (lengths.astype(np.uint64) * _MULTIPLIER))
    open_ = np.flatnonzero((lengths > 8) & (lengths <= _PIECE))
    done = 8
    while len(open_):
        left = np.minimum(lengths[open_] - done, 8)
        digests[open_] = mixed(digests[open_] ^ (eight[starts[open_] + done] & _LANE_MASK[left]))
        done += 8
        open_ = open_[lengths[open_] > done]
    long = np.flatnonzero(lengths > _PIECE)
    if len(long):
        pieces = -(-lengths[long] // _PIECE)
        first = np.cumsum(pieces) - pieces
        place = np.arange(pieces.sum()) - np.repeat(first, pieces)
        begins = np.repeat(starts[long], pieces) + _PIECE * place
        parts = span_digests(eight, begins, np.minimum(begins + _PIECE, np.repeat(ends[long], pieces)))
        digests[long] ^= mixed(np.add.reduceat(mixed(parts + mixed(place.astype(np.uint64))), first))
    return digests


@dataclass(frozen=True)
class Words:
    """The words of a slice of texts; word ``i`` is ``data[starts[i]:ends[i]]``."""

    data: np.ndarray      # bytes of all texts
    offsets: np.ndarray   # where each text begins in data, and the end
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray     # index of each text's first word, and the number of words

    @cached_property
    def counts(self) -> np.ndarray:
        """Words in each text."""
        return np.diff(self.first)

    @cached_property
    def owner(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def eight(self) -> np.ndarray:
        return lanes(self.data)

    @cached_property
    def digests(self) -> np.ndarray:
        """A 64-bit digest of every word."""
        return span_digests(self.eight, self.starts, self.ends)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first word of every run of ``size`` words within a text, and a digest of the run."""
        at = np.arange(max(len(self.starts) - size + 1, 0))
        at = at[self.owner[at] == self.owner[at + size - 1]]
        digest = self.digests[at]
        for k in range(1, size):
            digest = mixed(digest) + self.digests[at + k]
        return at, mixed(digest)


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Find the words of every text of a column; ``lower`` turns A-Z into a-z first."""
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    word = ~IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins, stops = word.copy(), word.copy()
    begins[1:] &= ~word[:-1] | edge[1:-1]
    stops[:-1] &= ~word[1:] | edge[1:-1]
    starts = np.flatnonzero(begins)
    return Words(data, offsets, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between successive offsets; empty ranges give zero."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def squeezed(values: np.ndarray) -> bytes:
    """Compressed numbers behind their length: all their first bytes, then all their second bytes and so on."""
    data = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def restored(data: bytes, kind: type) -> np.ndarray:
    """The numbers that :func:`squeezed` compressed."""
    planes = np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()
