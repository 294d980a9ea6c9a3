"""Scoring texts with a bigram language model that is counted over a whole corpus.

The probability of a word ``w`` after ``c`` is ``(n(c w) + prior * p(w)) / (n(c) + prior)``,
with ``n`` counted in all training texts and ``p`` the share of ``w`` in them.  Its
logarithm falls into a part that depends on ``w`` and what precedes it, and a part
``n(c) + prior`` that every word adds once, when it is the one before.

So all that a text needs is filed under its words.  Words are dealt to buckets, each
of which sees every occurrence of its words.  It counts them and their contexts,
builds its part of the model, a trie of words and contexts, looks all occurrences up
in it and returns sums per text.  Every word and pair of the corpus is counted and
no part of the model grows with the corpus, only their number.

Words that make up a thousandth of a corpus or more are the exception.  There are
fewer than a thousand, so their counts and those of pairs between them go to every
task, which scores such pairs itself.  Other pairs of a frequent word are dealt to
all buckets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm import trie
from podium.llm.tables import settled
from podium.llm.words import mixed, restored, slices, split_words, squeezed, sums

#: Occurrences that every word is taken to have in each context, shared out by how frequent words are.
PRIOR = 200.0
#: Words with at least one in so many tokens are known to every task.
FREQUENT = 1000
#: Text per bucket, and per slice of texts that are sent off together.
BUCKET_BYTES = 8 << 20
_SLICE = 8 << 20
#: Sums per text that a task gathers before it sends them on.
_GATHERED = 1 << 21
END = np.uint64(0x0123456789ABCDEF)  # stands for the end of a text, and for what precedes its first word
_KEY = np.uint64(16)  # words are compared by 48 bits in the trie


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The digests of all words and ends, and the bounds of the texts."""
    words = split_words(texts, lower=True)
    bounds = words.first + np.arange(len(words.first))
    digests = np.full(bounds[-1], END)
    digests[np.arange(len(words.starts)) + words.owner] = words.digests
    return digests, bounds


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, n, found)`` from ``docs(text, learned)``: occurrences of each word digest, and of the end of a text.

    ``n`` counts texts to learn from, ``found`` all of them.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, most_bytes=_SLICE):
            digests, bounds = _tokens(rows.column("text"))
            words, which, found = np.unique(digests, return_inverse=True, return_counts=True)
            learned = np.repeat(rows.column("learned").to_numpy(zero_copy_only=False), np.diff(bounds))
            n = np.bincount(which[learned], minlength=len(words))
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n), pa.array(found)],
                                             names=["word", "n", "found"])

    return docs.select("text", "learned").mapInArrow(run, "word long, n long, found long").groupBy("word").agg(
        F.sum("n").alias("n"), F.sum("found").alias("found"))


@dataclass(frozen=True)
class Frequent:
    """What every task knows: corpus totals, and the frequent words with all pairs between them."""

    total: int             # training tokens
    discount: float        # taken off every word's count for words never seen
    different: int
    prior: float
    words: np.ndarray      # digests, sorted
    counts: np.ndarray
    pairs: np.ndarray      # number before * number of words + number, sorted
    pair_counts: np.ndarray

    def number(self, digests: np.ndarray) -> np.ndarray:
        """The number of each frequent word, -1 for others."""
        if not len(self.words):
            return np.full(len(digests), -1)
        at = np.minimum(np.searchsorted(self.words, digests), len(self.words) - 1)
        return np.where(self.words[at] == digests, at, -1)

    def share(self, counts: np.ndarray) -> np.ndarray:
        """The probability of words by how often each was seen; one for all that never were."""
        unseen = max(self.discount * self.different, 0.5)
        return np.where(counts > 0, counts - self.discount, unseen) / max(self.total, 1)

    def in_context(self, pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The part of a token's log-probability that depends on its pair, at most zero."""
        return np.log10((pairs + self.prior * self.share(counts)) / (self.total + self.prior))

    def as_context(self, counts: np.ndarray) -> np.ndarray:
        """What a word takes off the log-probability of the word after it."""
        return np.log10((counts + self.prior) / (self.total + self.prior))


def _frequent(texts: DataFrame, prior: float) -> Frequent:
    counts = settled(count_words(texts), "word-counts")
    sum_ = lambda column: F.coalesce(F.sum(column), F.lit(0))
    everything, total, different, once, twice = counts.agg(
        sum_("found"), sum_("n"), *[F.count_if(condition) for condition in (F.col("n") > 0, F.col("n") == 1, F.col("n") == 2)]).first()
    top = counts.where(F.col("found") * FREQUENT > everything).toArrow()
    words = top["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    none = np.zeros(0, np.int64)
    known = Frequent(total, (once + 0.5) / (once + 2 * twice + 1), different, prior, words[order], top["n"].to_numpy()[order], none, none)

    def between(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, most_bytes=_SLICE):
            number = known.number(_tokens(rows.column("text"))[0])
            before = np.roll(number, 1)  # a text follows the end of another
            pairs, n = np.unique((before * len(known.words) + number)[(before >= 0) & (number >= 0)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], names=["pair", "n"])

    pairs = texts.where("learned").select("text").mapInArrow(between, "pair long, n long").groupBy("pair").agg(
        F.sum("n").alias("n")).toArrow().sort_by("pair")
    return replace(known, pairs=pairs["pair"].to_numpy(), pair_counts=pairs["n"].to_numpy())


def score_texts(docs: DataFrame, learned: Column | str, prior: float = PRIOR) -> DataFrame:
    """Score every row of ``docs(doc_id, text)`` with a model of those for which ``learned`` holds.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.
    ``base_score`` adds one to every count; ``score`` is the model's log10
    probability of the text, with one probability for all unknown words, as in
    the base.  A null or empty text is just its end.  Other columns are ignored.
    """
    condition = F.expr(learned) if isinstance(learned, str) else learned
    texts = docs.select("doc_id", "text", F.coalesce(condition, F.lit(False)).alias("learned"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(64, size // BUCKET_BYTES)
    frequent = _frequent(texts, prior)
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def sent(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for number, rows in enumerate(slices(batches, most_bytes=_SLICE)):
            yield from _dealt(rows, part + number, shared.value, buckets)

    def looked_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        found, size = [], 0
        for bucket, group in _groups(rows, "bucket"):
            if bucket < 0:
                yield _parcels((row["slice"], row["rows"], row["sums"]) for row in group)
                continue
            found.append(_bucket_sums(group, shared.value))
            size += len(found[-1][0])
            if size > _GATHERED:
                yield _by_slice(found)
                found, size = [], 0
        if size:
            yield _by_slice(found)

    def added(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, group in _groups(rows, "slice"):
            yield _slice_scores(group, shared.value)

    parcel = "slice long, rows binary, sums binary"
    route = F.when(F.col("bucket") < 0, F.xxhash64("slice")).otherwise(F.col("bucket"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (texts.mapInArrow(sent, f"bucket long, {parcel}, words binary, runs binary, contexts binary, texts binary")
            .repartition(route).sortWithinPartitions("bucket").mapInArrow(looked_up, parcel)
            .repartition("slice").sortWithinPartitions("slice")
            .mapInArrow(added, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"))


def _groups(rows: Iterator[dict], key: str) -> Iterator[tuple[int, list[dict]]]:
    """Successive rows with the same ``key``."""
    held = []
    for row in rows:
        if held and row[key] != held[0][key]:
            yield held[0][key], held
            held = []
        held.append(row)
    if held:
        yield held[0][key], held


def _parcels(rows: Iterable[tuple[int, bytes | None, bytes | None]]) -> pa.RecordBatch:
    slice_, ids, sums_ = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(slice_, pa.int64()), pa.array(ids, pa.binary()), pa.array(sums_, pa.binary())],
                                      names=["slice", "rows", "sums"])


#: Sums per text: tokens known, log counts for the base, log-probability.
_SUMS = np.dtype([("text", "<u4"), ("known", "<i4"), ("base", "<f8"), ("score", "<f4")])


def _totals(text: np.ndarray, known: np.ndarray, base: np.ndarray, score: np.ndarray) -> np.ndarray:
    """One entry for each different number in ``text``."""
    texts, which = np.unique(text, return_inverse=True)
    out = np.zeros(len(texts), _SUMS)
    out["text"] = texts & 0xFFFFFFFF
    for name, values in (("known", known), ("base", base), ("score", score)):
        out[name] = np.bincount(which, values, len(texts))
    return out


def _dealt(rows: pa.RecordBatch, slice_: int, frequent: Frequent, buckets: int) -> Iterator[pa.RecordBatch]:
    """The tokens of a slice, packed by bucket, and first its rows with what is known of them already."""
    digests, bounds = _tokens(rows.column("text"))
    before = np.roll(digests, 1)  # a text follows the end of another
    learned = rows.column("learned").to_numpy(zero_copy_only=False)
    text = np.repeat(np.arange(len(rows)), np.diff(bounds))
    number = frequent.number(digests)
    ahead = np.roll(number, 1)
    near = (number >= 0) & (ahead >= 0)

    pair = ahead[near] * len(frequent.words) + number[near]
    at = np.minimum(np.searchsorted(frequent.pairs, pair), max(len(frequent.pairs) - 1, 0))
    times = np.where(frequent.pairs[at] == pair, frequent.pair_counts[at], 0) if len(frequent.pairs) else np.zeros(len(pair))
    counts = frequent.counts[number[near]]
    own = _totals(text[near], counts > 0, np.log10(counts + 1.0),
                  frequent.in_context(times, counts) - frequent.as_context(counts))
    ids = pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(np.diff(bounds))], names=["doc_id", "n_tokens"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, ids.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(ids)
    names = ["bucket", "slice", "rows", "sums", "words", "runs", "contexts", "texts"]
    kinds = [pa.int64()] * 2 + [pa.binary()] * 6
    first = [-1, slice_, sink.getvalue().to_pybytes(), squeezed(own), None, None, None, None]
    yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(first, kinds)], names=names)

    far = np.flatnonzero(~near)
    word, context = digests[far], before[far] >> _KEY
    spread = np.where(number[far] >= 0, mixed(word ^ context), mixed(word))
    bucket = (spread % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((context, word, bucket))
    bucket, word, context = bucket[order], word[order], context[order]
    marked = (2 * text[far][order] + learned[text[far][order]]).astype(np.uint32)
    cuts = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket))
    for k in range(0, len(cuts) - 1, 64):
        columns = []
        for a, b in zip(cuts[k: k + 64], cuts[k + 1: k + 65]):
            opens = np.flatnonzero(np.diff(word[a:b], prepend=~word[a]))
            runs = np.diff(np.append(opens, b - a)).astype(np.uint32)
            columns.append([int(bucket[a]), slice_, None, None, squeezed(word[a:b][opens]), squeezed(runs),
                            squeezed(context[a:b]), squeezed(marked[a:b])])
        yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*columns), kinds)], names=names)


def _bucket_sums(rows: list[dict], frequent: Frequent) -> tuple[np.ndarray, np.ndarray]:
    """Score all tokens of a bucket: sums per text, and the slice of each."""
    parts = {name: [restored(row[name], kind) for row in rows] for name, kind in (
        ("words", np.uint64), ("runs", np.uint32), ("contexts", np.uint64), ("texts", np.uint32))}
    word = np.concatenate([np.repeat(words, runs) for words, runs in zip(parts["words"], parts["runs"])])
    context, marked = np.concatenate(parts["contexts"]), np.concatenate(parts["texts"])
    order = np.lexsort((context, word))
    word, context = word[order], context[order]
    learned = (marked[order] & 1).astype(np.int64)

    opens = np.ones(len(word), bool)
    opens[1:] = word[1:] != word[:-1]
    new = opens.copy()
    new[1:] |= context[1:] != context[:-1]
    words, pairs = np.flatnonzero(opens), np.flatnonzero(new)
    counts = np.add.reduceat(learned, words)
    number = frequent.number(word[words])
    counts = np.where(number >= 0, frequent.counts[number] if len(frequent.counts) else 0, counts)
    times = np.add.reduceat(learned, pairs)
    owner = np.cumsum(opens)[pairs] - 1  # the word of each pair

    known = counts > 0
    seen = times > 0
    model = trie.build(word[words][known] >> _KEY, frequent.in_context(0, counts[known]),
                       (np.cumsum(known) - 1)[owner[seen]], context[pairs[seen]],
                       frequent.in_context(times[seen], counts[owner[seen]]))
    logs = model.logs(word[pairs] >> _KEY, context[pairs], float(frequent.in_context(0, np.zeros(1))[0]))

    of_word, of_pair = np.cumsum(opens) - 1, np.cumsum(new) - 1
    length = [len(texts) for texts in parts["texts"]]
    place = np.repeat(np.arange(len(rows), dtype=np.int64) << 32, length)[order] + (marked[order] >> 1)
    out = _totals(place, known[of_word], np.log10(counts + 1.0)[of_word], (logs[of_pair] - frequent.as_context(counts)[of_word]))
    row = np.unique(place) >> 32
    return out, np.array([r["slice"] for r in rows])[row]


def _by_slice(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """One parcel for each slice with the sums of its texts."""
    sums_, slice_ = (np.concatenate(part) for part in zip(*found))
    order = np.lexsort((sums_["text"], slice_))
    sums_, slice_ = sums_[order], slice_[order]
    new = np.ones(len(order), bool)
    new[1:] = (slice_[1:] != slice_[:-1]) | (sums_["text"][1:] != sums_["text"][:-1])
    opens = np.flatnonzero(new)
    merged = sums_[opens]
    for name in ("known", "base", "score"):
        merged[name] = np.add.reduceat(sums_[name], opens)
    cuts = np.append(np.flatnonzero(np.diff(slice_[opens], prepend=-1)), len(opens))
    return _parcels((int(slice_[opens[a]]), None, squeezed(merged[a:b])) for a, b in zip(cuts, cuts[1:]))


def _slice_scores(parcels: list[dict], frequent: Frequent) -> pa.RecordBatch:
    """The scores of a slice's rows from all sums that came back."""
    rows = pa.ipc.open_stream(next(p["rows"] for p in parcels if p["rows"])).read_next_batch()
    tokens = rows.column("n_tokens").to_numpy()
    sums_ = np.concatenate([restored(p["sums"], _SUMS) for p in parcels])
    total = lambda name: np.bincount(sums_["text"], sums_[name].astype(float), len(rows))
    base = total("base") - tokens * np.log10(frequent.total + frequent.different + 1)
    return pa.RecordBatch.from_arrays(
        [rows.column("doc_id"), pa.array(tokens), pa.array(total("known").astype(np.int64)),
         pa.array(np.full(len(rows), frequent.total)), pa.array(base), pa.array(total("score"))],
        names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
