"""Language identification by a linear-chain conditional random field over words.

Every word gets a label.  Its affixes, letter trigrams and the word itself speak
for each language, learned transitions say how rarely text switches, and the
forward-backward algorithm weighs both over the whole text.  A document's
language is the one that most of its words probably belong to, so code-switched
texts are handled as well.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.tables import settled
from podium.llm.words import Words, mixed, slices, split_words

#: Labelled texts a language is learned from, and their bytes together, at most; every text is labelled.
TEXTS_PER_LANGUAGE = 250
BYTES_PER_LANGUAGE = 8 << 20
FEATURES = 1 << 17
#: Words of one language in a row in the training sequences, which switch between languages.
RUN = 40
CHUNK = 32
_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


@dataclass(frozen=True)
class Model:
    languages: list[str]
    weights: np.ndarray      # FEATURES x languages
    transitions: np.ndarray  # log-potentials from one word's language to the next one's


def _features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers of every different word, where each word's begin, and the different word at each place."""
    _, example, which = np.unique(words.digests, return_index=True, return_inverse=True)
    starts, ends = words.starts[example], words.ends[example]
    size = ends - starts
    parts = []  # (word, feature)
    each = np.arange(len(example))
    parts.append((each, words.digests[example]))
    for length in (1, 2, 3, 4):
        fits = np.flatnonzero(size >= length)
        mask = np.uint64((1 << 8 * length) - 1)
        for kind, at in ((8, starts[fits]), (9, ends[fits] - length)):
            parts.append((fits, mixed((words.eight[at] & mask) + (np.uint64(16 * length + kind) << np.uint64(40)))))
    inner = np.maximum(size - 2, 0)
    owner = np.repeat(each, inner)
    at = np.arange(inner.sum()) - np.repeat(np.cumsum(inner) - inner, inner) + starts[owner]
    parts.append((owner, mixed((words.eight[at] & np.uint64(0xFFFFFF)) + (np.uint64(7) << np.uint64(40)))))
    word, feature = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(word, kind="stable")
    return ((feature[order] >> np.uint64(20)) & np.uint64(FEATURES - 1)).astype(np.int64), \
        np.searchsorted(word[order], each), which


def marginals(scores: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Each word's label probabilities given its whole sequence."""
    return forward_backward(scores, first, transitions)[0]


def forward_backward(scores: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's label probabilities given its whole sequence, and given only the words up to it.

    ``scores`` are words x labels, ``first`` the sequences' bounds.  Sequences
    are cut into chunks; the chunks' transfer matrices are computed side by
    side, chained per sequence, and then opened up, which gives what one long
    pass would.
    """
    count, labels = scores.shape
    lengths = np.diff(first)
    chunks = -(-lengths // CHUNK)
    base = np.concatenate([[0], np.cumsum(chunks)])
    total = int(base[-1])
    if not total:
        return np.zeros((0, labels)), np.zeros((0, labels))
    owner = np.repeat(np.arange(len(lengths)), chunks)
    begin = first[owner] + CHUNK * (np.arange(total) - base[owner])
    place = begin[:, None] + np.arange(CHUNK)
    real = place < first[owner + 1][:, None]
    local = np.where(real[..., None], np.exp(scores - scores.max(1, keepdims=True))[np.minimum(place, count - 1)], 1.0)
    move = np.exp(transitions - transitions.max())
    stay = np.eye(labels)
    opening = np.zeros((total, 1, 1), bool)
    opening[base[:-1][chunks > 0]] = True
    moves = [np.where(opening, stay, move)] + [move] * (CHUNK - 1)  # nothing leads to a sequence's first word

    def scaled(x: np.ndarray) -> np.ndarray:
        return x / x.max(axis=tuple(range(1, x.ndim)), keepdims=True)

    through = np.broadcast_to(stay, (total, labels, labels))
    for k in range(CHUNK):
        stepped = scaled((through @ moves[k]) * local[:, k, None, :])
        through = np.where(real[:, k, None, None], stepped, through)
    ahead, behind = np.ones((total, labels)), np.ones((total, labels))
    for k in range(1, int(chunks.max())):
        here = base[:-1][chunks > k] + k
        ahead[here] = scaled(np.einsum("ci,cij->cj", ahead[here - 1], through[here - 1]))
        here = base[1:][chunks > k] - k - 1
        behind[here] = scaled(np.einsum("cij,cj->ci", through[here + 1], behind[here + 1]))
    out = np.empty((total, CHUNK, labels))
    for k in range(CHUNK):
        ahead = np.where(real[:, k, None], scaled((ahead[:, None] @ moves[k])[:, 0] * local[:, k]), ahead)
        out[:, k] = ahead
    so_far = out[real]
    for k in range(CHUNK - 1, -1, -1):
        out[:, k] *= behind
        behind = np.where(real[:, k, None], scaled((behind * local[:, k]) @ move.T), behind)
    out = out[real]
    return out / out.sum(1, keepdims=True), so_far / so_far.sum(1, keepdims=True)


def train(texts: list[str], languages: list[str], passes: int = 3, seed: int = 0) -> Model:
    """Fit the field to texts of known language, cut into runs and joined to code-switched sequences."""
    names = sorted(set(languages))
    words = split_words(pa.array(texts, pa.large_string()), lower=True)
    truth = np.array([names.index(x) for x in languages], np.int64)[words.owner]
    features, starts, which = _features(words)
    sizes = np.diff(np.append(starts, len(features)))
    runs = np.concatenate([np.arange(a, b, RUN) for a, b in zip(words.first, words.first[1:])] + [np.zeros(0, int)])
    ends = np.minimum(runs + RUN, words.first[words.owner[runs] + 1])
    rng = np.random.default_rng(seed)
    weights, seen = np.zeros((FEATURES, len(names))), np.full((FEATURES, len(names)), 1e-3)
    transitions, moved = np.zeros((len(names), len(names))), np.full((len(names), len(names)), 1e-3)
    for _ in range(passes if len(runs) else 0):
        for batch in np.array_split(rng.permutation(len(runs)), max(1, len(runs) // 400)):
            place = np.concatenate([np.arange(runs[r], ends[r]) for r in batch])
            cuts = np.concatenate([[0], np.cumsum((ends - runs)[batch])])[::4]
            first = cuts if cuts[-1] == len(place) else np.append(cuts, len(place))
            different, local = np.unique(which[place], return_inverse=True)
            owner = np.repeat(np.arange(len(different)), sizes[different])
            flat = features[starts[different][owner] + np.arange(len(owner))
                            - np.repeat(np.cumsum(sizes[different]) - sizes[different], sizes[different])]
            scores = np.zeros((len(different), len(names)))
            np.add.at(scores, owner, weights[flat])
            found, so_far = forward_backward(scores[local], first, transitions)
            error = -found
            error[np.arange(len(place)), truth[place]] += 1
            step = np.zeros_like(scores)
            np.add.at(step, local, error)
            slope = np.zeros_like(weights)
            np.add.at(slope, flat, step[owner])
            seen += slope ** 2
            weights += 0.2 * slope / np.sqrt(seen)
            inside = np.setdiff1d(np.arange(1, len(place)), first)
            slope = np.zeros_like(transitions)
            np.add.at(slope, (truth[place][inside - 1], truth[place][inside]), 1)
            slope -= expected_moves(found, so_far, inside, transitions)
            moved += slope ** 2
            transitions += 0.2 * slope / np.sqrt(moved)
    return Model(names, weights.astype(np.float32), transitions)


def expected_moves(found: np.ndarray, so_far: np.ndarray, inside: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """How often each label is expected to follow each other one, at the words ``inside`` their sequences.

    Given a word's label, the label before it depends on the words up to there alone.
    """
    before = so_far[inside - 1][:, :, None] * np.exp(transitions - transitions.max())
    return (before / before.sum(1, keepdims=True) * found[inside][:, None, :]).sum(0)


def fit(docs: DataFrame, most: int = TEXTS_PER_LANGUAGE, most_bytes: int = BYTES_PER_LANGUAGE) -> Model:
    """Learn from some texts of every language of ``docs(doc_id, text, lang)``, picked by a digest of the id.

    A language gives at most ``most`` texts with ``most_bytes`` together; no single
    text takes more than a quarter of that, so that longer ones are passed over.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", "bytes")
    chosen = (docs.where(F.col("lang").isNotNull() & (F.octet_length("text") <= most_bytes // 4))
              .select("doc_id", "lang", F.octet_length("text").cast("long").alias("bytes"))
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
              .withColumn("upto", F.sum("bytes").over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .where(F.col("upto") <= most_bytes).select("doc_id", "lang", "bytes").distinct())
    same = [F.col("text_of.doc_id") == F.col("chosen.doc_id"), F.col("text_of.lang") == F.col("chosen.lang"),
            F.octet_length("text_of.text") == F.col("chosen.bytes")]
    rows = (docs.alias("text_of").join(settled(chosen, "labelled").alias("chosen"), same)
            .select("text_of.doc_id", "text_of.text", "text_of.lang").distinct().orderBy("doc_id", "lang", "text").toPandas())
    return train(rows["text"].tolist(), rows["lang"].tolist())


def text_languages(texts: pa.Array, model: Model) -> np.ndarray:
    """For each text the share of its words in each language."""
    words = split_words(texts, lower=True)
    features, starts, which = _features(words)
    scores = np.add.reduceat(model.weights[features], starts, axis=0)[which] if len(which) else np.zeros(
        (0, len(model.languages)))
    found = marginals(scores.astype(np.float64), words.first, model.transitions)
    letters = np.concatenate([[0], np.cumsum(_LETTER[words.data])])
    found[letters[words.ends] == letters[words.starts]] = 0
    total = np.concatenate([np.zeros((1, len(model.languages))), np.cumsum(found, axis=0)])
    share = total[words.first[1:]] - total[words.first[:-1]]
    return share / np.maximum(share.sum(1, keepdims=True), 1e-9)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, lang_pred, score)`` per row of ``docs(doc_id, text)``.

    ``score`` is the share of the text's words in the predicted language.  A
    text that is null or has no letter is ``und`` with score 0.  Other columns
    are ignored.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, "und"])
        for rows in slices(batches):
            share = text_languages(rows.column("text"), model)
            lettered = rows.column("lettered").to_numpy(zero_copy_only=False).astype(bool)
            best = np.where(lettered, share.argmax(1), len(names) - 1)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(names[best].tolist(), pa.string()),
                 pa.array(np.where(lettered, share.max(1).clip(0, 1), 0.0))], names=["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not model.languages:
        return docs.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    return docs.select("doc_id", "text", lettered.alias("lettered")).mapInArrow(
        run, f"doc_id {kind}, lang_pred string, score double")
