"""Toxicity by a weighted finite-state grammar over clauses.

Four small transducers read the words of a clause and mark its insults and
threats: said of someone close by, negated, reported as another's words, or a
threat that nobody means to carry out.  Composed into one machine they judge
clauses, not isolated words.  Labelled texts teach how much an insult weighs
(the log-ratio of its stem's rate in toxic and in other texts) and by what
factor each mark raises or lowers that weight.  A text's probability follows
from the summed clause weights and its length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.tables import settled
from podium.llm.words import Words, slices, span_digests, split_words

#: Labelled texts the grammar is fitted on, at most; every text is scored.
MOST_LABELLED = 20_000
#: Learned stems are prefixes of so many bytes.
STEM_BYTES = (4, 5, 6, 7, 8)

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, INTENT = range(7)
LEXICON = {
    THREAT: "kill hurt destroy smash beat töten schlagen vernichten tuer frapper détruire matar golpear destruir",
    TARGET: "you your he she they him her them du dich dir ihr sie er tu toi te vous il elle ils tú te usted él ella ellos",
    NEGATION: "not never no isn't aren't don't won't nicht kein keine nie pas jamais aucun ne nunca jamás ningún",
    REPORT: "said says called quoted wrote sagte sagt nannte schrieb disait dit appelé écrit dijo dice llamó escribió",
    INTENT: "will i'll gonna shall werde wirst wird vais va allons voy vas va",
}

#: Each transducer: (state, word class) -> (next state, whether the word gets its mark).
#: What is not listed leads to the state's "else" entry.
_IDLE = {(0, INTENT): (4, 0), (0, THREAT): (0, 1), (0, "else"): (0, 0)} | {
    move: to for k in range(1, 5) for move, to in {(k, INTENT): (4, 0), (k, "else"): (k - 1, 0)}.items()}
_TARGETED = {(0, TARGET): (5, 0), (0, "else"): (0, 0)} | {
    move: to for k in range(1, 6) for move, to in {(k, TARGET): (5, 0), (k, "else"): (k - 1, 1)}.items()}
_NEGATED = {(0, NEGATION): (2, 0), (0, "else"): (0, 0)} | {
    move: to for k in range(1, 3) for move, to in {(k, NEGATION): (2, 0), (k, "else"): (k - 1, 1)}.items()}
_REPORTED = {(0, REPORT): (1, 0), (0, "else"): (0, 0), (1, "else"): (1, 1)}
TRANSDUCERS = (_IDLE, _TARGETED, _NEGATED, _REPORTED)
#: Logarithms of the factors the marks stand for as long as labelled texts say nothing else.
USUAL_FACTORS = np.log([0.2, 1.3, 0.3, 0.5])
#: The marks behind every number that the composed machine puts out.
MARKS = np.arange(1 << len(TRANSDUCERS))[:, None] >> np.arange(len(TRANSDUCERS)) & 1


def compose(*machines: dict) -> dict:
    """The machine that runs all ``machines`` side by side; its output has one bit for the mark of each."""
    start = (0,) * len(machines)
    table, open_ = {}, [start]
    known = {start: 0}
    while open_:
        state = open_.pop()
        for word in range(7):
            moves = [m.get((part, word), m[part, "else"]) for m, part in zip(machines, state)]
            to = tuple(move[0] for move in moves)
            if to not in known:
                known[to] = len(known)
                open_.append(to)
            table[known[state], word] = known[to], sum(move[1] << bit for bit, move in enumerate(moves))
    return table


GRAMMAR = compose(*TRANSDUCERS)


def clause_marks(classes: list[int]) -> list[int]:
    """What the grammar puts out at each word of a clause."""
    state, marks = 0, []
    for word in classes:
        state, mark = GRAMMAR[state, word]
        marks.append(mark)
    return marks


@dataclass(frozen=True)
class Model:
    stems: np.ndarray         # first bytes of insults as numbers, sorted
    weights: np.ndarray
    factors: np.ndarray       # logarithm of each mark's factor
    coefficients: np.ndarray  # of the constant, the summed clause weights and the words


_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[list(b"\"'().,;:!?#*$%&|<>[]{}-_/\\")] = True
_CLAUSE_END = np.zeros(256, bool)
_CLAUSE_END[list(b".,;:!?")] = True
_MASKS = {k: np.uint64((1 << (8 * k)) - 1) for k in range(1, 9)}


def _trimmed(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word bounds without punctuation around them; up to four marks a side."""
    starts, ends = words.starts.copy(), words.ends.copy()
    for _ in range(4):
        starts += _PUNCTUATION[words.data[starts]] & (starts < ends - 1)
        ends -= _PUNCTUATION[words.data[ends - 1]] & (starts < ends - 1)
    return starts, ends


def _listed() -> tuple[np.ndarray, np.ndarray]:
    """Digests of the listed words, sorted, and their classes."""
    listed = {word: kind for kind, text in LEXICON.items() for word in text.split()}
    words = split_words(pa.array([" ".join(listed)]))
    order = np.argsort(words.digests)
    return words.digests[order], np.array(list(listed.values()))[order]


def _found(sorted_: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``values`` are in the sorted array, and where."""
    if not len(sorted_):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    at = np.minimum(np.searchsorted(sorted_, values), len(sorted_) - 1)
    return sorted_[at] == values, at


def text_weights(texts: pa.Array, stems: np.ndarray, stem_weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weight of each text's insults and threats by the grammar's output there (texts x outputs), and its words."""
    words = split_words(texts, lower=True)
    starts, ends = _trimmed(words)
    classes = np.zeros(len(starts), np.int64)
    weights = np.zeros(len(starts))
    listed, kinds = _listed()
    known, at = _found(listed, span_digests(words.eight, starts, ends))
    classes[known] = kinds[at[known]]
    weights[classes == THREAT] = 3.0
    head = words.eight[starts]
    open_ = (classes == OTHER) | (classes == THREAT)
    for size in STEM_BYTES:
        known, at = _found(stems, head & _MASKS[size])
        known &= (ends - starts >= size) & open_
        classes[known], weights[known] = INSULT, stem_weights[at[known]]
    breaks = _CLAUSE_END[words.data[words.ends - 1]] if len(starts) else np.zeros(0, bool)
    if len(starts):
        breaks[words.first[1:][words.counts > 0] - 1] = True
    clause_ends = np.flatnonzero(breaks) + 1
    clause_begins = np.concatenate([[0], clause_ends[:-1]]).astype(np.int64)
    marks = np.zeros(len(starts), np.int64)
    for k in np.unique(np.searchsorted(clause_ends, np.flatnonzero(weights), "right")).tolist():
        clause = slice(clause_begins[k], clause_ends[k])
        marks[clause] = clause_marks(classes[clause].tolist())
    totals = np.bincount(len(MARKS) * words.owner + marks, weights, len(MARKS) * len(words.counts))
    return totals.reshape(-1, len(MARKS)), words.counts


def fit(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> Model:
    """Learn stems and coefficients from ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``.

    At most ``most`` labelled rows are used, picked by a digest of their id;
    equal texts count once.  Null labels are ignored.  A stem is learned if a
    hundredth of the toxic texts have it, so their number has a bound as well.
    """
    chosen = settled(labels.where("toxic in (0, 1)").select("doc_id", "toxic")
                     .orderBy(F.xxhash64("doc_id"), "toxic").limit(most), "labelled")
    texts = (docs.select("doc_id", "text").join(chosen, "doc_id")
             .groupBy(F.xxhash64("text").alias("same")).agg(F.min_by(F.struct("toxic", "text"), "doc_id").alias("row"))
             .select("row.*"))
    texts = settled(texts, "labelled")
    sizes = dict(texts.groupBy("toxic").count().collect())
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    counted = texts.mapInArrow(_stem_counts, "stem long, toxic int, texts long").groupBy("stem").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("texts")).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("toxic") == 0, F.col("texts")).otherwise(0)).alias("good"))
    ratio = F.log(((F.col("bad") + 0.1) / (toxic + 1)) / ((F.col("good") + 0.5) / (other + 1)))
    learned = (counted.where((F.col("bad") >= max(3, 0.01 * toxic)) & (ratio > 1.5))
               .select("stem", ratio.alias("weight")).toPandas())
    stems = learned["stem"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(stems)
    stems, weights = stems[order], learned["weight"].to_numpy(float)[order]

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            totals, count = text_weights(rows.column("text"), stems, weights)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(totals), pa.list_(pa.float64())), pa.array(count.astype(float)),
                 rows.column("toxic").cast(pa.float64())], names=["totals", "words", "toxic"])

    rows = texts.mapInArrow(features, "totals array<double>, words double, toxic double").toPandas()
    totals = np.array(rows["totals"].tolist()).reshape(-1, len(MARKS))
    return Model(stems, weights, *_fitted(totals, rows["words"].to_numpy(), rows["toxic"].to_numpy()))


def _stem_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of either label each stem occurs."""
    for rows in slices(batches):
        words = split_words(rows.column("text"), lower=True)
        starts, ends = _trimmed(words)
        label = rows.column("toxic").to_numpy(zero_copy_only=False)[words.owner]
        for size in STEM_BYTES:
            long = ends - starts >= size
            pairs = np.unique(np.stack([(words.eight[starts[long]] & _MASKS[size]).view(np.int64),
                                        2 * words.owner[long] + label[long]]), axis=1)
            stems, texts = np.unique(np.stack([pairs[0], pairs[1] & 1]), axis=1, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(stems[0]), pa.array(stems[1].astype(np.int32)), pa.array(texts)],
                                             names=["stem", "toxic", "texts"])


def _inputs(totals: np.ndarray, words: np.ndarray, factors: np.ndarray) -> np.ndarray:
    weight = totals @ np.exp(MARKS @ factors)
    return np.stack([np.ones(len(weight)), np.log1p(weight), weight / np.sqrt(words + 10.0)], axis=1)


def _fitted(totals: np.ndarray, words: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The marks' factors and the coefficients under which the labels are likeliest.

    Scoring steps, halved until they gain.  The penalty draws factors to the
    usual ones and coefficients to zero.
    """
    marks = len(USUAL_FACTORS)
    usual = np.concatenate([USUAL_FACTORS, np.zeros(3)])
    penalty = np.concatenate([np.full(marks, 1.0), np.full(3, 0.1)])

    def gain(at: np.ndarray) -> float:
        logit = _inputs(totals, words, at[:marks]) @ at[marks:]
        return float((toxic * logit - np.logaddexp(0, logit)).sum() - (penalty * (at - usual) ** 2).sum() / 2)

    now = usual
    for _ in range(100):
        x, (_, log, linear) = _inputs(totals, words, now[:marks]), now[marks:]
        by_weight = log / np.exp(x[:, 1]) + linear / np.sqrt(words + 10.0)
        slopes = np.concatenate([by_weight[:, None] * ((totals * np.exp(MARKS @ now[:marks])) @ MARKS), x], axis=1)
        p = 1 / (1 + np.exp(-np.clip(x @ now[marks:], -30, 30)))
        step = np.linalg.solve((slopes * (p * (1 - p))[:, None]).T @ slopes + np.diag(penalty),
                               slopes.T @ (toxic - p) - penalty * (now - usual))
        size = next((0.5 ** k for k in range(20) if gain(now + 0.5 ** k * step) > gain(now)), 0.0)
        now = now + size * step
        if size * np.abs(step).max() < 1e-6:
            break
    return now[:marks], now[marks:]


def _probabilities(texts: pa.Array, model: Model) -> np.ndarray:
    x = _inputs(*text_weights(texts, model.stems, model.weights), model.factors)
    return 1 / (1 + np.exp(-np.clip(x @ model.coefficients, -30, 30)))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, score)`` per row of ``docs(doc_id, text)``: the probability that the text is toxic.

    Null texts count as empty; other columns are ignored.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(_probabilities(rows.column("text"), model))], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def without_toxic(docs: DataFrame, model: Model, most: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose ``text`` scores below ``most``, with all their columns."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            yield rows.filter(pa.array(_probabilities(rows.column("text"), model) < most))

    return docs.mapInArrow(run, docs.schema)
