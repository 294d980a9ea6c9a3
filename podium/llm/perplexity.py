"""Quality rules: repeated-phrase and length checks, then an n-gram perplexity band per language.

The language model is a modified Kneser-Ney model of ``ORDER`` bytes of UTF-8.  Every
byte stands for itself, so no two characters are taken for the same.  Spark counts the
n-grams of every different text.  A language has at most 256 ** 3 of them however large
the corpus grows, so its model always fits in memory: sorted keys with their
log-probabilities.

A text is judged by the median of its windows of ``WINDOW`` bytes, so a foreign quote
or a serial number does not condemn it, while marks after every word do.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.tables import settled
from podium.llm.words import mixed, slices, span_digests, split_words, sums, text_bytes

ORDER, BITS = 3, 8
WINDOW = 100
SYMBOLS = b"#[*$%&|<>]"
FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: Share of ordinary texts that a band may reject, were they normally distributed.
TOLERATED_LOSS = 0.02
#: Spread of the log-perplexity that a language is taken to have before its texts are seen, and how many texts that counts for.
USUAL_SPREAD, USUAL_TEXTS = 0.2, 20

_CLASSES = 1 << BITS
_CONTEXTS = _CLASSES ** (ORDER - 1)
#: Stands before a text; UTF-8 has no such byte.
_START = 0xFF
#: N-grams a task gathers before it adds them up.
_HELD = 1 << 20


def text_measures(texts: pa.Array) -> dict[str, np.ndarray]:
    """Per text: words, code points in words, symbols, repeated lines and words in repeated three-word windows."""
    words = split_words(texts)
    data, offsets = words.data, words.offsets
    n = len(words.counts)
    letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    return {
        "n_words": words.counts,
        "word_chars": sums(letters[words.ends] - letters[words.starts], words.first),
        "n_symbols": sums(symbol[data], offsets),
        "n_dup_lines": _repeated_lines(words),
        "n_repeat_words": np.bincount(words.owner[_in_repeats(words, 3)], minlength=n),
    }


def _repeated_lines(words) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    breaks = np.flatnonzero(words.data == 10)
    begins = np.unique(np.concatenate([words.offsets[:-1], breaks + 1]))
    begins = begins[begins < len(words.data)]
    ends = np.minimum(np.append(begins[1:], len(words.data)), np.append(breaks, len(words.data))[
        np.searchsorted(breaks, begins)])
    full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, begins)
    begins, ends = begins[full], ends[full]
    owner = np.searchsorted(words.offsets, begins, "right") - 1
    key = mixed(span_digests(words.eight, begins, ends) + mixed(owner.astype(np.uint64)))
    _, kept = np.unique(key, return_index=True)
    count = len(words.counts)
    return np.bincount(owner, minlength=count) - np.bincount(owner[kept], minlength=count)


def _in_repeats(words, size: int) -> np.ndarray:
    """Which words lie in a window of ``size`` words that their text holds twice or more."""
    at, digest = words.shingles(size)
    key = mixed(digest + mixed(words.owner[at].astype(np.uint64)))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    repeated = at[order[np.append(same, False) | np.insert(same, 0, False)]] if len(at) else at
    covered = np.zeros(len(words.starts), bool)
    for k in range(size):
        covered[repeated + k] = True
    return covered


def _ngram_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at every byte, each text preceded by start marks, and the texts' offsets."""
    data, offsets = text_bytes(texts)
    classes = data.astype(np.int32)
    codes = classes.copy()
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets)) if len(data) else np.zeros(0, int)
    for back in range(1, ORDER):
        earlier = np.full(len(data), _START, np.int32)
        earlier[back:] = classes[:-back]
        earlier[place < back] = _START
        codes |= earlier << (BITS * back)
    return codes, offsets


def count_ngrams(docs: DataFrame) -> DataFrame:
    """``(lang, ngram, n)`` over all texts of ``docs(text, lang)``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str | None, list[tuple[np.ndarray, np.ndarray]]] = {}
        size = 0
        for rows in slices(batches):
            for lang, part in _by_language(rows):
                seen = np.unique(_ngram_codes(part.column("text"))[0], return_counts=True)
                held.setdefault(lang, []).append(seen)
                size += len(seen[0])
            if size > _HELD:
                yield from map(_added, held.items())
                held, size = {}, 0
        yield from map(_added, held.items())

    counted = docs.select("lang", "text").mapInArrow(run, "lang string, ngram int, n long")
    return counted.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))


def _added(item: tuple[str | None, list[tuple[np.ndarray, np.ndarray]]]) -> pa.RecordBatch:
    """One language's n-grams, each once with the sum of its counts."""
    lang, parts = item
    ngrams, counts = (np.concatenate(x) for x in zip(*parts))
    seen, place = np.unique(ngrams, return_inverse=True)
    total = np.bincount(place, counts, len(seen)).astype(np.int64)
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen.astype(np.int32)), pa.array(total)],
                                      names=["lang", "ngram", "n"])


def _by_language(rows: pa.RecordBatch) -> Iterator[tuple[str | None, pa.RecordBatch]]:
    langs = rows.column("lang").to_pylist()
    for lang in dict.fromkeys(langs):
        yield lang, rows.filter(pa.array([x == lang for x in langs]))


@dataclass(frozen=True)
class Model:
    """One language's n-gram probabilities: what was seen in sorted arrays, the rest by shorter context."""

    keys: np.ndarray      # n-grams seen, sorted
    logs: np.ndarray      # log-probability of each one's last byte
    backoff: np.ndarray   # per context, log of the share left for unseen n-grams
    lower: np.ndarray     # log-probability of the last byte after one byte less

    def lookup(self) -> Callable[[np.ndarray], np.ndarray]:
        """A function from any n-grams to their log-probabilities.

        Its table has a row for each context seen and, for all others, one for each context that is one byte shorter.
        """
        lower = self.lower.reshape(-1, _CLASSES)
        seen = np.unique(self.keys >> BITS)
        row = len(seen) + np.arange(_CONTEXTS) % len(lower)
        row[seen] = np.arange(len(seen))
        table = np.concatenate([self.backoff[seen, None] + lower[seen % len(lower)], lower])
        table[row[self.keys >> BITS], self.keys & (_CLASSES - 1)] = self.logs
        return lambda codes: table[row[codes >> BITS], codes & (_CLASSES - 1)]


def kneser_ney(ngrams: np.ndarray, counts: np.ndarray) -> Model:
    """Estimate a modified Kneser-Ney model from the n-grams seen (sorted) and their counts.

    The highest order uses the counts, lower orders the number of different
    bytes seen before; one, two and more sightings have their own
    discounts, and what is discounted goes to the next lower order.
    """
    prob = np.full(_CLASSES, 1 / _CLASSES)
    for order in range(1, ORDER + 1):
        if order == ORDER:
            keys, table = ngrams, counts
        else:
            longer = np.unique(ngrams & (_CLASSES ** (order + 1) - 1))
            keys, table = np.unique(longer & (_CLASSES ** order - 1), return_counts=True)
        lower = prob
        n1, n2, n3, n4 = ((table == k).sum() + 0.5 for k in (1, 2, 3, 4))
        share = n1 / (n1 + 2 * n2)
        discounts = np.clip([0, 1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3],
                            [0, 0.1, 0.1, 0.1], [0, 0.9, 1.9, 2.9])
        cut = discounts[np.minimum(table, 3)]
        context = keys >> BITS
        total, freed = (np.bincount(context, x, _CLASSES ** (order - 1)) for x in (table, cut))
        left = np.where(total > 0, freed / np.maximum(total, 1), 1)
        seen = (table - cut) / total[context] + left[context] * lower[keys & (len(lower) - 1)]
        if order < ORDER:
            prob = (left[:, None] * np.resize(lower, (len(left), _CLASSES))).ravel()
            prob[keys] = seen
    return Model(ngrams, np.log(seen), np.log(left), np.log(prob))


def fit(docs: DataFrame) -> dict[str | None, Model]:
    """One model per value of ``lang``, null included, from all texts of ``docs(text, lang)``."""
    def estimate(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ngram")
        model = kneser_ney(rows["ngram"].to_numpy(), rows["n"].to_numpy())
        parts = {"keys": model.keys.astype(np.int32)} | {
            name: getattr(model, name).astype(np.float32) for name in ("logs", "backoff", "lower")}
        return pd.DataFrame({"lang": rows["lang"].iloc[:1].to_numpy()} | {k: [v.tobytes()] for k, v in parts.items()})

    models = count_ngrams(docs).groupBy("lang").applyInPandas(
        estimate, "lang string, keys binary, logs binary, backoff binary, lower binary")
    return {row["lang"]: Model(np.frombuffer(row["keys"], np.int32),
                               *(np.frombuffer(row[k], np.float32) for k in ("logs", "backoff", "lower")))
            for row in models.collect()}


def _first_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with every text once per language: that of the smallest ``doc_id``.

    Only the ids of further copies are joined, never texts with texts.
    """
    same = ["unknown", "lang", "digest"]
    marked = docs.select("doc_id", F.col("lang").isNull().alias("unknown"), F.coalesce("lang", F.lit("")).alias("lang"),
                         F.xxhash64("text").alias("digest"))
    repeated = marked.groupBy(same).agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    later = marked.join(repeated, same).where("doc_id > first").select("doc_id").distinct()
    return docs.join(settled(later, "later-copies"), "doc_id", "left_anti")


def _window_medians(loss: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the median over its windows of their mean loss a byte, and how many windows it has."""
    size = np.diff(offsets)
    windows = np.maximum(-(-size // WINDOW), 1)
    first = np.cumsum(windows) - windows
    place = np.arange(windows.sum()) - np.repeat(first, windows)
    begins = np.repeat(offsets[:-1], windows) + WINDOW * place
    ends = np.minimum(begins + WINDOW, np.repeat(offsets[1:], windows))
    total = np.concatenate([[0.0], np.cumsum(loss)])
    means = (total[ends] - total[begins]) / np.maximum(ends - begins, 1)
    means = means[np.lexsort((means, np.repeat(np.arange(len(size)), windows)))]
    return (means[first + (windows - 1) // 2] + means[first + windows // 2]) / 2, windows


def measured(docs: DataFrame, models: dict[str | None, Model]) -> DataFrame:
    """``docs(doc_id, text, lang)`` as the measures of each text and its typical log-loss a byte, null if it has none."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_of = lru_cache(4)(lambda lang: models[lang].lookup())
        for rows in slices(batches):
            for lang, part in _by_language(rows):
                measures = text_measures(part.column("text"))
                codes, offsets = _ngram_codes(part.column("text"))
                # A language may be known only by copies of a text that counts elsewhere.
                loss, windows = _window_medians(-log_of(lang)(codes) if lang in models else np.zeros(len(codes)), offsets)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("lang"), pa.array(loss, mask=np.diff(offsets) == 0), pa.array(windows),
                     *(pa.array(x.astype(np.int64)) for x in measures.values())],
                    names=["doc_id", "lang", "loss", "windows", *measures])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "lang", "text").mapInArrow(
        run, f"doc_id {kind}, lang string, loss double, windows long, n_words long, word_chars long, n_symbols long, "
             "n_dup_lines long, n_repeat_words long")


def _median(value: Column) -> Column:
    """An approximate median that lies midway between the two middle values."""
    return (F.percentile_approx(value, 0.5, 10000) - F.percentile_approx(-value, 0.5, 10000)) / 2


def judge_quality(docs: DataFrame, tolerated_loss: float = TOLERATED_LOSS) -> DataFrame:
    """Measures and verdict per row of ``docs(doc_id, text, lang)``.

    ``base_failed`` marks texts of fewer than 50 words and texts of which more
    than half the words lie in repeated three-word windows.  Of the rest, those
    whose perplexity lies outside their language's band are not ``kept``.  The
    band is centred on the median over the language's different texts that pass
    the base rules, and wide enough to lose ``tolerated_loss`` of them.  Half of
    their variance is taken to lie between texts, half to shrink with a text's
    length.  Null texts count as empty; a null language is a language of its
    own; other columns are ignored.
    """
    texts = docs.select("doc_id", "text", F.col("lang").cast("string").alias("lang"))
    failed = (F.col("n_words") < FEWEST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    judged = settled(measured(texts, fit(_first_copies(texts))).withColumn("base_failed", failed), "measures")
    passed = judged.where("not base_failed").drop("doc_id").distinct()  # copies have equal measures
    middle = settled(passed.groupBy("lang").agg(_median(F.col("loss")).alias("middle")), "middles")
    same = F.col("l.lang").eqNullSafe(F.col("r.lang"))
    away = F.abs(F.col("loss") - F.col("middle"))
    shrunk = lambda spread: (F.pow(spread * 1.4826, 2) * F.count("*") + USUAL_TEXTS * USUAL_SPREAD ** 2) / (F.count("*") + USUAL_TEXTS)
    spreads = settled(passed.alias("l").join(middle.alias("r"), same).groupBy("l.lang", "middle").agg(
        shrunk(_median(away)).alias("between"), shrunk(_median(away * F.sqrt("windows"))).alias("within")), "spreads")
    reach = NormalDist().inv_cdf(1 - tolerated_loss / 2)
    inside = F.coalesce(away <= reach * F.sqrt((F.col("between") + F.col("within") / F.col("windows")) / 2), F.lit(False))
    return (judged.alias("l").join(spreads.alias("r"), same, "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & inside).alias("kept"), F.exp("loss").alias("perplexity"), "l.lang"))
