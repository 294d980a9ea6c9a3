"""Scoring, sampling and filtering operators on small rows (all texts and hosts are made up)."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from podium.llm import hosts, language_model, languages, mixing, perplexity, shards, toxicity, trie

SPACE = r"[^\x20\x09-\x0D]+"


def test_shards_are_exact_uniform_and_repeatable(spark):
    rows = spark.range(4003).selectExpr("id", "id % 7 as shard", "if(id % 5 = 0, null, id) as key")
    first = shards.shuffled_shards(rows, "key", 40, seed=1).collect()
    assert sorted(first) == sorted(shards.shuffled_shards(rows.repartition(3), "key", 40, seed=1).collect())
    slots = {}
    for row in first:
        slots.setdefault(row.shard, []).append(row.slot)
    assert len(slots) == 40 and {len(s) for s in slots.values()} == {100, 101}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(r.id for r in first) == list(range(4003))
    other = {r.id: r.shard for r in shards.shuffled_shards(rows, "id", 40, seed=2).collect()}
    means = [np.mean([i for i, s in other.items() if s == k]) for k in range(40)]
    assert max(abs(m - 2001) for m in means) < 5 * 4003 / math.sqrt(12 * 100)
    assert shards.shuffled_shards(rows.limit(0), "id", 40).count() == 0
    assert shards.shuffled_shards(rows.limit(3), "id", 40).count() == 3


@pytest.mark.parametrize("block_rows", [20, 10 ** 6])
def test_large_shards_are_numbered_in_cells(spark, monkeypatch, block_rows):
    monkeypatch.setattr(shards, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(shards, "FEWEST_BLOCKS", 128)
    rows = spark.range(2000).selectExpr("if(id < 700, null, id) as key", "id as cell", "if(id % 2 = 0, 'x', null) as text")
    found = shards.shuffled_shards(rows, "key", 3, seed=4)
    assert found.columns == ["key", "cell", "text", "shard", "slot"]
    places = {r.cell: (r.shard, r.slot) for r in found.collect()}
    assert sorted(places.values()) == [(k, n) for k, size in enumerate((667, 667, 666)) for n in range(size)]
    again = {r.cell: (r.shard, r.slot) for r in shards.shuffled_shards(rows.repartition(5), "key", 3, seed=4).collect()}
    assert again == places
    monkeypatch.setattr(shards, "BLOCK_ROWS", 30)  # as many blocks, other cells: the order stays
    assert {r.cell: (r.shard, r.slot) for r in shards.shuffled_shards(rows, "key", 3, seed=4).collect()} == places


def test_hypergeometric_draws_follow_the_distribution(spark):
    number = lambda n: F.lit(n).cast("long")
    draw = shards._hypergeometric(number(30), number(12), number(10), F.xxhash64("id"))
    found = Counter(r[0] for r in spark.range(20000).select(draw).collect())
    for k in range(11):
        chance = math.comb(12, k) * math.comb(18, 10 - k) / math.comb(30, 10)
        assert abs(found[k] / 20000 - chance) < 5 * math.sqrt(chance / 20000) + 1e-9


def test_mixture_meets_capped_targets(spark):
    rng = random.Random(3)
    sizes = {"a": 40, "b": 3000, "c": 900, None: 10, "e": 0}
    rows = [(i, source, rng.choice([1, 5, 60, 200])) for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    found = mixing.repetitions(spark.createDataFrame(rows, "doc_id long, source string, words long")).collect()
    assert len(found) == len(rows)
    words, taken, target = Counter(), Counter(), {}
    for r in found:
        words[r.source] += r.words
        taken[r.source] += r.words * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    total, weight = sum(words.values()), {"a": 5, "b": 2, "c": 1, None: 5}
    expected, open_ = {}, dict(weight)
    while open_:
        left = total - sum(expected.values())
        share = {s: left * w / sum(open_.values()) for s, w in open_.items()}
        full = [s for s in share if share[s] > 3 * words[s]]
        expected |= {s: 3 * words[s] for s in full} if full else share
        open_ = {s: w for s, w in open_.items() if s in full or full} if full else {}
        for s in full:
            open_.pop(s)
    assert target == pytest.approx(expected)
    assert all(abs(taken[s] - target[s]) <= 60 for s in words)
    empty = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mixing.mixed(empty).collect() == []


def test_url_rules_and_reputation(spark):
    urls = ["http://A.net/x", "https://m.Example.net/en/1?q#z", "http://example.net", "x://example.com/de/", "ftp://b.org/fr/9",
            None, "no scheme", "http://badexample.com/de/", "http://spam.com/?http://u.net/", "http://fine.com:80/a"]
    pages = spark.createDataFrame(list(enumerate(urls)) + [(100 + i, f"http://{'spam' if i % 2 else 'fine'}.com/{i}")
                                                          for i in range(400)], "page_id long, url string")
    outcomes = spark.createDataFrame([(100 + i, i % 2) for i in range(400)] + [(100, None)], "page_id long, bad int")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in hosts.judge_urls(pages, outcomes).collect()}
    assert [found[i] for i in range(9)] == [
        ("a.net", "/x", "net/", "block"), ("m.example.net", "/en/1", "example.net/en/", "allow"),
        ("example.net", "", None, "allow"), ("example.com", "/de/", "example.com/de/", "block"),
        ("b.org", "/fr/9", "org/fr/", "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("badexample.com", "/de/", None, "allow"), ("spam.com", "/", None, "block")]
    assert len(found) == len(urls) + 400
    assert {r.verdict for r in hosts.judge_urls(pages, outcomes.limit(0)).where("rule is null").collect()} == {"allow"}


def test_host_posteriors_equal_a_plain_computation(spark):
    rng = random.Random(5)
    names = [f"{'abc'[i % 3]}.site{i % 7}.{['com', 'co.uk', 'org'][i % 7 % 3]}" for i in range(21)] + ["lone.de"]
    pages = [(i, rng.choice(names)) for i in range(900)] + [(900, "unseen.org")]
    bad = {i: int(rng.random() < (0.8 if "site1" in name else 0.2)) for i, name in pages[:700]}
    found = hosts.reputations(spark.createDataFrame(pages, "page_id long, host string"),
                              spark.createDataFrame(list(bad.items()), "page_id long, bad int")).collect()

    suffix = lambda host: "co.uk" if host.endswith(".co.uk") else host.split(".")[-1]
    domain = lambda host: ".".join(host.split(".")[-2 - suffix(host).count("."):])
    above = {None: (sum(bad.values()) + 0.5) / (len(bad) + 1)}
    for level, parent in ((suffix, lambda host: None), (domain, suffix), (lambda host: host, domain)):
        groups = {}
        for i, host in pages:
            group = groups.setdefault(level(host), [above[parent(host)], 0, 0])
            group[1] += i in bad
            group[2] += bad.get(i, 0)
        seen = [(m, n, k) for m, n, k in groups.values() if n]
        gap = sum((k - n * m) ** 2 / n - m * (1 - m) for m, n, k in seen)
        alike = min(max(gap / sum(m * (1 - m) * (n - 1) for m, n, k in seen), 1e-3), 0.5)
        strength = 1 / alike - 1
        above = {name: (m * strength + k) / (strength + n) for name, (m, n, k) in groups.items()}
        weight = {name: strength + n for name, (m, n, k) in groups.items()}
    assert {r.host: r.bad_share for r in found} == pytest.approx(above)
    limits = {h: max(0, m - 1.645 * math.sqrt(m * (1 - m) / (weight[h] + 1))) for h, m in above.items()}
    assert {r.host: r.bound for r in found} == pytest.approx(limits)
    no_pages = spark.createDataFrame([], "page_id long, url string")
    assert hosts.judge_urls(no_pages, spark.createDataFrame(list(bad.items()), "page_id long, bad int")).collect() == []


def test_grammar_reads_clauses():
    def weigh(*classes):
        factors = np.exp(toxicity.MARKS @ toxicity.USUAL_FACTORS)[toxicity.clause_marks(list(classes))]
        return sum(3.0 * f for f, c in zip(factors, classes) if c in (toxicity.INSULT, toxicity.THREAT))

    plain = weigh(toxicity.INSULT)
    assert weigh(toxicity.TARGET, toxicity.OTHER, toxicity.INSULT) > plain
    assert weigh(toxicity.NEGATION, toxicity.INSULT) < plain
    assert weigh(toxicity.REPORT, toxicity.OTHER, toxicity.INSULT) < plain
    assert weigh(toxicity.INTENT, toxicity.THREAT) > weigh(toxicity.THREAT)


def test_toxicity_is_learned_from_labels(spark):
    rng = random.Random(1)
    rows = []
    for i in range(600):
        text = [rng.choice(["river", "stone", "market", "window", "sings"]) for _ in range(30)]
        if i % 4 == 0:
            text[rng.randrange(30)] = "grumblefoot"  # an invented insult
        rows.append((i, " ".join(text) + str(i), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.select("doc_id", "text"), docs.where("doc_id < 400").select("doc_id", "toxic"))
    found = {r.doc_id: r.score for r in toxicity.score(docs.select("doc_id", "text"), model).collect()}
    assert all((found[i] >= 0.5) == bool(toxic) for i, _, toxic in rows if i >= 400)
    odd = spark.createDataFrame([(1, None), (2, ""), (2, ""), (None, "...")], "doc_id long, text string")
    assert all(0 <= r.score < 0.5 for r in toxicity.score(odd, model).collect())
    none = toxicity.fit(odd, docs.limit(0).select("doc_id", "toxic"))
    assert toxicity.score(odd, none).count() == 4


def test_labels_teach_what_negation_and_reports_are_worth(spark):
    rng = random.Random(2)
    calm = ["river", "stone", "market", "window", "sings", "garden", "letter"]
    forms = ["you grumblefoot", "never a grumblefoot", "anna said grumblefoot", *["river"] * 9]  # an invented insult
    rows = []
    for i in range(1200):
        text = [*rng.choices(calm, k=20), ".", *rng.choices(calm, k=3), forms[i % 12] + ",", *rng.choices(calm, k=15), str(i)]
        rows.append((i, " ".join(text), int(i % 12 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.select("doc_id", "text"), docs.where("doc_id < 900").select("doc_id", "toxic"))
    found = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert all((found[i] >= 0.5) == bool(toxic) for i, _, toxic in rows if i >= 900)

    # Read word by word, the grammar gives the same scores.
    stems = {int(s).to_bytes(8, "little").rstrip(b"\0"): w for s, w in zip(model.stems, model.weights)}
    idle, targeted, negated, reported = np.exp(model.factors)
    kinds = {word: kind for kind, text in toxicity.LEXICON.items() for word in text.split()}
    for i, text, _ in rows[:60]:
        total = 0.0
        for clause in re.split(r"(?<=[.,;:!?])\s", text):
            words = [w.strip(".,") or w for w in clause.split()]
            near = lambda kind, at, reach: any(kinds.get(w) == kind for w in words[max(0, at - reach): at])
            for at, word in enumerate(words):
                known = [w for size in toxicity.STEM_BYTES if len(word) >= size and (w := stems.get(word.encode()[:size]))]
                if known and word not in kinds:
                    total += (known[-1] * (targeted if near(toxicity.TARGET, at, 5) else 1)
                              * (negated if near(toxicity.NEGATION, at, 2) else 1) * (reported if near(toxicity.REPORT, at, 99) else 1))
        logit = model.coefficients @ [1, math.log1p(total), total / math.sqrt(len(text.split()) + 10)]
        assert found[i] == pytest.approx(1 / (1 + math.exp(-logit)))


def test_expected_label_changes_equal_enumeration():
    rng = np.random.default_rng(3)
    scores, moves, first = rng.normal(size=(9, 3)), rng.normal(size=(3, 3)), np.array([0, 4, 5, 9])
    found, so_far = languages.forward_backward(scores, first, moves)
    inside = np.array([1, 2, 3, 6, 7, 8])
    expected = np.zeros((3, 3))
    for a, b in zip(first, first[1:]):
        paths = list(itertools.product(range(3), repeat=int(b - a)))
        chances = np.array([math.exp(sum(scores[a + i, x] for i, x in enumerate(p)) + sum(moves[x] for x in zip(p, p[1:])))
                            for p in paths])
        for path, chance in zip(paths, chances / chances.sum()):
            for pair in zip(path, path[1:]):
                expected[pair] += chance
    assert np.allclose(languages.expected_moves(found, so_far, inside, moves), expected)


def test_language_training_texts_are_bounded_in_bytes(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "laro" * (i + 1), "xy"[i % 2]) for i in range(40)] + [(50, None, "x"), (51, "a", None)],
                                 "doc_id long, text string, lang string")
    monkeypatch.setattr(languages, "train", lambda texts, named: list(zip(texts, named)))
    chosen = languages.fit(docs, most=15, most_bytes=400)
    for lang in "xy":
        sizes = [len(t) for t, named in chosen if named == lang]
        assert 3 <= len(sizes) <= 15 and sum(sizes) <= 400 and max(sizes) <= 100


def test_marginals_equal_one_long_pass():
    rng = np.random.default_rng(0)
    scores, moves, first = rng.normal(size=(300, 3)), rng.normal(size=(3, 3)), np.array([0, 0, 1, 40, 104, 300])
    found = languages.marginals(scores, first, moves)
    for a, b in zip(first, first[1:]):
        ahead, behind = np.ones((b - a, 3)), np.ones((b - a, 3))
        for i in range(b - a):
            ahead[i] = (ahead[i - 1] @ np.exp(moves) if i else 1) * np.exp(scores[a + i])
            ahead[i] /= ahead[i].sum()
        for i in range(b - a - 2, -1, -1):
            behind[i] = np.exp(moves) @ (np.exp(scores[a + i + 1]) * behind[i + 1])
            behind[i] /= behind[i].sum()
        both = ahead * behind
        assert np.allclose(found[a:b], both / both.sum(1, keepdims=True))


def test_languages_on_code_switched_text(spark):
    rng = random.Random(4)
    speak = {"x": ["laro", "mino", "taro", "savo"], "y": ["brekh", "stroth", "gnulk", "pforz"]}
    rows = [(i, " ".join(rng.choices(speak["xy"[i % 2]], k=50)), "xy"[i % 2]) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.fit(docs)
    odd = [(0, None), (1, "12 !? 3"), (2, "laro mino savo taro brekh"), (3, "Gnulk stroth, pforz laro"), (4, "")]
    found = languages.identify(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()
    assert [r.lang_pred for r in sorted(found)] == ["und", "und", "x", "y", "und"]
    assert languages.identify(docs, languages.fit(docs.limit(0))).where("lang_pred <> 'und'").count() == 0


def test_elias_fano_round_trip():
    rng = np.random.default_rng(1)
    for size, universe in ((1, 5), (1000, 1 << 48), (5000, 20000), (300, 301)):
        values = np.sort(rng.choice(universe if universe < 10 ** 6 else 10 ** 6, size, replace=False)).astype(np.uint64)
        coded = trie.EliasFano(values, universe)
        assert (coded.get(np.arange(size)) == values).all()
        asked = np.concatenate([values, values + np.uint64(1)])
        expected = [int(np.flatnonzero(values == v)[0]) if v in values else -1 for v in asked]
        assert coded.find(asked).tolist() == expected


@pytest.mark.parametrize("frequent", [4, 1000, 10 ** 9])
def test_language_model_counts_every_word(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    rng = random.Random(6)
    texts = [" ".join(f"W{int(rng.paretovariate(0.7))}" for _ in range(rng.randint(0, 60))) for _ in range(80)] + [None, "new"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in language_model.score_texts(docs, "doc_id < 60").collect()}
    tokens = [re.findall(SPACE, (t or "").lower()) + [None] for t in texts]
    counts = Counter(w for t in tokens[:60] for w in t)
    total, different = sum(counts.values()), len(counts)
    for i, own in enumerate(tokens):
        base = sum(math.log10((counts[w] + 1) / (total + different + 1)) for w in own)
        assert found[i].base_score == pytest.approx(base) and found[i].train_tokens == total
        assert (found[i].n_tokens, found[i].n_known) == (len(own), sum(counts[w] > 0 for w in own))
        assert found[i].score < 0
    unseen = range(60, 80)  # adding one to counts flatters texts the model was made of
    assert sum(found[i].score for i in unseen) > sum(found[i].base_score for i in unseen)


@pytest.mark.parametrize("frequent, gathered", [(20, 1 << 21), (1000, 50), (10 ** 9, 1 << 21)])
def test_language_model_uses_every_pair(spark, monkeypatch, frequent, gathered):
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    monkeypatch.setattr(language_model, "_GATHERED", gathered)
    monkeypatch.setattr(language_model, "_SLICE", 3000)
    rng = random.Random(9)
    texts = []
    for _ in range(90):  # each of 700 words has two usual successors
        text = [rng.randrange(700)]
        while len(text) < 80:
            text.append((text[-1] * 3 + rng.randrange(2)) % 700 if rng.random() < 0.9 else rng.randrange(900))
        texts.append(" ".join(f"w{k}" if k % 9 else "the" for k in text))
    docs = spark.createDataFrame([(i // 2, t) for i, t in enumerate(texts)], "doc_id long, text string")
    tokens = [[None, *t.split(), None] for t in texts]
    words = Counter(w for t in tokens[:70] for w in t[1:])
    pairs = Counter(p for t in tokens[:70] for p in zip(t, t[1:]))
    total = sum(words.values())
    once, twice = (sum(n == k for n in words.values()) for k in (1, 2))
    discount = (once + 0.5) / (once + 2 * twice + 1)
    def chance(a, b):
        own = (words[b] - discount if words[b] else discount * len(words)) / total
        return (pairs[a, b] + language_model.PRIOR * own) / (words[a] + language_model.PRIOR)
    expected = sorted((i // 2, sum(math.log10(chance(a, b)) for a, b in zip(t, t[1:]))) for i, t in enumerate(tokens))
    found = sorted((r.doc_id, r.score) for r in language_model.score_texts(docs, "doc_id < 35").collect())
    assert [s for _, s in found] == pytest.approx([s for _, s in expected], abs=0.03)


def test_text_measures_equal_brute_force(spark):
    rng = random.Random(7)
    texts = ["".join(rng.choices(["a", "b", "é", "#", " ", " ", "\n", "\t", "a b\n"], k=rng.randint(0, 80))) for _ in range(200)]
    texts += ["", None, "\n\n", "x " * 200]
    docs = spark.createDataFrame([(i, t, "q" if i % 2 else None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    for row in perplexity.judge_quality(docs).collect():
        text = texts[row.doc_id] or ""
        split = re.findall(SPACE, text)
        lines = [line for line in text.split("\n") if re.search(SPACE, line)]
        windows = Counter(tuple(split[i:i + 3]) for i in range(len(split) - 2))
        covered = {i + k for i in range(len(split) - 2) if windows[tuple(split[i:i + 3])] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(split), sum(map(len, split)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == (len(split) < 50 or 100 * len(covered) > 50 * len(split))
        assert not (row.kept and row.base_failed)


def test_kneser_ney_sums_to_one():
    rng = np.random.default_rng(2)
    ngrams, counts = np.unique(rng.integers(0, 256 ** 3, 5000) % 40000, return_counts=True)
    logs = perplexity.kneser_ney(ngrams, counts).lookup()(np.arange(256 ** 3))
    assert np.allclose(np.exp(logs).reshape(-1, 256).sum(1), 1)


def test_every_character_counts_for_itself(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("абвгдежзи", k=rng.randint(2, 9))) for _ in range(50)]
    text = lambda: " ".join(rng.choices(words, k=150))
    rows = [(i, text()) for i in range(200)]
    # Made-up texts in which three usual letters are replaced by ones that do not occur elsewhere.
    rows += [(300 + i, text().translate({ord(c): ord(c) + 13 for c in "абв"})) for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang", F.lit("x"))
    found = {r.doc_id: r.perplexity for r in perplexity.judge_quality(docs).collect()}
    assert min(found[300 + i] for i in range(4)) > 1.2 * max(found[i] for i in range(200))


def test_perplexity_band_rejects_marked_up_texts_only(spark):
    rng = random.Random(8)
    alphabets = {"a": "aeinrstlo", "b": "абвгдежзи"}
    words = {k: ["".join(rng.choices(v, k=rng.randint(2, 9))) for _ in range(50)] for k, v in alphabets.items()}
    often = [1 / (k + 1) for k in range(50)]
    text = lambda lang: " ".join(rng.choices(words[lang], often, k=rng.randint(60, 300))) + "."
    rows = [(i, text("ab"[i % 2]), "ab"[i % 2]) for i in range(300)]
    rows += [(400 + i, text("ab"[i % 2]).replace(" ", " | " if i < 4 else "$$$ "), "ab"[i % 2]) for i in range(8)]
    found = {r.doc_id: r.kept for r in perplexity.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert not any(found[400 + i] for i in range(8))
    assert sum(found[i] for i in range(300)) >= 0.95 * 300

    # Most texts of a language being copies, or there being only two, rejects nothing.
    copied = text("a")
    rows = [(i, copied if i < 60 else text("a"), None) for i in range(100)] + [(200, text("a"), "c"), (201, text("b"), "c")]
    verdicts = perplexity.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert verdicts.where("kept").count() == 102


def test_long_spans_are_digested_in_pieces():
    import pyarrow as pa
    from podium.llm.words import split_words
    rng = random.Random(1)
    long = "".join(rng.choices("abc", k=3_000_000))
    texts = [long, long[:-1] + "d", long[512:1024] + long[:512] + long[1024:], long, long[:512], long[:513]]
    digests = split_words(pa.array([" x ".join(texts)])).digests[::2].tolist()
    assert digests[0] == digests[3] and len(set(digests)) == 5


@pytest.mark.parametrize("operator", [perplexity.judge_quality, lambda d: language_model.score_texts(d, F.lit(True))])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string, lang string")).collect() == []
