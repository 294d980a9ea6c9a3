"""Repeated stretches, text quality and filter reports against brute force (all texts are made up)."""

import hashlib
import random
import re
from itertools import permutations

import numpy as np
import pytest

from podium.llm import filter_audit, periodic_runs, quality, queries

WORD = r"[^\x20\x09-\x0D]+"


def plain_runs(words):
    """Every run as (start, length, period), by comparing all words at all distances."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(6, 4 * period):
                found.setdefault((at, end + period), period)
            at = max(end, at + 1)
    return sorted(((a, b - a, q) for (a, b), q in found.items()), key=lambda r: (r[0], r[2]))


def stuttering_words(rng, most):
    words = []
    while len(words) < rng.choice([0, 5, 30, most]):
        unit = [rng.choice("abcdefghi"[: rng.choice([1, 2, 3, 9])]) for _ in range(rng.choice([1, 1, 2, 3, 7, 20]))]
        words += (unit * 12)[: rng.randint(1, 12 * len(unit))]
    return words


def test_transform_finds_every_occurrence():
    rng = np.random.default_rng(4)
    for size in (1, 2, 8, 64):
        blocks = rng.integers(1, 3, (50, size)).astype(np.uint64) * np.uint64(900_000_001)
        windows = rng.integers(1, 3, (50, 2 * size)).astype(np.uint64) * np.uint64(900_000_001)
        windows[::2, size // 2: size // 2 + size] = blocks[::2]
        expected = [[bool((w[d: d + size] == b).all()) for d in range(size)] for b, w in zip(blocks, windows)]
        assert periodic_runs.occurrences(blocks, windows).tolist() == expected
        assert (periodic_runs.inverse_transform(periodic_runs.transform(windows)) == windows).all()


def test_runs_equal_all_comparisons(spark):
    rng = random.Random(2)
    texts = {i: rng.choice([" ", "\n\t ", " "]).join(stuttering_words(rng, 200)) for i in range(300)}
    texts |= {900: None, 901: "", 902: " \n", 903: "a " * 6, 904: "a " * 5, 905: " ñandú ñandú\x0bñandú ñandú ñandú\tñandú x "}
    rows = spark.createDataFrame([(i, t, 7) for i, t in texts.items()], "doc_id long, text string, runs int")
    found = {r.doc_id: r for r in periodic_runs.periodic_runs(rows).collect()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        words = re.findall(WORD, text or "")
        runs = plain_runs(words)
        assert [tuple(r) for r in found[i].runs] == runs
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert periodic_runs.periodic_runs(rows.limit(0)).count() == 0


def test_long_text_with_one_long_period(spark):
    rng = random.Random(6)
    unit = [str(rng.random()) for _ in range(30_000)]
    text = " ".join(["start"] + unit * 4 + unit[:5] + ["end"])  # longer than a slice
    rows = spark.createDataFrame([(1, text), (2, "b b b b b b"), (3, text)], "doc_id long, text string").coalesce(1)
    found = {r.doc_id: r for r in periodic_runs.periodic_runs(rows).collect()}
    assert [tuple(r) for r in found[1].runs] == [(1, 120_005, 30_000)] == [tuple(r) for r in found[3].runs]
    assert found[1].collapsed == " ".join(["start"] + unit + ["end"]) and found[2].collapsed == "b"


def test_digests_name_the_strongest_run(spark):
    rows = spark.createDataFrame([(1, "x " + "a b " * 4 + "c " * 7 + "d e " * 6), (2, None)], "doc_id long, text string")
    first, second = sorted(queries.run_digests(rows).collect())
    assert tuple(first)[:6] == (1, 3, 9, 7, 1, 7000)
    listed = "1,8,2\n9,7,1\n16,12,2\n"
    assert first.runs_sha256 == hashlib.sha256(listed.encode()).hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(b"x a b c d e").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(second) == (2, 0, None, None, None, None, empty, empty)


def prose(rng):
    words = ["".join(rng.choice("aeinrst") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(20, 90))]
    return " ".join(w + rng.choice(["", "", "", ",", "."]) for w in words).capitalize()


def junk(rng):
    kind, words = rng.randrange(3), prose(rng).split()
    return [" | ".join(words), " ".join(w.upper() + "!!" for w in words), " ".join(w for w in words for _ in range(9))][kind]


def test_quality_separates_texts_not_learned_from(spark):
    rng = random.Random(9)
    rows = [(i, junk(rng) if i % 5 == 0 else prose(rng), int(i % 5 != 0)) for i in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(700, None), (701, ""), (701, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 3] + [(0, None), (9999, 1)], "doc_id long, quality int")
    described = quality.describe(docs).cache()
    model = quality.fit(described, labels)
    found = quality.score(described, model).collect()
    assert len(found) == 603 and all(0 <= r.score <= 1 for r in found)
    score = {r.doc_id: r.score for r in found}
    held = [r for r in rows if r[0] % 3 == 0]
    assert np.mean([(score[i] >= 0.3) == good for i, _, good in held]) > 0.97

    # The densities are those of a normal distribution with the same means and covariances.
    x = np.array([r.statistics for r in described.orderBy("doc_id").limit(600).collect()])
    good = np.array([r[2] for r in rows])
    learned = np.array([r[0] % 3 != 0 for r in rows])
    parts = [x[learned & (good == k)] for k in (0, 1)]
    own = [np.cov(p.T, bias=True) for p in parts]
    pooled = sum(len(p) * c for p, c in zip(parts, own)) / learned.sum()
    logs = []
    for part, covariance in zip(parts, own):
        c = (1 - quality.POOLED) * covariance + quality.POOLED * pooled
        c = (1 - quality.DIAGONAL) * c + np.diag(quality.DIAGONAL * np.diag(c) + 1e-3 * np.diag(pooled) + 1e-6)
        off = x - part.mean(axis=0)
        logs.append(np.log(len(part)) - 0.5 * np.linalg.slogdet(c)[1] - 0.5 * np.einsum("ij,ij->i", off @ np.linalg.inv(c), off))
    assert model.log_ratio(x) == pytest.approx(logs[1] - logs[0], rel=1e-6, abs=1e-6)


def test_quality_without_labels_of_both_kinds(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    described = quality.describe(docs)
    one_kind = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    for labels in (one_kind, one_kind.limit(0)):
        model = quality.fit(described, labels)
        assert model is None
        assert {r.score for r in quality.score(described, model).collect()} == {0.5}
    assert quality.describe(docs.limit(0)).count() == 0


def test_statistics_do_not_depend_on_the_slice(spark):
    rng = random.Random(3)
    texts = [prose(rng), junk(rng), "", "one\ttwo\nthree", prose(rng) * 2]
    import pyarrow as pa
    together = quality.statistics(pa.array(texts))
    assert together == pytest.approx(np.concatenate([quality.statistics(pa.array([t])) for t in texts]))


def test_filter_report_equals_running_every_order(spark):
    rng = random.Random(12)
    words = lambda n, kinds: " ".join(rng.choice("abcdefgh") * rng.randint(1, kinds) for _ in range(n))
    texts = [words(rng.choice([3, 199, 200, 260]), rng.choice([2, 60])) + rng.choice(["", "", " #1", " ÄBC", " X" * 30])
             for _ in range(60)] + [None, "", "Ä" * 97 + "ABC", "Ä" * 96 + "ABCD"]
    rows = [(i, rng.choice(texts), rng.choice(["de", "en", None, ""])) for i in range(200)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 200, 2)] + [(4, 1, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(5)
    masks = filter_audit.failing_masks(docs)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit(masks, marks).collect()}

    marked = {i: ({q for j, q, _ in labels if j == i}, {t for j, _, t in labels if j == i}) for i, _, _ in labels}
    seen, judged = set(), []
    for i, text, part in rows:
        text = text or ""
        parts = re.findall(WORD, text)
        fails = {letter for letter, failed in zip("ABCDE", [
            len(parts) < 200, 100 * len(set(parts)) < 50 * len(parts),
            100 * len(re.findall("[A-Z]", text)) > 3 * len(text), re.search("[#$%&*|]", text), text in seen]) if failed}
        seen.add(text)
        good, toxic = marked.get(i, ((), ()))
        judged.append((part or "", fails, 1 in good, 1 in toxic))
    expected, total = {}, {}
    for part in {j[0] for j in judged}:
        own = [j for j in judged if j[0] == part]
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [j for j in left if letter in j[1]]
                left = [j for j in left if letter not in j[1]]
                total[part, letter] = total.get((part, letter), 0) + len(gone)
                expected[part, "".join(order), step] = (
                    len(left), len(gone), sum(letter in j[1] for j in own) - len(gone), sum(j[1] == {letter} for j in own),
                    sum(j[2] for j in gone), sum(j[3] for j in gone))
    expected = {k: v + (total[k[0], k[1][k[2] - 1]],) for k, v in expected.items()}
    assert found == expected
    assert filter_audit.audit(masks.limit(0), marks).count() == 0
