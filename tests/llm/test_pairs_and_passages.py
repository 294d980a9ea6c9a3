"""Operators that compare documents, against brute-force versions on small rows (all texts are made up)."""

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from podium.llm import decontamination, simhash, substrings

SPACE = r"[^\x20\x09-\x0D]+"


def made_up_texts(count=60, seed=5):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 5, 40, 120]))) for _ in range(count)]
    for _ in range(25):  # near copies and shared passages
        words = rng.choice(texts).split(" ")
        words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(" ".join(words))
        texts.append(rng.choice(vocabulary) + " " + rng.choice(texts)[:150] + " " + rng.choice(vocabulary))
    return texts + ["", None, " \t\n", "x", "x", "A  b\tC\n\nd", "a b c d", "ab" * 200, "ab" * 150, texts[3], texts[3]]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i * 3, text, "extra") for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")


def words(text):
    return re.findall(SPACE, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_fingerprint(text):
    split = words(text)
    shingles = [" ".join(split[i:i + 3]) for i in range(max(len(split) - 2, 1))] if split else []
    digests = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(d >> bit & 1 for d in digests) > len(digests))


def test_near_duplicate_groups_equal_all_pairs(documents):
    rows = {r.doc_id: r.text for r in documents.collect()}
    prints = {i: plain_fingerprint(text) for i, text in rows.items()}
    group = {i: i for i in rows}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(rows, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    found = simhash.near_duplicate_groups(documents).withColumn("digits", simhash.hex_digits("fingerprint")).collect()
    assert {(r.doc_id, r.digits, r.component_id) for r in found} == {
        (i, f"{prints[i]:016x}", group[i]) for i in rows}
    kept = simhash.without_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


@pytest.mark.parametrize("text", ["a b\nc d e", "a\tb\tc\td", " a b c d\n", "a b c d", "\n", ""])
def test_fingerprint_of_a_text_alone(text):
    assert simhash.text_fingerprints(pa.array([text]), 3).tolist() == [plain_fingerprint(text)]


def test_large_buckets_lose_no_link(spark):
    centre = 0x0F0F3C3C5A5A9696
    prints = {centre ^ (1 << a) ^ (1 << b) for a in range(0, 64, 3) for b in range(a, 64, 5)} | {centre}
    table = spark.createDataFrame([(p - (p >> 63 << 64),) for p in prints], "fingerprint long")
    links = simhash.linked_fingerprints(table).collect()
    reached, open_ = {centre}, [centre]
    near = {}
    for a, b in ((a % 2 ** 64, b % 2 ** 64) for a, b in links):
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    while open_:
        for other in near.get(open_.pop(), set()) - reached:
            reached.add(other)
            open_.append(other)
    assert reached == prints
    assert len(links) < 20 * len(prints)


def test_passages_equal_brute_force(documents):
    seen, expected = {}, {}
    for doc_id, text, _ in sorted(documents.collect()):
        data = (text or "").encode()
        gone = [False] * len(data)
        starts = range(len(data) - substrings.LENGTH + 1)
        for at in starts:
            if seen.get(data[at:at + 50], doc_id) < doc_id:
                gone[at:at + 50] = [True] * 50
        for at in starts:
            seen.setdefault(data[at:at + 50], doc_id)
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        expected[doc_id] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    found = substrings.without_repeats(documents).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected
    assert any(removed for _, removed, _, _ in expected.values())


def without_covered_bytes(rows):
    first = {}
    for doc_id, text in rows:
        for at in range(len(text) - 49):
            first[text[at:at + 50]] = min(first.get(text[at:at + 50], doc_id), doc_id)
    for doc_id, text in rows:
        gone = {at + k for at in range(len(text) - 49) if first[text[at:at + 50]] < doc_id for k in range(50)}
        yield doc_id, "".join(c for at, c in enumerate(text) if at not in gone)


@pytest.mark.parametrize("ids", [range(120), [k % 50 for k in range(120)]], ids=["own ids", "shared ids"])
def test_passages_that_a_text_repeats_itself(spark, ids):
    rng = random.Random(1)
    source = "".join(rng.choices("abcdefgh ", k=2500))
    rows = []
    for doc_id in ids:
        parts = []
        for _ in range(rng.randint(1, 5)):
            at = rng.randrange(2300)
            parts += [source[at:at + rng.randint(20, 200)]] * rng.choice([1, 2]) + ["".join(rng.choices("xyz", k=5))]
        rows.append((doc_id, "".join(parts)))
    found = substrings.without_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(40)).collect()
    assert sorted((r.doc_id, r.kept.decode()) for r in found) == sorted(without_covered_bytes(rows))


def test_leaks_equal_brute_force(spark, documents):
    rng = random.Random(2)
    long = [r for r in documents.collect() if len(words(r.text)) > 40]
    items = [(k, " ".join(words(rng.choice(long).text)[4:4 + size])) for k, size in enumerate((5, 9, 20, 33, 36))]
    items += [(90, "one two three"), (91, None), (92, ""), items[2]]
    found = decontamination.leaked_items(documents, spark.createDataFrame(items, "item_id int, text string")).collect()
    shingles = lambda text: {tuple(words(text)[i:i + 5]) for i in range(len(words(text)) - 4)}
    expected = {(r.doc_id, k) for r in documents.collect() for k, text in items
                if (own := shingles(text)) and len(own & shingles(r.text)) >= 0.8 * len(own)}
    assert {(r.doc_id, r.item_id) for r in found} == expected and expected


def test_short_items_are_found_in_long_texts(spark):
    rng = random.Random(8)
    texts = [[f"w{rng.randrange(10 ** 6)}" for _ in range(2000)] for _ in range(40)]
    items = [(10 * k + size, " ".join(text[at:at + size]))
             for k, text in enumerate(texts) for size in (5, 6, 7, 8) for at in [rng.randrange(1990)]]
    docs = spark.createDataFrame([(k, " ".join(text)) for k, text in enumerate(texts)], "doc_id long, text string")
    found = decontamination.leaked_items(docs, spark.createDataFrame(items, "item_id int, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.containment) for r in found) == sorted((i // 10, i, 1.0) for i, _ in items)


def test_every_length_of_item_is_found(spark):
    rng = random.Random(10)
    vocabulary = [f"w{k}" for k in range(40)]
    texts = [rng.choices(vocabulary, k=rng.choice([3, 60, 400])) for _ in range(50)]
    items = []
    for size in range(1, 41):
        text = rng.choice([t for t in texts if len(t) >= 60])
        at = rng.randrange(len(text) - size + 1)
        item = text[at:at + size]
        if size > 12:
            item[rng.randrange(size)] = "changed"
        items.append((size, " ".join(item).upper()))
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    wanted = spark.createDataFrame(items, "item_id int, text string")
    runs = lambda split, size: {tuple(split[i:i + size]) for i in range(len(split) - size + 1)}
    expected = set()
    for size, item in items:
        own = runs(item.lower().split(), min(size, 5))
        expected |= {(k, size) for k, t in enumerate(texts) if len(own & runs(t, min(size, 5))) >= 0.8 * len(own)}
    found = decontamination.leaked_items(docs, wanted, least_words=1).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected)
    longer = decontamination.leaked_items(docs, wanted).collect()
    assert {(r.doc_id, r.item_id) for r in longer} == {pair for pair in expected if pair[1] >= 5}


@pytest.mark.parametrize("operator", [simhash.near_duplicate_groups, simhash.without_near_duplicates,
                                      substrings.without_repeats, lambda d: decontamination.leaked_items(
                                          d, d.selectExpr("1 as item_id", "text"))])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "a b c d e"), (1, "a b c d e"), (None, "a b c d e"), (2, "a b c d e"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [r.doc_id for r in simhash.without_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == [1, 3, None]
    assert substrings.without_repeats(docs).count() == len(rows)
