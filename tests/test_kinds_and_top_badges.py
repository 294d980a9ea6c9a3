"""Post counts by kind and each user's top badges, against brute-force models on
small made-up rows (ties, copies, unlisted names, null owners and kinds)."""

import random
from collections import Counter, defaultdict

from podium.operators import badges, posts

# Made-up catalogue for the test: badge names are invented.
CATALOG = [(1, "Alpha", 0, 1), (2, "Beta", 0, 2), (3, "Gamma", 1, 3), (4, "Delta", 1, 1),
           (5, "Epsilon", 0, 1), (6, "Zeta", 1, -1), (7, "Beta", 1, 4), (8, "Eta", 0, 3)]
SCORING = {"Alpha", "Delta", "Epsilon", "Gamma", "Eta"}  # "Beta" resolves to tier 4
NAMES = ["Alpha", "Beta", "Gamma", "Delta", "Epsilon", "Zeta", "Eta", "alpha", "Alpha ", "Theta"]


def _awards(seed: int):
    rnd = random.Random(seed)
    rows = []
    for award_id in range(1, 400):
        user = rnd.choice([-1, -1, -1, 1, 2, 3, 4, None])
        rows.append((award_id, user, rnd.choice(NAMES)))
    rows += rows[:25]  # exported copies of awards
    return rows


def _top_model(rows, k=3):
    distinct = {r[0]: r for r in rows}.values()
    per_user = defaultdict(Counter)
    for _, user, name in distinct:
        if name in SCORING:
            per_user[user][name] += 1
    out = set()
    for user, counts in per_user.items():
        ordered = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
        for rank, (name, count) in enumerate(ordered[:k], start=1):
            out.add((user, rank, name, count))
    return out


def test_top_badges_match_model(spark):
    catalog = spark.createDataFrame(
        CATALOG, "catalog_id bigint, name string, badge_type int, tier int")
    for seed in (1, 2, 3):
        rows = _awards(seed)
        awards = spark.createDataFrame(rows, "award_id bigint, user_id bigint, name string")
        got = badges.top_badges_per_user(awards, catalog)
        assert got.columns == ["user_id", "rank", "name", "award_count"]
        assert {tuple(r) for r in got.collect()} == _top_model(rows)


def test_top_badges_ties_go_to_the_smaller_name(spark):
    catalog = spark.createDataFrame(
        CATALOG, "catalog_id bigint, name string, badge_type int, tier int")
    rows = [(1, 7, "Gamma"), (2, 7, "Eta"), (3, 7, "Delta"), (4, 7, "Alpha"), (5, 7, "Epsilon"),
            (6, 7, "Epsilon")]
    awards = spark.createDataFrame(rows, "award_id bigint, user_id bigint, name string")
    got = sorted(tuple(r) for r in badges.top_badges_per_user(awards, catalog).collect())
    assert got == [(7, 1, "Epsilon", 2), (7, 2, "Alpha", 1), (7, 3, "Delta", 1)]


def test_post_counts_by_type_match_model(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.choice([-1, -1, 1, 2, 3, None]), rnd.choice([1, 1, 2, 2, 3, 5, 7, None]))
            for i in range(1, 300)]
    frame = spark.createDataFrame(rows, "post_id bigint, owner_user_id bigint, post_type_id int")
    got = {r["user_id"]: tuple(r)[1:] for r in posts.post_counts_by_type(frame).collect()}
    model = defaultdict(lambda: [0, 0, 0, 0])
    for _, owner, kind in rows:
        if owner is None:
            continue
        slot = 0 if kind == 1 else 1 if kind == 2 else 2
        model[owner][slot] += 1
        model[owner][3] += 1
    assert got == {owner: tuple(v) for owner, v in model.items()}
    totals = {r["user_id"]: r["post_count"] for r in posts.post_counts(frame).collect()}
    assert totals == {owner: v[3] for owner, v in model.items()}
