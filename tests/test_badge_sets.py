"""Badge sets against counting every set of every user (all awards are made up)."""

import random
from itertools import combinations

from podium.operators.badge_sets import badges_held_together


def test_sets_equal_enumeration(spark):
    rng = random.Random(13)
    names = ["b", "Ä", "a", "Z", "é", "z z", "c", "rare"]
    held = {user: set(rng.sample(names[:7], rng.choice([1, 2, 4, 7]))) for user in range(-1, 99)}
    held[5] = held[6] = {"rare", "a"}  # exactly 2 % of 100 users
    held[7] = {"c", "rare"}
    rows = [(user, name) for user, own in held.items() for name in own]
    counts = {}
    for own in held.values():
        for size in range(2, len(own) + 1):
            for some in combinations(sorted(own), size):
                counts[some] = counts.get(some, 0) + 1
    expected = {some: (n, n / 100) for some, n in counts.items() if n * 50 >= 100}
    found = badges_held_together(spark.createDataFrame(rows + rows[:9], "user_id long, name string")).collect()
    assert {tuple(r.badges): (r.users, r.share) for r in found} == expected
    assert ("a", "rare") in expected and ("c", "rare") not in expected and len(found) == len(expected)


def test_nobody_holds_anything(spark):
    assert badges_held_together(spark.createDataFrame([], "user_id long, name string")).collect() == []
