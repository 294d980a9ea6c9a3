"""The distributed two-means against a plain row-by-row model of its rules."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from podium.operators import two_means
from podium.operators.sampling import NoDistinctSeeds, Seeds, pick_seeds

FEATURES = ["vote_ratio", "post_ratio", "question_ratio", "answer_ratio"]


def tdiv(a: int, b: int) -> int:
    q = abs(a) // abs(b)
    return q if (a >= 0) == (b > 0) else -q


def brute_force(points, seed_1, seed_2, rounds):
    """Every round, every user, exactly as the rules state them."""
    score = {u: sum(f) for u, f in points.items()}
    s1, s2 = score[seed_1], score[seed_2]
    cluster = {u: 1 if abs(score[u] - s1) < abs(score[u] - s2) else 2 for u in points}
    centres, stable = None, None
    for r in range(1, rounds + 1):
        centres = {}
        for c in (1, 2):
            members = [u for u in points if cluster[u] == c]
            if not members:
                raise two_means.EmptyCluster(f"cluster {c} empty in round {r}")
            centres[c] = tuple(
                tdiv(sum(points[u][i] for u in members), len(members)) for i in range(4)
            )
        c1, c2 = sum(centres[1]), sum(centres[2])
        moved = {}
        for u in points:
            d1, d2 = abs(score[u] - c1), abs(score[u] - c2)
            moved[u] = 1 if d1 < d2 else 2 if d2 < d1 else cluster[u]
        if stable is None and moved == cluster:
            stable = r
        cluster = moved
    sizes = {c: sum(1 for u in points if cluster[u] == c) for c in (1, 2)}
    return cluster, centres, sizes, stable


def frame(spark, points):
    rows = [(u, *f, sum(f)) for u, f in points.items()]
    return spark.createDataFrame(
        rows, "user_id bigint, vote_ratio bigint, post_ratio bigint, question_ratio bigint, "
              "answer_ratio bigint, score bigint"
    )


def seeds_of(points, u1, u2):
    return Seeds(u1, sum(points[u1]), u2, sum(points[u2]))


def fit(spark, points, u1, u2, rounds=1000):
    return two_means.fit_two_means(frame(spark, points), seeds_of(points, u1, u2), max_iter=rounds)


def assignment(result):
    return {r["user_id"]: r["cluster"] for r in result.assignments().collect()}


def centre_tuples(result):
    return {c: tuple(getattr(result.centres[c], f) for f in FEATURES) for c in (1, 2)}


def line(*scores):
    return {i + 1: (s, 0, 0, 0) for i, s in enumerate(scores)}


def test_first_tie_goes_to_cluster_2(spark):
    points = line(0, 2, 4)
    result = fit(spark, points, 1, 3)
    assert assignment(result) == {1: 1, 2: 2, 3: 2}
    assert result.centres[1].score == 0 and result.centres[2].score == 3


def test_later_tie_stays_in_cluster_1(spark):
    points = line(0, 4, 6)
    result = fit(spark, points, 2, 3)
    assert assignment(result) == {1: 1, 2: 1, 3: 2}
    assert (result.centres[1].score, result.centres[2].score) == (2, 6)


def test_later_tie_stays_in_cluster_2(spark):
    points = line(0, 4, 6)
    result = fit(spark, points, 3, 2)
    assert assignment(result) == {1: 2, 2: 2, 3: 1}
    assert (result.centres[1].score, result.centres[2].score) == (6, 2)


def test_cancelling_differences_leave_no_distinct_seeds(spark):
    points = {1: (10, 0, 0, 0), 2: (0, 10, 0, 0)}
    with pytest.raises(NoDistinctSeeds):
        pick_seeds(frame(spark, points))


def test_truncation_can_empty_a_cluster(spark):
    points = {1: (1, 2, 1, 0), 2: (3, 2, 0, 0), 3: (0, 3, 0, 1)}
    with pytest.raises(two_means.EmptyCluster):
        fit(spark, points, 1, 2)


def test_cycle_of_period_two(spark):
    points = {1: (-3, 3, 1, 0), 2: (-3, 2, 0, 1), 3: (0, 2, 1, 0), 4: (1, 1, 1, 1)}
    even = fit(spark, points, 1, 2, rounds=1000)
    assert centre_tuples(even) == {1: (0, 1, 1, 0), 2: (-3, 2, 0, 0)}
    assert even.sizes == {1: 3, 2: 1}
    assert even.stable_round is None
    odd = fit(spark, points, 1, 2, rounds=999)
    assert centre_tuples(odd) == {1: (0, 2, 1, 0), 2: (-3, 2, 0, 1)}
    assert odd.sizes == {1: 2, 2: 2}


def test_negative_means_truncate_toward_zero(spark):
    # Cluster 1 holds -35 and 0 on the first feature: its mean is -17, not -18.
    points = {1: (-35, 0, 0, 0), 2: (0, 0, 0, 0), 3: (100, 0, 0, 0)}
    result = fit(spark, points, 1, 3, rounds=1)
    assert result.centres[1].vote_ratio == -17


coordinates = st.integers(min_value=-30, max_value=30)
point_sets = st.dictionaries(
    st.integers(min_value=-5, max_value=40), st.tuples(coordinates, coordinates, coordinates,
                                                       coordinates),
    min_size=2, max_size=9,
)


@settings(max_examples=40, deadline=None)
@given(points=point_sets, rounds=st.sampled_from([1, 2, 3, 7, 1000]), data=st.data())
def test_matches_brute_force(spark, points, rounds, data):
    users = sorted(points)
    u1 = data.draw(st.sampled_from(users))
    others = [u for u in users if sum(points[u]) != sum(points[u1])]
    if not others:
        return
    u2 = data.draw(st.sampled_from(others))
    try:
        expected = brute_force(points, u1, u2, rounds)
    except two_means.EmptyCluster:
        with pytest.raises(two_means.EmptyCluster):
            fit(spark, points, u1, u2, rounds)
        return
    result = fit(spark, points, u1, u2, rounds)
    cluster, centres, sizes, stable = expected
    assert assignment(result) == cluster
    assert centre_tuples(result) == centres
    assert {c: result.sizes.get(c, 0) for c in (1, 2)} == sizes
    assert result.stable_round == stable


def test_resume_from_any_round_gives_the_unbroken_result(spark, tmp_path):
    from podium.sources.round_log import TableRoundLog

    points = {1: (-3, 3, 1, 0), 2: (-3, 2, 0, 1), 3: (0, 2, 1, 0), 4: (1, 1, 1, 1), 5: (9, 0, 0, 0)}
    unbroken = fit(spark, points, 1, 2)
    # A run that settles before the stop round finishes without stopping.
    for stop in (0, 1, 3):
        log = TableRoundLog(spark, str(tmp_path / f"log-{stop}"))
        try:
            two_means.fit_two_means(frame(spark, points), seeds_of(points, 1, 2), round_log=log,
                                    stop_after_round=stop)
        except two_means.StopAfterRound as stopped:
            assert stopped.round_no == stop
        resumed = two_means.fit_two_means(frame(spark, points), round_log=log)
        assert assignment(resumed) == assignment(unbroken)
        assert centre_tuples(resumed) == centre_tuples(unbroken)
        assert resumed.sizes == unbroken.sizes
    with pytest.raises(ValueError, match="other users"):
        two_means.fit_two_means(frame(spark, points | {5: (8, 0, 0, 0)}), round_log=log)


def test_round_table_is_compact_and_cut_from_its_lineage(spark):
    points = {u: (u % 7 - 3, u % 5, u % 3, u % 2) for u in range(1, 200)}
    feats = frame(spark, points)
    reduced = two_means.reduce_by_score(feats)
    table = two_means.round_table(reduced)
    try:
        assert table.rdd.getNumPartitions() == 1
        plan = table._jdf.queryExecution().analyzed().toString()
        assert plan.startswith("LogicalRDD") and "LocalRelation" not in plan
        assert sorted(tuple(r) for r in table.collect()) == sorted(
            tuple(r) for r in reduced.collect())
    finally:
        table.unpersist()
