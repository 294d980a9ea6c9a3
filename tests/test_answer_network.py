"""Authority, core groups and suggestions against small dense computations (all posts are made up)."""

import random

import numpy as np
import pytest

from podium.operators import answerers, network
from podium.sources import sinks

POST = "post_id long, post_type_id int, parent_id long, owner_user_id long, closed_date timestamp, tags string, score int"


def made_up_posts(rng, questions, answers, users):
    owner = lambda: rng.choice([-1] * users + list(range(users)) + [None])
    tags = lambda: "".join(f"<{t}>" for t in rng.choices(["c", "b", "a>", "é", ""], k=rng.randint(0, 4))) or None
    rows = [(i, rng.choice([1, 1, 1, 1, 3]), None, owner(), None, tags(), rng.randint(-3, 3)) for i in range(questions)]
    return rows + [(1000 + i, 2, rng.choice([None, 5000, *range(questions)]), owner(), None, None, rng.randint(-2, 5))
                   for i in range(answers)]


def dense_answers(rows):
    asked = {r[0]: r[3] for r in rows if r[1] == 1}
    pairs = [(asked[r[2]], r[3]) for r in rows if r[1] == 2 and r[2] in asked]
    pairs = [(v, u) for v, u in pairs if v is not None and u is not None and v != u]
    users = sorted({u for pair in pairs for u in pair})
    matrix = np.zeros((len(users), len(users)))
    for v, u in pairs:
        matrix[users.index(v), users.index(u)] += 1
    return users, matrix


def test_authority_solves_the_equations(spark):
    rng = random.Random(3)
    rows = made_up_posts(rng, 60, 90, 25)
    users, matrix = dense_answers(rows)
    count = len(users)
    asked = matrix.sum(axis=1, keepdims=True)
    passes = np.where(asked > 0, matrix / np.maximum(asked, 1), 1 / count)
    expected = np.linalg.solve(np.eye(count) - 0.85 * passes.T, np.full(count, 0.15 / count))
    found = {r.user_id: r.authority for r in network.user_authority(
        network.answers_between_users(spark.createDataFrame(rows, POST))).collect()}
    assert sorted(found) == users
    assert [found[u] for u in users] == pytest.approx(expected, rel=1e-6)
    assert sum(found.values()) == pytest.approx(1)


@pytest.mark.parametrize("measure", [network.user_authority, network.network_cores])
def test_rounds_never_broadcast_the_users(spark, monkeypatch, measure):
    plans = []

    def write_table(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return sinks.write_table(df, path)

    monkeypatch.setattr(network, "write_table", write_table)
    between = spark.createDataFrame([(1, 2, 3), (2, 3, 1), (3, 1, 1), (4, 1, 2)], "asker long, answerer long, answers long")
    measure(between).collect()
    rounds = plans[2:]
    assert rounds and not any("Broadcast" in plan for plan in rounds)


def test_cores_equal_peeling(spark):
    rng = random.Random(4)
    rows = made_up_posts(rng, 80, 160, 22)
    chain = [r for i in range(12) for r in ((3000 + i, 1, None, 500 + i, None, None, 0), (4000 + i, 2, 3000 + i, 501 + i, None, None, 0))]
    users, matrix = dense_answers(rows + chain)
    linked = (matrix + matrix.T) > 0
    core, left, k = {}, set(range(len(users))), 0
    while left:
        weak = [u for u in left if linked[u, sorted(left)].sum() <= k]
        core |= {users[u]: k for u in weak}
        left -= set(weak)
        k += not weak
    found = network.network_cores(network.answers_between_users(spark.createDataFrame(rows + chain, POST))).collect()
    assert {r.user_id: (r.links, r.core) for r in found} == {
        u: (int(linked[i].sum()), core[u]) for i, u in enumerate(users)}


def test_network_without_answers(spark):
    between = network.answers_between_users(spark.createDataFrame([(1, 1, None, 5, None, None, 0)], POST))
    assert network.user_authority(between).collect() == []
    assert network.network_cores(between).collect() == []


def test_suggestions_equal_ranking_every_candidate(spark):
    rng = random.Random(7)
    rows = made_up_posts(rng, 120, 100, 14)
    members = [-1, *range(0, 14, 1), 3, 99]
    members.remove(5)
    questions = {r[0]: (r[3], {t for part in (r[5] or "").split("<")[1:] for t in [part.split(">")[0]] if t}) for r in rows if r[1] == 1}
    points = {}
    for r in rows:
        if r[1] == 2 and r[2] in questions and r[3] in members and r[3] != -1:
            for tag in questions[r[2]][1]:
                points[r[3], tag] = points.get((r[3], tag), 0) + r[6]
    answered = {r[2] for r in rows if r[1] == 2}
    expected = []
    for question, (owner, own) in questions.items():
        if question in answered:
            continue
        best = {}
        for (user, tag), n in points.items():
            if tag in own and n > 0 and user != owner:
                best[user] = min(best.get(user, (0, "")), (-n, tag))
        ranked = sorted((n, user, tag) for user, (n, tag) in best.items())[:2]
        expected += [(question, rank, user, -n, tag) for rank, (n, user, tag) in enumerate(ranked, 1)]
    found = answerers.suggest_answerers(
        spark.createDataFrame(rows, POST), spark.createDataFrame([(m,) for m in members], "user_id long"), most=2)
    assert expected and sorted(tuple(r) for r in found.collect()) == sorted(expected)
