"""Search from the saved index against scoring every post (all posts are made up)."""

import math
import random
import re

from podium.operators import post_search


def test_words_and_plain_text(spark):
    rows = spark.createDataFrame([("<p class='a>b'>Ünïx &lt;b&gt; 2 < 3, éa</p\n> &amp x&y;z",)], "body string")
    words = rows.select(post_search.words_of(post_search.plain_text(rows.body)).alias("w")).first().w
    assert words == ["b", "ünïx", "b", "2", "amp", "x", "z"]


def test_best_posts_equal_scoring_all(spark, tmp_path):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)]
    weights = [1 / (i + 1) for i in range(60)]
    bodies = {i: " ".join(rng.choices(vocabulary, weights, k=rng.choice([0, 3, 12, 60]))) for i in range(400)}
    posts = spark.createDataFrame([*bodies.items(), (400, None)], "post_id long, body string")
    requests = {900 + i: " ".join(rng.choices(vocabulary + ["nowhere"], k=5)).upper() for i in range(25)} | {990: "nowhere", 991: ""}
    index = str(tmp_path / "index")
    post_search.write_index(posts, index)
    asked = spark.createDataFrame(list(requests.items()), "request_id long, text string")
    found = post_search.search(spark, index, asked).collect()

    split = {i: body.split() for i, body in bodies.items()} | {400: []}
    mean = sum(map(len, split.values())) / len(split)
    expected = []
    for request, text in requests.items():
        scores = {}
        for word in set(text.lower().split()):
            holders = [i for i, words in split.items() if word in words]
            rarity = math.log(1 + (len(split) - len(holders) + 0.5) / (len(holders) + 0.5))
            for i in holders:
                f = split[i].count(word)
                scores[i] = scores.get(i, 0) + rarity * 2.2 * f / (f + 0.3 + 0.9 * len(split[i]) / mean)
        best = sorted((-round(score, 6), i) for i, score in scores.items())[:10]
        expected += [(request, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in found) == sorted(expected)

    # Common words are looked up only under posts that the rarer ones found.
    plan = post_search._request_words(asked, spark.read.parquet(f"{index}/words"))
    assert plan.where("not needed").count() > 10


def test_empty_index(spark, tmp_path):
    index = str(tmp_path / "index")
    post_search.write_index(spark.createDataFrame([], "post_id long, body string"), index)
    requests = spark.createDataFrame([(1, "word")], "request_id long, text string")
    assert post_search.search(spark, index, requests).collect() == []


def test_words_are_counted_within_their_post(spark):
    posts = spark.createDataFrame([(1, "<p>b a B</p> c b"), (2, ""), (3, None), (4, "<br>"), (5, "a")], "post_id long, body string")
    counts = post_search._word_counts(posts)
    assert sorted(tuple(r) for r in counts.collect()) == [(1, 5, "a", 1), (1, 5, "b", 3), (1, 5, "c", 1), (5, 1, "a", 1)]
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("regexp_extract_all") == 1
