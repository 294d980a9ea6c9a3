"""Counts kept from changes against full counts, and posts by the time of an award (all rows are made up)."""

import datetime as dt
import random

import pytest

from podium.operators import badges, posts, timelines
from podium.plans import saved_counts

CATALOG = [(1, "Asker", 0, 1), (2, "Helper", 1, 2), (3, "Star", 0, 3), (4, "Dud", 0, -1)]


def full_counts(awards, owned):
    totals = {}
    column = {"Asker": "q_bronze", "Helper": "a_silver", "Star": "q_gold"}
    for user, name in awards:
        if name in column:
            row = totals.setdefault(user, dict.fromkeys(saved_counts.MEASURES, 0))
            row[column[name]] += 1
    for user in owned:
        if user is not None:
            totals.setdefault(user, dict.fromkeys(saved_counts.MEASURES, 0))["post_count"] += 1
    return totals


def test_changes_in_any_order_equal_a_full_count(spark, tmp_path):
    rng = random.Random(5)
    names = [c[1] for c in CATALOG] + ["Unlisted"]
    catalog = spark.createDataFrame(CATALOG, "catalog_id long, name string, badge_type int, tier int")
    awards = {i: (rng.choice([-1, -1, 1, 2, 3, 4]), rng.choice(names)) for i in range(60)}
    owners = [rng.choice([-1, 2, 5, None]) for _ in range(30)]
    frame = spark.createDataFrame([(i, *a) for i, a in awards.items()], "award_id long, user_id long, name string")
    owned = spark.createDataFrame([(i, o) for i, o in enumerate(owners)], "post_id long, owner_user_id long")
    root = str(tmp_path / "saved")
    saved_counts.save_counts(badges.badge_tier_counts(frame, catalog), posts.post_counts(owned), root)

    changes = [(f"r{i}", "revoked", *awards.pop(i)) for i in rng.sample(sorted(awards), 25)]
    for i in range(100, 130):
        awards[i] = (rng.choice([-1, 1, 6, 7]), rng.choice(names))
        changes.append((f"g{i}", "granted", *awards[i]))
    for i in range(20):
        owners.append(rng.choice([1, 8, None]))
        changes.append((f"p{i}", "posted", owners[-1], None))
    rng.shuffle(changes)
    for portion in (changes[:30] + changes[:5], changes[20:60], [], changes[50:]):
        rows = saved_counts.apply_changes(spark.createDataFrame(portion, saved_counts.CHANGE_SCHEMA), catalog, root)
    found = {r.user_id: {c: r[c] for c in saved_counts.MEASURES} for r in rows.collect()}
    assert found == full_counts(awards.values(), owners)
    with pytest.raises(ValueError, match="already holds"):
        saved_counts.save_counts(badges.badge_tier_counts(frame, catalog), posts.post_counts(owned), root)


def test_half_written_update_changes_nothing(spark, tmp_path):
    catalog = spark.createDataFrame(CATALOG, "catalog_id long, name string, badge_type int, tier int")
    none = spark.createDataFrame([], "award_id long, user_id long, name string")
    owned = spark.createDataFrame([(1, 5)], "post_id long, owner_user_id long")
    root = str(tmp_path / "saved")
    saved_counts.save_counts(badges.badge_tier_counts(none, catalog), posts.post_counts(owned), root)
    change = spark.createDataFrame([("p2", "posted", 5, None)], saved_counts.CHANGE_SCHEMA)
    change.select("change_id").write.parquet(f"{root}/version-stopped/changes")
    assert [r.post_count for r in saved_counts.read_counts(spark, root).collect()] == [1]
    assert [r.post_count for r in saved_counts.apply_changes(change, catalog, root).collect()] == [2]


def test_posts_at_award_equal_a_count_of_all_earlier_posts(spark):
    rng = random.Random(8)
    start = dt.datetime(2020, 2, 29, 22, 59, 59, 999_998)
    moment = lambda: start + dt.timedelta(microseconds=rng.choice([0, 1, 2, 3, 3_600_000_000, rng.randrange(10**11)]))
    wrote = [(i, rng.choice([-1, -1, -1, 1, None]), moment()) for i in range(150)]
    given = [(i, rng.choice([-1, 1, 2]), moment()) for i in range(60)]
    rows = timelines.posts_at_award(
        spark.createDataFrame(given + given[:9], "award_id long, user_id long, date timestamp"),
        spark.createDataFrame(wrote, "post_id long, owner_user_id long, creation_date timestamp")).collect()
    expected = []
    for award, user, date in given:
        before = sorted((at, post) for post, owner, at in wrote if owner == user and at <= date)
        expected.append((award, user, date, len(before), before[-1][1] if before else None))
    assert sorted(tuple(r) for r in rows) == expected


def test_no_task_sorts_a_whole_history(spark):
    given = spark.createDataFrame([], "award_id long, user_id long, date timestamp")
    wrote = spark.createDataFrame([], "post_id long, owner_user_id long, creation_date timestamp")
    plan = timelines.posts_at_award(given, wrote)._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert len(windows) == 2 and sum("hour" in line.split("], [")[1] for line in windows) == 1
