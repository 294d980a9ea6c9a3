"""A small hand-checked community, stage reuse, and the shape of the plans."""

import pytest

from podium.operators import badges, features, posts, profiles, two_means
from podium.operators.sampling import Seeds
from podium.sources.logs import append_record
from podium.sources.stages import COMMIT_SCHEMA, StageExists, StageStore
from podium.tables import members_from

# Made-up community for the test: badge names are invented.
CATALOG = [(1, "Starter", 0, 1), (2, "Fair Question", 0, 1), (3, "Solid Question", 0, 2),
           (4, "Known Question", 0, 2), (5, "Legend Question", 0, 3), (6, "Helper", 1, 1),
           (7, "Guide", 1, 2), (8, "Grand Answer", 1, 3), (9, "Crowd Pleaser", 1, 3),
           (10, "Drifter", 0, -1), (11, "Starter", 0, 1)]
MEMBERS = [(-1, 1, 10, 40), (1, 101, 10, 2), (2, 5000, 300, 20), (3, 7, 0, 5), (4, 2500, 150, 1),
           (5, 50, 3, 0), (6, 80, 4, 1), (7, 20, 1, 0), (1, 101, 10, 2)]
POSTS = {-1: 1, 1: 3, 2: 2, 3: 2, 4: 1, 6: 1, 7: 1, 99: 1, None: 2}
AWARDS = {
    -1: ["Helper"],
    1: ["Starter", "Fair Question", "Fair Question", "Solid Question", "Helper", "helper"],
    2: ["Starter", "Known Question", "Legend Question", "Guide", "Grand Answer", "Grand Answer"],
    3: ["Starter"],
    4: ["Grand Answer", "Crowd Pleaser"],
    5: ["Helper"],
    6: ["Drifter", "Autobiographer"],
}
PROFILES = {
    -1: (1, 10, 40, 0, 0, 0, 1, 0, 0, 1, 1),
    1: (101, 10, 2, 3, 1, 0, 1, 0, 0, 3, 33),
    2: (5000, 300, 20, 1, 1, 1, 0, 1, 2, 2, 2500),
    3: (7, 0, 5, 1, 0, 0, 0, 0, 0, 2, 3),
    4: (2500, 150, 1, 0, 0, 0, 0, 0, 2, 1, 2500),
}
SCORES = {-1: -29, 1: 41, 2: 2782, 3: -2, 4: 2650}


@pytest.fixture()
def community(spark):
    catalog = spark.createDataFrame(CATALOG, "catalog_id bigint, name string, badge_type int, tier int")
    members = members_from(spark.createDataFrame(
        MEMBERS, "user_id bigint, reputation bigint, up_votes bigint, down_votes bigint"))
    post_rows, award_rows, post_id, award_id = [], [], 0, 0
    for owner, n in POSTS.items():
        for _ in range(n):
            post_id += 1
            post_rows.append((post_id, owner))
    for user, names in AWARDS.items():
        for name in names:
            award_id += 1
            award_rows.append((award_id, user, name))
    award_rows.append(award_rows[0])  # an exported copy of an award
    posts_df = spark.createDataFrame(post_rows, "post_id bigint, owner_user_id bigint")
    awards_df = spark.createDataFrame(award_rows, "award_id bigint, user_id bigint, name string")
    return members, posts_df, awards_df, catalog


def test_counts_and_profiles(spark, community):
    members, posts_df, awards_df, catalog = community
    assert badges.badge_tier_counts(awards_df, catalog).count() == 6
    assert posts.post_counts(posts_df).count() == 8
    assert posts.unowned_post_count(posts_df).first().unowned_posts == 2
    assert badges.user_badge_counts(awards_df).count() == 17
    built = profiles.build_profiles(members, posts_df, awards_df, catalog)
    assert {r.user_id: tuple(r)[1:] for r in built.collect()} == PROFILES
    scores = {r.user_id: r.score for r in features.user_features(built).collect()}
    assert scores == SCORES


def test_swapping_categories_changes_no_cluster(spark, community):
    members, posts_df, awards_df, catalog = community
    built = profiles.build_profiles(members, posts_df, awards_df, catalog)
    swapped = profiles.join_profiles(
        members, badges.badge_tier_counts(awards_df, catalog, swap_categories=True),
        posts.post_counts(posts_df))
    seeds = Seeds(3, SCORES[3], 1, SCORES[1])
    plain = two_means.fit_two_means(features.user_features(built), seeds)
    other = two_means.fit_two_means(features.user_features(swapped), seeds)
    clusters = {r.user_id: r.cluster for r in plain.assignments().collect()}
    assert clusters == {r.user_id: r.cluster for r in other.assignments().collect()}
    assert clusters == {-1: 1, 1: 1, 3: 1, 2: 2, 4: 2}
    assert (plain.centres[1].vote_ratio, plain.centres[2].post_ratio) == (-9, 2500)
    assert plain.good_cluster() == 2
    assert plain.stable_round == 2


def test_stage_store_reuses_committed_and_redoes_partial(spark, tmp_path):
    store = StageStore(spark, str(tmp_path / "stages"))
    first = store.write("counts", spark.range(3))
    with pytest.raises(StageExists):
        store.write("counts", spark.range(5))
    _, partial = store.attempt_path("other")
    spark.range(1).write.parquet(partial)
    assert store.committed_path("other") is None
    rebuilt = store.reuse_or_write("other", lambda: spark.range(4))
    assert rebuilt.count() == 4
    assert store.reuse_or_write("counts", lambda: spark.range(9)).count() == first.count() == 3


def test_first_commit_of_a_stage_stays_its_output(spark, tmp_path):
    root = str(tmp_path / "stages")
    for late, attempt in ((2, "a"), (1, "b")):  # two runs that overlapped
        spark.range(late).write.parquet(f"{root}/{attempt}")
        append_record(spark, f"{root}/commits", COMMIT_SCHEMA, ("s", f"{root}/{attempt}", attempt, late))
    assert StageStore(spark, root).read("s").count() == 1


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_catalogue_is_broadcast_and_no_python_runs(spark, community, tmp_path):
    _, _, awards_df, catalog = community
    catalog.write.parquet(str(tmp_path / "catalog"))  # files tell Spark the size
    plan = _plan(badges.badge_tier_counts(awards_df, spark.read.parquet(str(tmp_path / "catalog"))))
    assert "BroadcastHashJoin" in plan
    assert "Python" not in plan


def test_scans_read_only_needed_columns(spark, tables_dirs):
    from podium.plans import community as reports

    plan = reports.post_counts(spark, tables_dirs[0])._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<owner_user_id:bigint>" in plan
    profile_plan = _plan(reports.profile_frame(spark, tables_dirs[0]))
    assert "about_me" not in profile_plan and "body" not in profile_plan


def test_segments_read_written_profiles_not_raw_tables(spark, tables_dirs):
    from podium.plans import community as reports

    plan = _plan(reports.segment_users(spark, tables_dirs[0]))
    assert "forum_posts" not in plan and "awards" not in plan
    assert "profiles-" in plan


def test_top_badges_keep_a_partial_top_three_before_the_shuffle(spark, tables_dirs):
    from podium.plans import community as reports

    plan = _plan(reports.top_badges_per_user(spark, tables_dirs[0]))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    kinds = _plan(reports.post_counts_by_type(spark, tables_dirs[0]))
    assert "ReadSchema: struct<post_type_id:int,owner_user_id:bigint>" in kinds
