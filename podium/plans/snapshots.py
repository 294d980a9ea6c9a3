"""Reports that compare two exports of the community, and who has no profile.

The later export holds ``members_later`` and ``awards_later``; posts and the
badge catalogue serve both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium import tables
from podium.operators import badges, features, profiles, two_means
from podium.plans import community
from podium.plans.community_sql import BUILD_PROFILES_SQL
from podium.session import new_run_dir
from podium.sources import sinks, versions

PROFILE_DROPOUTS_SQL = """
WITH entries AS (
    SELECT name, arg_max(tier, catalog_id) AS tier FROM award_catalog GROUP BY name
), ids AS (
    SELECT user_id FROM members UNION SELECT user_id FROM awards
    UNION SELECT owner_user_id FROM forum_posts WHERE owner_user_id IS NOT NULL
)
SELECT * FROM (
    SELECT user_id,
        user_id IN (SELECT user_id FROM members) AS in_members,
        user_id IN (SELECT owner_user_id FROM forum_posts WHERE owner_user_id IS NOT NULL) AS has_post,
        user_id IN (SELECT user_id FROM awards JOIN entries USING (name) WHERE tier IN (1, 2, 3)) AS has_scoring_award
    FROM ids WHERE user_id IS NOT NULL)
WHERE NOT (in_members AND has_post AND has_scoring_award)
"""

REFRESH_PROFILES_SQL = f"""
WITH saved AS ({BUILD_PROFILES_SQL}), fresh AS (
    WITH members AS (SELECT * FROM members_later), awards AS (SELECT * FROM awards_later)
    SELECT * FROM ({BUILD_PROFILES_SQL})
)
SELECT user_id, CASE WHEN user_id NOT IN (SELECT user_id FROM saved) THEN 'added' ELSE 'changed' END AS change,
       fresh.* EXCLUDE (user_id)
FROM (SELECT * FROM fresh EXCEPT SELECT * FROM saved) AS fresh
UNION ALL BY NAME
SELECT user_id, 'removed' AS change FROM saved WHERE user_id NOT IN (SELECT user_id FROM fresh)
"""


def profile_dropouts(spark: SparkSession, folder: str) -> DataFrame:
    """Every user without a profile, and which of account, post and scoring award they have."""
    awards = tables.read_awards(spark, folder)
    scoring = badges.scoring_catalog(tables.read_award_catalog(spark, folder)).select("name", F.lit(True).alias("scores"))
    parts = [
        tables.read_members(spark, folder).select("user_id", F.lit("in_members").alias("what")),
        tables.read_posts(spark, folder).select(F.col("owner_user_id").alias("user_id"), F.lit("has_post").alias("what")),
        awards.join(scoring, "name", "left").select("user_id", F.when(F.col("scores"), "has_scoring_award").alias("what")),
    ]
    flags = ["in_members", "has_post", "has_scoring_award"]
    found = parts[0].union(parts[1]).union(parts[2]).where("user_id is not null").groupBy("user_id").agg(
        *[F.coalesce(F.max(F.col("what") == flag), F.lit(False)).alias(flag) for flag in flags])
    return found.where("not (in_members and has_post and has_scoring_award)")


def later_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The profiles of the later export, written once and read back."""
    built = profiles.build_profiles(
        tables.read_members(spark, folder, "members_later"), tables.read_posts(spark, folder),
        tables.read_awards(spark, folder, "awards_later"), tables.read_award_catalog(spark, folder))
    return sinks.write_table(built, new_run_dir(spark, "later-profiles"))


def segment_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How many users have each pair of labels before and after; ``None`` is a user without a profile."""
    def labelled(profile_df: DataFrame, name: str) -> DataFrame:
        result = two_means.fit_two_means(features.user_features(profile_df))
        return result.features.select("user_id", result.label_column().alias(name))

    before = labelled(community.written_profiles(spark, folder), "label_before")
    after = labelled(later_profiles(spark, folder), "label_after")
    none = lambda name: F.coalesce(name, F.lit("None")).alias(name)
    return (before.join(after, "user_id", "full").select(none("label_before"), none("label_after"))
            .groupBy("label_before", "label_after").agg(F.count("*").alias("users")))


def label_with_saved_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Label the later export's users by the nearer centre of the earlier clustering; ties go to cluster 2."""
    result = community.fit(spark, folder)
    saved = sinks.write_table(
        result.summary(spark).join(result.labels(spark), "cluster").select("cluster", "score", "label"),
        new_run_dir(spark, "centres"))
    centres = {r["cluster"]: r for r in saved.collect()}
    away = lambda cluster: F.abs(F.col("score") - F.lit(centres[cluster]["score"]))
    first = away(1) < away(2)
    return features.user_features(later_profiles(spark, folder)).select(
        "user_id", "score", F.when(first, 1).otherwise(2).alias("cluster"),
        F.when(first, centres[1]["label"]).otherwise(centres[2]["label"]).alias("label"))


def update_profiles(fresh: DataFrame, root: str) -> DataFrame:
    """Replace the profiles saved under ``root`` by ``fresh``; return the users whose profile differs.

    ``change`` is ``added``, ``removed`` or ``changed``; the other columns hold
    the new profile, nulls if it was removed.  The list is written before the
    new profiles are published: a run that stops can be repeated, and a run
    after a complete one returns no rows.
    """
    spark = fresh.sparkSession
    path = versions.stage_version(fresh, root)
    fresh = spark.read.parquet(path)
    saved = versions.read_newest(spark, root)
    if saved is None:
        saved = fresh.limit(0)
    columns = [c for c in fresh.columns if c != "user_id"]
    pairs = saved.select("user_id", F.struct(*columns).alias("old")).join(
        fresh.select("user_id", F.struct(*columns).alias("new")), "user_id", "full")
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(~F.col("old").eqNullSafe(F.col("new")), "changed"))
    changes = sinks.write_table(
        pairs.select("user_id", change.alias("change"), "new.*").where("change is not null"),
        new_run_dir(spark, "profile-changes"))
    versions.publish(spark, root, path)
    return changes


def refresh_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Save the profiles of the first export, bring them up to date with the later one and list what changed."""
    root = new_run_dir(spark, "saved-profiles")
    update_profiles(community.profile_frame(spark, folder), root)
    return update_profiles(later_profiles(spark, folder), root)
