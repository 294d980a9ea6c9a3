"""Reports over a folder of typed community tables.

Every function takes a Spark session and the folder holding ``members``,
``forum_posts``, ``awards`` and ``award_catalog`` as Parquet, and returns a
DataFrame.  Jobs that write an output write it under a fresh folder in the
session's checkpoint directory and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium import tables
from podium.operators import badge_sets, badges, features, posts, profiles, sampling, timelines, two_means
from podium.session import new_run_dir
from podium.sources import keyed_text, sinks


# Badges


def catalog_resolved(spark: SparkSession, folder: str) -> DataFrame:
    """One catalogue entry per badge name, with category, tier and whether it scores."""
    return badges.resolve_catalog(tables.read_award_catalog(spark, folder))


def classify_awards(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct scoring award with its category and tier."""
    return badges.classify_awards(
        tables.read_awards(spark, folder), tables.read_award_catalog(spark, folder)
    )


def award_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct scoring award as six 0/1 category-by-tier indicators."""
    return badges.award_indicators(
        tables.read_awards(spark, folder), tables.read_award_catalog(spark, folder)
    )


def badge_tier_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Six badge counters per user, categories as the catalogue states them."""
    return badges.badge_tier_counts(
        tables.read_awards(spark, folder), tables.read_award_catalog(spark, folder)
    )


def badge_tier_counts_swapped(spark: SparkSession, folder: str) -> DataFrame:
    """The six counters with question and answer exchanged, as the live job writes them."""
    return badges.badge_tier_counts(
        tables.read_awards(spark, folder), tables.read_award_catalog(spark, folder),
        swap_categories=True,
    )


def user_badge_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct awards per user and badge name."""
    return badges.user_badge_counts(tables.read_awards(spark, folder))


def unscored_awards(spark: SparkSession, folder: str) -> DataFrame:
    """Per badge name, the awards that score nothing."""
    return badges.unscored_awards(
        tables.read_awards(spark, folder), tables.read_award_catalog(spark, folder)
    )


def badges_held_together(spark: SparkSession, folder: str) -> DataFrame:
    """The sets of scoring badges that at least 2 % of all badge holders have together."""
    return badge_sets.badges_held_together(classify_awards(spark, folder))


def posts_at_award(spark: SparkSession, folder: str) -> DataFrame:
    """For each award, how many posts its receiver had written by then, and the latest of them."""
    awards = spark.read.parquet(tables.table_path(folder, "awards"))
    return timelines.posts_at_award(awards, spark.read.parquet(tables.table_path(folder, "forum_posts")))


def top_badges_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's three most frequent scoring badge names, ties by name."""
    return badges.top_badges_per_user(
        tables.read_awards(spark, folder), tables.read_award_catalog(spark, folder)
    )


# Posts


def post_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per owner, owners missing from the members table included."""
    return posts.post_counts(tables.read_posts(spark, folder))


def post_counts_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per owner split into questions, answers and other kinds."""
    return posts.post_counts_by_type(tables.read_typed_posts(spark, folder))


def unowned_post_count(spark: SparkSession, folder: str) -> DataFrame:
    """The number of posts without an owner."""
    return posts.unowned_post_count(tables.read_posts(spark, folder))


def sample_post_counts_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The seeded 100-owner preview of post counts."""
    return sampling.sample_rows(post_counts(spark, folder))


# Profiles


def _badge_counts(spark: SparkSession, folder: str) -> DataFrame:
    return badge_tier_counts(spark, folder)


def users_with_badge_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Members holding a scoring badge, with their six counters."""
    return profiles.users_with_badge_counts(
        tables.read_members(spark, folder), _badge_counts(spark, folder)
    )


def users_with_post_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Members holding a scoring badge who posted, with their post count."""
    return profiles.users_with_post_counts(
        users_with_badge_counts(spark, folder), post_counts(spark, folder)
    )


def reputation_per_post(spark: SparkSession, folder: str) -> DataFrame:
    """Reputation per post for every member who posted."""
    return profiles.reputation_per_post(
        tables.read_members(spark, folder), post_counts(spark, folder)
    )


def profile_frame(spark: SparkSession, folder: str) -> DataFrame:
    """The profiles as one lazy plan over the four tables."""
    return profiles.build_profiles(
        tables.read_members(spark, folder),
        tables.read_posts(spark, folder),
        tables.read_awards(spark, folder),
        tables.read_award_catalog(spark, folder),
    )


def build_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Build the profiles and write them as a table; returns the written table."""
    return sinks.write_table(profile_frame(spark, folder), new_run_dir(spark, "profiles"))


def sample_profiles_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The seeded 100-user preview of profiles."""
    return sampling.sample_rows(profile_frame(spark, folder))


# Features


def vote_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Up votes minus down votes per member."""
    return features.vote_difference(tables.read_members(spark, folder))


def badge_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted question and answer badge ratios per user with a scoring badge."""
    return features.badge_ratios(_badge_counts(spark, folder))


def user_features(spark: SparkSession, folder: str) -> DataFrame:
    """The four clustering features of each profile and their sum."""
    return features.user_features(profile_frame(spark, folder))


def profile_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """The readable one-line description of each profile."""
    return features.profile_descriptions(profile_frame(spark, folder))


# Two-means


def written_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The profiles written once under the checkpoint directory and read back.

    The two-means reads its users at least twice (the score reduction, then the
    final assignment or the exemplar descriptions).  Reading a written table,
    one row of twelve numbers per user, keeps those passes from scanning and
    joining the posts and awards again, and cuts the lineage: a lost executor
    recomputes from this table, not from the raw tables.
    """
    return build_profiles(spark, folder)


def _seeded_features(spark: SparkSession, folder: str, reread: bool = True):
    """Features and seeds; ``reread`` when the caller reads the users again."""
    profile_df = written_profiles(spark, folder) if reread else profile_frame(spark, folder)
    feats = features.user_features(profile_df)
    return feats, sampling.pick_seeds(feats)


def pick_seeds(spark: SparkSession, folder: str) -> DataFrame:
    """The two starting users of the two-means and their scores."""
    _, seeds = _seeded_features(spark, folder, reread=False)
    return sampling.seeds_frame(spark, seeds)


def distance_to_seeds(spark: SparkSession, folder: str) -> DataFrame:
    """Each profiled user's distance to the two seeds."""
    feats, seeds = _seeded_features(spark, folder)
    return two_means.distance_to_seeds(feats, seeds)


def assign_initial_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Round 0 of the two-means: the nearer seed's cluster, ties to cluster 2."""
    feats, seeds = _seeded_features(spark, folder)
    return two_means.assign_initial(feats, seeds)


def first_round_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """The centres computed from the initial assignment."""
    feats, seeds = _seeded_features(spark, folder)
    assigned = feats.withColumn(
        "cluster", two_means.initial_state(seeds).cluster_column(F.col("score"))
    )
    return two_means.cluster_centroids(spark, assigned)


def reassign_once(spark: SparkSession, folder: str) -> DataFrame:
    """The first reassignment step against the first-round centres."""
    feats, seeds = _seeded_features(spark, folder)
    assigned = feats.withColumn(
        "cluster", two_means.initial_state(seeds).cluster_column(F.col("score"))
    )
    centres = {r["cluster"]: r["score"] for r in two_means.cluster_centroids(spark, assigned).collect()}
    return two_means.reassign(assigned, centres[1], centres[2]).select("user_id", "cluster")


def fit(spark: SparkSession, folder: str, reread: bool = False) -> two_means.TwoMeansFit:
    """The full 1000-round two-means over the profiles of ``folder``.

    The fit reads the users once, into its cached score reduction, so reports
    that need only the centres run it over the lazy profile plan; with
    ``reread`` (the caller goes on to read the assignments) it runs over the
    written profiles instead.
    """
    profile_df = written_profiles(spark, folder) if reread else profile_frame(spark, folder)
    return two_means.fit_two_means(features.user_features(profile_df))


def fit_two_means(spark: SparkSession, folder: str) -> DataFrame:
    """``user_id, score, cluster`` after round 1000."""
    return fit(spark, folder, reread=True).assignments()


def cluster_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The two final centres and cluster sizes."""
    return fit(spark, folder).summary(spark)


def _exemplars(spark: SparkSession, result: two_means.TwoMeansFit, profile_df: DataFrame):
    assigned = result.assignments()
    firsts = {r["user_id"]: r["cluster"] for r in
              assigned.groupBy("cluster").agg(F.min("user_id").alias("user_id")).collect()}
    described = features.profile_descriptions(profile_df.filter(F.col("user_id").isin(*firsts)))
    cluster = F.create_map(*[F.lit(x) for item in firsts.items() for x in item])[F.col("user_id")]
    return described.select(cluster.alias("cluster"), "user_id", "description")


def cluster_exemplars(spark: SparkSession, folder: str) -> DataFrame:
    """The member with the smallest id of each final cluster, with its description."""
    profile_df = written_profiles(spark, folder)
    result = two_means.fit_two_means(features.user_features(profile_df))
    return _exemplars(spark, result, profile_df)


def report_lines(spark: SparkSession, result: two_means.TwoMeansFit, exemplars: DataFrame):
    """The clustering report: two exemplar lines, then each centre and its size."""
    described = exemplars.select(F.col("cluster").alias("line_no"), F.col("description").alias("line"))
    summary = result.summary(spark)
    centre_lines = summary.select(
        (F.lit(1) + 2 * F.col("cluster")).cast("int").alias("line_no"),
        F.format_string("%d %d %d %d", "vote_ratio", "post_ratio", "question_ratio",
                        "answer_ratio").alias("line"),
    )
    size_lines = summary.select(
        (F.lit(2) + 2 * F.col("cluster")).cast("int").alias("line_no"),
        F.format_string("There are %d users in group %d", "size", "cluster").alias("line"),
    )
    return described.unionByName(centre_lines).unionByName(size_lines).orderBy("line_no")


def cluster_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The clustering job's six report lines."""
    profile_df = written_profiles(spark, folder)
    result = two_means.fit_two_means(features.user_features(profile_df))
    return report_lines(spark, result, _exemplars(spark, result, profile_df))


def rounds_to_stable(spark: SparkSession, folder: str) -> DataFrame:
    """The first round that moves nobody, or null if the assignment never settles."""
    result = fit(spark, folder)
    return spark.createDataFrame([(result.stable_round,)], "stable_round int")


def label_users(spark: SparkSession, folder: str) -> DataFrame:
    """``Good`` for the cluster with the higher centre score, ``Bad`` for the other."""
    return fit(spark, folder).labels(spark)


def segment_users(spark: SparkSession, folder: str) -> DataFrame:
    """Every profiled user's final cluster and label."""
    result = fit(spark, folder, reread=True)
    return result.assign(result.features).select(
        "user_id", "cluster", result.label_column().alias("label")
    )


# Text exports


def _export(spark: SparkSession, lines: DataFrame, label: str) -> DataFrame:
    return sinks.write_text_lines(lines, new_run_dir(spark, label))


def export_badge_counts_text(spark: SparkSession, folder: str) -> DataFrame:
    """Badge counters as quoted keyed text, written as a text folder."""
    return _export(spark, keyed_text.badge_count_lines(badge_tier_counts(spark, folder)),
                   "badge-counts-text")


def export_badge_counts_live_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Badge counters exactly as the live badge job writes them."""
    return _export(
        spark, keyed_text.badge_count_live_lines(badge_tier_counts_swapped(spark, folder)),
        "badge-counts-live",
    )


def export_badge_counts_words(spark: SparkSession, folder: str) -> DataFrame:
    """Badge counters in the plain-words layout."""
    return _export(spark, keyed_text.badge_count_word_lines(badge_tier_counts(spark, folder)),
                   "badge-counts-words")


def export_post_counts_text(spark: SparkSession, folder: str) -> DataFrame:
    """Post counts as keyed text."""
    return _export(spark, keyed_text.post_count_lines(post_counts(spark, folder)),
                   "post-counts-text")


def export_user_badge_counts_text(spark: SparkSession, folder: str) -> DataFrame:
    """Awards per user and badge name as keyed text."""
    return _export(spark, keyed_text.user_badge_count_lines(user_badge_counts(spark, folder)),
                   "user-badge-counts-text")


def export_profiles_text(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles as the keyed text the clustering job reads."""
    return _export(spark, keyed_text.profile_lines(profile_frame(spark, folder)),
                   "profiles-text")
