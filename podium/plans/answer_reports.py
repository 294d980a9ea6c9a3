"""Reports on questions and answers, over a folder of typed community tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium import tables
from podium.operators import answerers, network
from podium.operators.posts import ANSWER_TYPE, QUESTION_TYPE
from podium.plans import community
from podium.session import new_run_dir
from podium.sources import sinks


def _posts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(tables.table_path(folder, "forum_posts"))


def user_authority(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's authority: high for those who answer users of high authority."""
    return network.user_authority(network.answers_between_users(_posts(spark, folder)))


def answer_network_cores(spark: SparkSession, folder: str) -> DataFrame:
    """How many users each user is tied to by answers, and how closely knit their group is."""
    return network.network_cores(network.answers_between_users(_posts(spark, folder)))


def suggest_answerers(spark: SparkSession, folder: str) -> DataFrame:
    """Five users who could answer each open question, the best in one of its tags first."""
    return answerers.suggest_answerers(_posts(spark, folder), spark.read.parquet(tables.table_path(folder, "members")))


def segment_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """What the users labelled Good and Bad wrote: questions, answers, accepted answers and their mean score.

    Counts are taken per user before the labels are joined, so an account with many
    posts is combined where its posts are read.
    """
    segments = sinks.write_table(community.segment_users(spark, folder).select("user_id", "label"), new_run_dir(spark, "segments"))
    posts = _posts(spark, folder)
    accepted = posts.where("accepted_answer_id is not null").select(
        F.col("post_id").alias("parent_id"), F.col("accepted_answer_id").alias("post_id"))
    answers = posts.where(F.col("post_type_id") == ANSWER_TYPE).select("parent_id", "post_id", "owner_user_id").join(
        accepted, ["parent_id", "post_id"], "left_semi")
    per_user = posts.groupBy(F.col("owner_user_id").alias("user_id")).agg(
        F.count_if(F.col("post_type_id") == QUESTION_TYPE).alias("questions"),
        F.count_if(F.col("post_type_id") == ANSWER_TYPE).alias("answers"),
        F.sum(F.when(F.col("post_type_id") == ANSWER_TYPE, F.col("score"))).alias("answer_score"))
    taken = answers.groupBy(F.col("owner_user_id").alias("user_id")).agg(F.count("*").alias("accepted_answers"))
    count = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    return segments.join(per_user, "user_id", "left").join(taken, "user_id", "left").groupBy("label").agg(
        F.count("*").alias("users"), count("questions"), count("answers"), count("accepted_answers"),
        (F.sum("answer_score") / F.sum(F.when(F.col("answers") > 0, F.col("answers")))).alias("mean_answer_score"))
