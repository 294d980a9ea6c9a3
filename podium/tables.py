"""Typed community tables, read from a folder of Parquet files.

Each loader selects only the columns the operators need, so Catalyst prunes the
Parquet scan to them, and removes exact copies the exports are known to hold:
member rows repeat per ``user_id`` and award rows repeat per ``award_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_members(spark: SparkSession, folder: str, export: str = "members") -> DataFrame:
    """One row per user account: ``user_id, reputation, up_votes, down_votes``."""
    return members_from(spark.read.parquet(table_path(folder, export)))


def members_from(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("reputation").cast("bigint").alias("reputation"),
        F.col("up_votes").cast("bigint").alias("up_votes"),
        F.col("down_votes").cast("bigint").alias("down_votes"),
    ).dropDuplicates(["user_id"])


def read_posts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per post: ``post_id, owner_user_id`` (owner nullable)."""
    return posts_from(spark.read.parquet(table_path(folder, "forum_posts")))


def posts_from(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("post_id").cast("bigint").alias("post_id"),
        F.col("owner_user_id").cast("bigint").alias("owner_user_id"),
    )


def read_typed_posts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per post with its kind: ``post_id, owner_user_id, post_type_id``."""
    raw = spark.read.parquet(table_path(folder, "forum_posts"))
    return raw.select(
        F.col("post_id").cast("bigint").alias("post_id"),
        F.col("owner_user_id").cast("bigint").alias("owner_user_id"),
        F.col("post_type_id").cast("int").alias("post_type_id"),
    )


def read_awards(spark: SparkSession, folder: str, export: str = "awards") -> DataFrame:
    """Badge awards as exported, copies included: ``award_id, user_id, name``.

    Operators that count awards remove the copies themselves, after any filter,
    so that only the rows they keep are shuffled by ``award_id``.
    """
    return awards_from(spark.read.parquet(table_path(folder, export)))


def awards_from(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("award_id").cast("bigint").alias("award_id"),
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("name").cast("string").alias("name"),
    )


def read_award_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The badge catalogue: ``catalog_id, name, badge_type, tier``."""
    return catalog_from(spark.read.parquet(table_path(folder, "award_catalog")))


def catalog_from(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("catalog_id").cast("bigint").alias("catalog_id"),
        F.col("name").cast("string").alias("name"),
        F.col("badge_type").cast("int").alias("badge_type"),
        F.col("tier").cast("int").alias("tier"),
    )
