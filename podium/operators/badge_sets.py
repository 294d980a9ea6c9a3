"""Sets of badges that many users hold together.

Sets grow one badge at a time, all sets of one size in the same Spark job.  Users
with the same badges are combined into one row first, badges ordered from the most
to the least common.  A row of the search is a set, the more common badges its
holders have beside it, and how many users that is.  Extending a set by one of
these badges leaves fewer badges beside it, so ever more rows become equal and are
combined again.  No group of users or rows is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.session import new_run_dir
from podium.sources.sinks import write_table

LEAST_PERCENT = 2


def badges_held_together(held: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """Every set of two or more badges that ``percent`` of all holders have in full: ``badges, users, share``.

    ``held(user_id, name)`` says who has which badge; repeated rows count once.
    ``badges`` are in code-point order and ``share`` is that of all users in ``held``.
    """
    spark = held.sparkSession
    save = lambda df, label: write_table(df, new_run_dir(spark, label))
    held = save(held.select("user_id", "name").distinct(), "held-badges")
    holders = held.agg(F.count_distinct("user_id")).first()[0]
    often = F.col("users") * 100 >= percent * holders

    by_count = Window.orderBy(F.desc("users"), "name")
    names = save(held.groupBy("name").agg(F.count("*").alias("users")).where(often)
                 .select("name", F.row_number().over(by_count).alias("badge")), "common-badges")
    beside = (held.join(names, "name").groupBy("user_id").agg(F.sort_array(F.collect_list("badge")).alias("beside"))
              .groupBy("beside").agg(F.count("*").alias("users")))
    rows = save(beside.select(F.array().cast("array<int>").alias("set"), "beside", "users"), "badge-sets")

    found = rows.limit(0).select("set", "users")
    while not rows.isEmpty():
        extended = save(
            rows.select("set", "beside", "users", F.posexplode("beside").alias("at", "badge"))
            .groupBy(F.concat(F.array("badge"), "set").alias("set"), F.slice("beside", F.lit(1), F.col("at")).alias("beside"))
            .agg(F.sum("users").alias("users")), "badge-sets")
        frequent = save(extended.groupBy("set").agg(F.sum("users").alias("users")).where(often), "frequent-sets")
        found = found.union(frequent.where(F.size("set") > 1))
        rows = extended.where(F.size("beside") > 0).join(frequent.select("set"), "set", "left_semi")
    spelled = found.select("set", "users", F.explode("set").alias("badge")).join(names, "badge")
    return spelled.groupBy("set", "users").agg(F.sort_array(F.collect_list("name")).alias("badges")).select(
        "badges", "users", (F.col("users") / holders).alias("share"))
