"""Full-text search over posts from a saved index.

The index is three Parquet tables under one folder.  ``postings`` holds how often each
word occurs in each post that has it, every file sorted by word; ``words`` holds how rare
each word is and how much it can count; ``posts`` holds the number of posts and words.

A request is answered exactly without scoring every post that shares a common word
with it.  A few posts are scored first: ten posts are certain to reach their tenth best
score.  Words that together cannot reach it are then left out: a post with no other word
is not among the ten best.  Of the posts found by the remaining words, the nearest ten are
scored under all words, and then those that can still equal them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.sources.sinks import write_table

BEST = 10
#: Scores are rounded to so many decimals before they are ranked.
DECIMALS = 6
#: Requests with up to so many words push them down to the scan of the postings.
MOST_PUSHED_WORDS = 10_000
#: One post in so many is scored first, to learn which scores are within reach.
FIRST_SCORED = 64

#: Sums this much below another may still round to the same score.
_ROUNDING = 2 * 10 ** -DECIMALS
#: Weights are counted in steps of this size to find one that ten posts reach.
_WEIGHT_STEP = 0.01

_SATURATION, _LENGTH_SHARE = 1.2, 0.75


def words_of(text: Column) -> Column:
    """The lower-cased runs of letters, marks and digits of a text, in order."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0)), F.lower)


def plain_text(html: Column) -> Column:
    """A post's body with a space in place of every tag and entity."""
    return F.regexp_replace(F.regexp_replace(html, "<[^>]*>", " "), r"&[\p{L}\p{Nd}#]+;", " ")


def _weight(mean_length: float) -> Column:
    """How much a word counts in a post: more the more often it occurs there, less in longer posts."""
    found, relative = F.col("found"), F.col("length") / F.lit(mean_length)
    return found * (_SATURATION + 1) / (found + _SATURATION * (1 - _LENGTH_SHARE + _LENGTH_SHARE * relative))


def _mean_length(spark: SparkSession, path: str) -> tuple[int, float]:
    """The number of indexed posts and the mean of their words."""
    count, words = spark.read.parquet(f"{path}/posts").first()
    return count, (words or 1) / max(count, 1)


def _word_counts(posts: DataFrame) -> DataFrame:
    """How often each word occurs in each post, counted within the post: ``post_id, length, word, found``."""
    split = posts.select("post_id", F.sort_array(words_of(plain_text(F.col("body")))).alias("words"))
    firsts = F.filter(F.transform("words", lambda _, i: i), lambda i: (i == 0) | (F.get("words", i) != F.get("words", i - 1)))
    counts = F.transform("firsts", lambda i, place: F.struct(
        F.get("words", i).alias("word"), (F.coalesce(F.get("firsts", place + 1), F.size("words")) - i).alias("found")))
    counted = split.withColumn("firsts", firsts).select("post_id", F.size("words").alias("length"), counts.alias("counts"))
    # With a plain inline Spark would look for posts without words first, and split and count every text for that too.
    return counted.select("post_id", "length", F.inline_outer("counts")).where("word is not null")


def write_index(posts: DataFrame, path: str) -> None:
    """Index the ``body`` of all ``posts(post_id, body)`` under ``path``; null bodies have no words."""
    postings = write_table(
        _word_counts(posts.select("post_id", "body").repartition("post_id")).sortWithinPartitions("word"), f"{path}/postings")
    write_table(postings.agg(F.lit(posts.count()).alias("posts"), F.sum("found").alias("words")), f"{path}/posts")

    count, mean_length = _mean_length(posts.sparkSession, path)
    steps = postings.select("word", _weight(mean_length).alias("weight")).groupBy(
        "word", F.floor(F.col("weight") / _WEIGHT_STEP).alias("step")).agg(
        F.count("*").alias("posts"), F.min("weight").alias("least"), F.max("weight").alias("most"))
    falling = Window.partitionBy("word").orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, 0)
    holders = F.col("posts")
    write_table(
        steps.withColumn("reached_by", F.sum("posts").over(falling)).groupBy("word").agg(
            F.sum("posts").alias("posts"), F.max("most").alias("best_weight"),
            F.coalesce(F.max(F.when(F.col("reached_by") >= BEST, F.col("least"))), F.lit(0.0)).alias("tenth_weight"))
        .select("word", F.log(1 + (count - holders + 0.5) / (holders + 0.5)).alias("rarity"), "best_weight", "tenth_weight"),
        f"{path}/words")


def _with_needed(asked: DataFrame) -> DataFrame:
    """Mark the words of which a post must have one to be among the best, and add what the others can give together."""
    needed = F.col("reach") >= F.col("certain") - _ROUNDING
    others = F.max(F.when(~needed, F.col("reach"))).over(Window.partitionBy("request_id"))
    return asked.withColumn("needed", needed).withColumn("others", F.coalesce(others, F.lit(0.0)))


def _request_words(requests: DataFrame, words: DataFrame) -> DataFrame:
    """The indexed words of every request, and whether a post must have one of them to be among the best.

    ``reach`` is the most that a word and those that count less can give together;
    ``certain`` is a score that ten posts reach.
    """
    asked = requests.select("request_id", F.explode(F.array_distinct(words_of(F.col("text")))).alias("word"))
    most = F.col("rarity") * F.col("best_weight")
    whole = Window.partitionBy("request_id")
    rising = whole.orderBy(most, "word").rowsBetween(Window.unboundedPreceding, 0)
    return _with_needed(asked.join(words, "word").select(
        "request_id", "word", "rarity", F.sum(most).over(rising).alias("reach"),
        F.max(F.col("rarity") * F.col("tenth_weight")).over(whole).alias("certain")))


def _best(scores: DataFrame) -> DataFrame:
    """The ten best of ``scores(request_id, post_id, score)`` for each request, with their ``rank``."""
    order = Window.partitionBy("request_id").orderBy(F.desc("score"), "post_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST)


def _kept(rows: DataFrame) -> DataFrame:
    """``rows`` computed and cached now, so that joins know their size and send few rows to many, not many to few."""
    rows = rows.cache()
    rows.count()
    return rows


def search(spark: SparkSession, path: str, requests: DataFrame) -> DataFrame:
    """The ten best posts for each of ``requests(request_id, text)``: ``request_id, rank, post_id, score``.

    Ties go to the smaller ``post_id``; posts without any of the words never match.
    """
    asked = _kept(_request_words(requests, spark.read.parquet(f"{path}/words")))
    postings = spark.read.parquet(f"{path}/postings")
    names = [r["word"] for r in asked.select("word").distinct().limit(MOST_PUSHED_WORDS + 1).collect()]
    if len(names) <= MOST_PUSHED_WORDS:
        postings = postings.where(F.col("word").isin(names))
    postings = postings.select("word", "post_id", _weight(_mean_length(spark, path)[1]).alias("weight"))
    score = F.sum(F.col("rarity") * F.col("weight"))

    few = postings.where(F.pmod(F.xxhash64("post_id"), F.lit(FIRST_SCORED)) == 0)
    reached = _best(asked.join(few, "word").groupBy("request_id", "post_id").agg(score.alias("score"))).where(
        F.col("rank") == BEST).select("request_id", F.col("score").alias("reached"))
    asked = _kept(_with_needed(asked.join(reached, "request_id", "left").withColumn("certain", F.greatest("certain", "reached"))))

    def scored(pairs: DataFrame) -> DataFrame:
        """The scores of ``pairs(request_id, post_id)`` under all words of the request."""
        return _kept(pairs.select("request_id", "post_id")).join(postings, "post_id").join(
            asked.select("request_id", "word", "rarity"), ["request_id", "word"]).groupBy("request_id", "post_id").agg(
            score.alias("score"))

    near = _kept(asked.where("needed").join(postings, "word").groupBy("request_id", "post_id").agg(
        score.alias("score"), (score + F.first("others")).alias("most"), F.first("certain").alias("certain")).where(
        F.col("most") >= F.col("certain") - _ROUNDING).select("request_id", "post_id", "score", "most"))
    nearest = scored(_best(near)).groupBy("request_id").agg(
        F.when(F.count("*") == BEST, F.min("score")).otherwise(0.0).alias("reached"))
    within = near.join(nearest, "request_id").where(F.col("most") >= F.col("reached") - _ROUNDING)
    return _best(scored(within).withColumn("score", F.round("score", DECIMALS))).select("request_id", "rank", "post_id", "score")
