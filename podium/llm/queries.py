"""The operators applied to the tables of a corpus folder, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import (decontamination, filter_audit, language_model, languages, mixing, periodic_runs, perplexity, quality,
                        shards, simhash, substrings, toxicity)
from podium.llm.tables import corpus, settled

SHARDS = 40


def _fold(folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut all passages of 50 bytes or more that an earlier document holds as well."""
    return substrings.without_repeats(corpus(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def uniform_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents to 40 shards at random, with row counts at most one apart."""
    text = F.coalesce("text", F.lit(""))
    docs = corpus(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shards.shuffled_shards(docs, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources by weight takes from each document."""
    docs = corpus(spark, tables_dir, "documents").select("doc_id", "source", mixing.word_count().alias("words"))
    return mixing.repetitions(docs).select(
        "doc_id", F.col("words").alias("size"), "source_size", "target",
        (F.col("words") * F.col("copies")).alias("taken"), "source", "copies")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's toxicity; a fifth of the labels is held out from learning."""
    docs = corpus(spark, tables_dir, "documents")
    labels = corpus(spark, tables_dir, "labels").where(_fold(5) != 0)
    return toxicity.score(docs, toxicity.fit(docs, labels)).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints are linked by two differing bits or fewer."""
    groups = simhash.near_duplicate_groups(corpus(spark, tables_dir, "documents"), shingle=3, radius=2)
    return groups.withColumn("fingerprint", simhash.hex_digits("fingerprint"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find every benchmark item that a document contains."""
    return decontamination.leaked_items(corpus(spark, tables_dir, "documents"), corpus(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents is held out from learning."""
    docs = corpus(spark, tables_dir, "documents")
    model = languages.fit(docs.where(_fold(4) != 2))
    return languages.identify(docs, model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def corpus_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a bigram model of six sevenths of them."""
    docs = corpus(spark, tables_dir, "documents")
    return language_model.score_texts(docs, _fold(7) != 2).withColumn("held_out", _fold(7) == 2)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document and keep those that read like others of their language."""
    return perplexity.judge_quality(corpus(spark, tables_dir, "documents")).drop("lang")


def run_digests(docs: DataFrame) -> DataFrame:
    """Find the runs of repeated words in ``docs(doc_id, text)``: their number, the strongest, and digests of all.

    The strongest run has the most periods, the first of equal ones.
    """
    stronger = lambda a, b: (
        F.when(b.length * a.period > a.length * b.period, b).otherwise(a))
    best = F.reduce("runs", F.get("runs", F.lit(0)), stronger)
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r.start.cast("string"), r.length.cast("string"), r.period.cast("string")), F.lit("\n"))), "")
    return periodic_runs.periodic_runs(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality; a fifth of the labels is held out from learning."""
    described = settled(quality.describe(corpus(spark, tables_dir, "documents")), "described")
    model = quality.fit(described, corpus(spark, tables_dir, "labels").where(_fold(5) != 0))
    return quality.score(described, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each language, for every order they could run in."""
    docs = corpus(spark, tables_dir, "documents").select("doc_id", "text", F.col("lang").alias("part"))
    return filter_audit.audit(filter_audit.failing_masks(docs), corpus(spark, tables_dir, "labels"))
