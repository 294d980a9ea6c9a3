"""From raw documents to training shards: filter, de-duplicate, decontaminate, mix, shard.

Every stage takes all that the one before it kept.  The stages but the last
return the columns of ``documents``; the last adds ``shard`` and ``slot``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium.llm import decontamination, mixing, shards, simhash, toxicity
from podium.llm.queries import SHARDS
from podium.llm.tables import corpus, settled


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, as learned from the folder's labels."""
    return toxicity.without_toxic(docs, toxicity.fit(docs, corpus(spark, tables_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return simhash.without_near_duplicates(docs, shingle=3, radius=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = decontamination.leaked_items(docs, corpus(spark, tables_dir, "benchmark"))
    return docs.join(settled(leaks.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin out sources to their target shares of all words."""
    return mixing.mixed(docs)


def deal_to_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Shuffle all documents into equal shards."""
    return shards.shuffled_shards(docs, "doc_id", SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written before the next begins."""
    docs = corpus(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, tables_dir), name)
    return docs
