"""Intermediate tables: written once to shared storage, then read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium.session import new_run_dir


def settled(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the checkpoint directory and read it back.

    What follows starts from files that outlive a lost executor, and Spark
    knows their size when it picks a join.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a corpus folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
