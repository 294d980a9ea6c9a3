"""Small JSON logs that jobs append a record to and read back after a restart."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_if_present(spark: SparkSession, path: str, schema: str, source: str = "json") -> DataFrame:
    """The table at ``path``, or no rows if nothing was written there yet.

    Any other failure (no permission, an unreachable store) is raised: taking it
    for an empty log would redo or replace finished work.
    """
    try:
        return spark.read.schema(schema).format(source).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append_record(spark: SparkSession, path: str, schema: str, record: tuple) -> None:
    spark.createDataFrame([record], schema).coalesce(1).write.mode("append").json(path)
