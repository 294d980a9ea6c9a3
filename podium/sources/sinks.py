"""Writing tables and text folders.

Outputs are written with ``mode='errorifexists'`` by default: a job never
replaces an output that an earlier run produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a DataFrame reading it back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def write_text_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write a one-column DataFrame of text lines as a text folder; read it back.

    One row is one line: a line feed inside a row raises an error instead of
    turning it into two.  Carriage returns are ordinary characters.
    """
    line = F.col(lines.columns[0])
    broken = F.raise_error(F.concat(F.lit("a line feed would split this line: "), line))
    whole = lines.select(F.when(line.contains("\n"), broken).otherwise(line).alias("line"))
    whole.write.mode(mode).option("lineSep", "\n").text(path)
    return read_text_lines(lines.sparkSession, path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a text folder as ``line``, cut at line feeds only."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
