"""The badge catalogue as its text file of unclosed row tags.

Each entry is one line ``<row Id="904" Name="Lamplighter" Type="1" Colour="2">``;
``Colour`` is the tier and the tags are never closed, so the file is not
well-formed XML and is read as text.  Lines without ``<row`` (the XML
declaration, root tags) are skipped.  A name listed more than once counts with
its last entry, the one with the highest ``Id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions import attribute_value, parse_long


def read_catalog_text(spark: SparkSession, path: str) -> DataFrame:
    """Load a catalogue text file or folder into ``catalog_id, name, badge_type, tier``."""
    return parse_catalog_lines(spark.read.text(path).withColumnRenamed("value", "line"))


def parse_catalog_lines(lines: DataFrame) -> DataFrame:
    line = F.col("line")
    entries = lines.filter(line.contains("<row")).select(
        parse_long(attribute_value(line, "Id")).alias("catalog_id"),
        attribute_value(line, "Name").alias("name"),
        parse_long(attribute_value(line, "Type")).try_cast("int").alias("badge_type"),
        parse_long(attribute_value(line, "Colour")).try_cast("int").alias("tier"),
    ).filter(F.col("catalog_id").isNotNull() & F.col("name").isNotNull())
    latest = entries.groupBy("name").agg(
        F.max_by(F.struct("catalog_id", "badge_type", "tier"), F.col("catalog_id")).alias("e")
    )
    return latest.select(
        F.col("e.catalog_id").alias("catalog_id"), "name",
        F.col("e.badge_type").alias("badge_type"), F.col("e.tier").alias("tier"),
    )
