"""Mixing sources to target weights by capped water-filling.

Each source gets a share of all words by its weight, but no more than a number
of epochs over its own words; what a capped source cannot take goes to the
others by weight until no target is above its cap.  A target is then met by
whole repetitions of the source and a seeded fraction of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.tables import settled

#: A source's documents of similar length are dealt into so many cells, of which a fraction is taken.
CELLS = 1024


def word_count(text: str = "text") -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sources: DataFrame, most_epochs: float) -> DataFrame:
    """``sources(source, weight, words)``, one row each, with the ``target`` of every source.

    The level is where the targets ``min(cap, level * weight)`` add up to all
    words; sources are capped in the order in which a rising level meets their
    caps.
    """
    cap = F.col("words") * F.lit(float(most_epochs))
    upto = Window.orderBy(cap / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    left = F.sum("words").over(every) - F.coalesce(F.sum(cap).over(upto), F.lit(0.0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(upto), F.lit(0.0))
    return (sources.withColumn("level", left / weight_left)
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= cap, F.col("level"))).over(every))
            .withColumn("target", F.least(cap, F.coalesce(F.col("level") * F.col("weight"), cap)))
            .drop("level"))


def weighted_by_rank(sources: DataFrame, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Give the sources ``weights`` in turn, by code point order with null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    return sources.withColumn("weight", weight)


def repetitions(docs: DataFrame, weights=weighted_by_rank, most_epochs: int = 3, seed: int = 0) -> DataFrame:
    """How often the mix takes each row of ``docs(doc_id, source, words)``.

    Returns ``docs`` with its source's ``source_size`` and ``target`` and the
    row's ``copies``, from 0 to ``most_epochs``.  ``weights`` adds a ``weight``
    to a table of sources.  The fraction beyond whole repetitions is drawn by a
    digest of ``doc_id`` within each length class of a source, longest first;
    what a class misses is made up by the next, so a source ends within a few
    short documents of its target.  A null source is a source of its own.
    """
    length = F.floor(F.log2(F.col("words") + 1.0)).cast("int")
    cell = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(CELLS)).cast("int")
    dealt = docs.select("doc_id", "source", "words", length.alias("length"), cell.alias("cell"))
    cells = settled(dealt.groupBy("source", "length", "cell").agg(F.sum("words").alias("words")), "cells")
    sources = settled(targets(weights(cells.groupBy("source").agg(F.sum("words").alias("words"))), most_epochs), "targets")

    sources = sources.withColumn("ratio", F.least(F.lit(float(most_epochs)), F.when(
        F.col("words") > 0, F.col("target") / F.col("words")).otherwise(0.0)))
    classes = (cells.groupBy("source", "length").agg(F.array_sort(F.collect_list(F.struct("cell", "words"))).alias("cells"))
               .groupBy("source").agg(F.sort_array(F.collect_list(F.struct("length", "cells")), asc=False).alias("classes")))
    same = F.col("l.source").eqNullSafe(F.col("r.source"))
    plan = (classes.alias("l").join(sources.alias("r"), same)
            .select("r.source", F.col("words").alias("source_size"), "target", F.floor("ratio").cast("int").alias("whole"),
                    F.explode(_cuts(F.col("classes"), F.col("ratio") - F.floor("ratio"))).alias("cut"))
            .select("source", "source_size", "target", "whole", "cut.length", "cut.cells"))
    plan = settled(plan, "plan")
    joined = docs.withColumns({"length": length, "cell": cell}).alias("l").join(
        plan.alias("r"), same & (F.col("l.length") == F.col("r.length")))
    return joined.select("l.*", "source_size", "target",
                         (F.col("whole") + (F.col("cell") < F.col("cells")).cast("int")).alias("copies")
                         ).drop("length", "cell")


def _cuts(classes: Column, fraction: Column) -> Column:
    """For every length class, longest first, how many of its cells to take."""
    def best(cells: Column, wanted: Column) -> Column:
        """Take cells in order while that brings their words closer to what is wanted: ``(cell, words)``."""
        start = F.struct(F.lit(0).alias("cells"), F.lit(0).cast("long").alias("words"), F.lit(True).alias("open"))

        def step(s: Column, cell: Column) -> Column:
            take = s["open"] & (s["words"] + cell["words"] / 2 < wanted)
            return F.struct(F.when(take, cell["cell"] + 1).otherwise(s["cells"]).alias("cells"),
                            F.when(take, s["words"] + cell["words"]).otherwise(s["words"]).alias("words"),
                            take.alias("open"))
        return F.aggregate(cells, start, step)

    def next_class(s: Column, group: Column) -> Column:
        words = F.aggregate(group["cells"], F.lit(0).cast("long"), lambda total, cell: total + cell["words"])
        wanted = s["missing"] + fraction * words
        taken = F.transform(F.array(wanted), lambda w: F.struct(w.alias("wanted"), best(group["cells"], w).alias("best")))
        return F.element_at(F.transform(taken, lambda t: F.struct(
            (t["wanted"] - t["best"]["words"]).alias("missing"),
            F.concat(s["cuts"], F.array(F.struct(group["length"].alias("length"), t["best"]["cells"].alias("cells")))
                     ).alias("cuts"))), 1)

    start = F.struct(F.lit(0.0).alias("missing"), F.array().cast("array<struct<length:int,cells:int>>").alias("cuts"))
    return F.aggregate(classes, start, next_class, lambda s: s["cuts"])


def mixed(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The rows of ``docs(doc_id, source, text)``, each as often as the mix takes it, with their own columns."""
    own = docs.select(F.struct("*").alias("row"), "doc_id", "source", word_count().alias("words"))
    return repetitions(own, seed=seed).select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")
