"""Uniform random sharding with exact shard sizes.

The rows fall into blocks by a digest of their key.  How many rows each block
sends to each shard is drawn first, from the distribution a uniform shuffle
would give: the table of blocks by shards is halved again and again, and each
half's share of every shard is a hypergeometric draw.  Then each block permutes
its rows and deals them out by its line of the table, and each shard permutes
what it received: it orders its rows by a second digest, in cells of a range of
digests each, so that no task has to hold a whole shard.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.tables import settled

#: Rows a block or a cell holds on average at most, and the fewest blocks.
BLOCK_ROWS = 250_000
FEWEST_BLOCKS = 64


def shuffled_shards(rows: DataFrame, key: str, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with a ``shard`` (0 to ``shards - 1``) and a ``slot`` (gapless from 0 in each shard).

    Shard sizes differ by one row at most, and every arrangement is equally
    likely over seeds; the same rows and seed give the same result.  Repeated
    rows and null keys are dealt out like others.  Columns named ``shard`` or
    ``slot`` are replaced.  An empty table gives an empty result.
    """
    rows = rows.drop("shard", "slot")
    total = rows.count()
    blocks = 2 ** ceil(log2(max(FEWEST_BLOCKS, total / BLOCK_ROWS)))
    cells = 2 ** ceil(log2(max(1, total / shards / BLOCK_ROWS)))
    blank = [F.col(f"row.`{name}`").isNull() for name in rows.columns]
    whole = rows.select(F.struct("*").alias("row")).withColumn("mark", F.xxhash64("row", *blank))
    digest = lambda salt: F.xxhash64(F.lit(seed), F.lit(salt), F.col(f"row.`{key}`"), "mark")
    placed = whole.withColumn("block", F.pmod(digest("block"), F.lit(blocks)))

    plan = _communication_table(placed.groupBy("block").count(), total, blocks, shards, seed)
    plan = settled(plan, "communication")
    order = Window.partitionBy("block").orderBy(digest("first"))
    dealt = (placed.withColumn("place", F.row_number().over(order)).join(plan, "block")
             .select("row", _entries_below("upto", "place", shards).alias("shard"), digest("second").alias("second")))
    dealt = dealt.withColumn("cell", F.floor((F.shiftright("second", 32) + 2 ** 31) * cells / 2 ** 32))
    if cells == 1:
        before = F.lit(0)
    else:
        dealt = settled(dealt, "dealt")
        sizes = dealt.groupBy("shard", "cell").count()
        earlier = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
        sizes = sizes.select("shard", "cell", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
        dealt, before = dealt.join(settled(sizes, "cells"), ["shard", "cell"]), F.col("before")
    order = Window.partitionBy("shard", "cell").orderBy("second")
    return dealt.withColumn("place", F.row_number().over(order)).select(
        "row.*", F.col("shard").cast("int").alias("shard"), (before + F.col("place") - 1).cast("long").alias("slot"))


def _shard_size(shard: Column, total: int, shards: int) -> Column:
    return (F.lit(total // shards) + F.when(shard < total % shards, 1).otherwise(0)).cast("long")


def _communication_table(counts: DataFrame, total: int, blocks: int, shards: int, seed: int) -> DataFrame:
    """Per block the running totals of the rows it sends to each shard: ``(block, upto)``."""
    spark = counts.sparkSession
    every = spark.range(blocks).withColumnRenamed("id", "block").join(counts, "block", "left")
    sizes = F.transform(F.array_sort(F.collect_list(F.struct("block", F.coalesce("count", F.lit(0)).alias("n")))),
                        lambda x: x["n"].cast("long"))

    table = every.agg(sizes.alias("sizes")).select(
        F.lit(0).cast("long").alias("block"), "sizes",
        F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda k: _shard_size(k, total, shards)).alias("room"))
    half = F.floor(F.size("sizes") / 2).cast("int")
    first = F.slice("sizes", F.lit(1), half)
    left = _dealt("room", _total(first), F.xxhash64(F.lit(seed), F.size("sizes"), "block"))
    halves = F.explode(F.array(
        F.struct((2 * F.col("block")).alias("block"), first.alias("sizes"), F.col("left").alias("room")),
        F.struct((2 * F.col("block") + 1).alias("block"), F.slice("sizes", half + 1, half).alias("sizes"),
                 F.zip_with("room", "left", lambda a, b: a - b).alias("room"))))
    for level in range(int(log2(blocks))):
        table = table.withColumn("left", left).select(halves.alias("half")).select("half.*")
        if level == 3:
            table = table.repartition("block")
    running = F.aggregate("room", F.array().cast("array<long>"), lambda done, n: F.concat(
        done, F.array(n + F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)))))
    return table.select("block", running.alias("upto"))


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda total, n: total + n)


def _dealt(room: str, draws: Column, seed: Column) -> Column:
    """Draw ``draws`` rows from all that have ``room`` in some shard: how many of each shard, as an array."""
    def step(state: Column, part: Column) -> Column:
        left = state["draws"] - state["last"]
        return F.struct(
            (state["rows"] - part).alias("rows"), left.alias("draws"),
            _hypergeometric(state["rows"], part, left, F.xxhash64(seed, F.size(state["taken"]))).alias("last"),
            F.concat(state["taken"], F.array(state["last"])).alias("taken"))

    none = F.lit(0).cast("long")
    start = F.struct(_total(F.col(room)).alias("rows"), draws.alias("draws"), none.alias("last"),
                     F.array().cast("array<long>").alias("taken"))
    return F.aggregate(room, start, step, lambda state: F.concat(
        F.slice(state["taken"], 2, F.size(state["taken"])), F.array(state["last"])))


def _hypergeometric(rows: Column, marked: Column, draws: Column, seed: Column) -> Column:
    """The number of marked rows among ``draws`` of ``rows``.

    Walks up and then down from the likeliest number; each number replaces the
    one held so far with its share of the weight seen.  Nine standard
    deviations to either side hold all that a double can tell from one.
    """
    share = marked / F.greatest(rows, F.lit(1))
    given = F.struct(rows.alias("rows"), marked.alias("marked"), draws.alias("draws"), seed.alias("seed"),
                     F.floor((draws + 1) * (marked + 1) / (rows + 2)).alias("mode"),
                     F.ceil(9 * F.sqrt(draws * share * (1 - share)) + 10).cast("long").alias("reach"))

    def draw(g: Column) -> Column:
        def ratio(k: Column) -> Column:
            """How much likelier k + 1 is than k."""
            return ((g["marked"] - k).cast("double") * (g["draws"] - k)
                    / ((k + 1).cast("double") * (g["rows"] - g["marked"] - g["draws"] + k + 1)))

        def step(s: Column, k: Column) -> Column:
            weight = F.when(k > g["mode"], s["weight"] * ratio(k - 1)).otherwise(
                F.when(k == g["mode"] - 1, 1.0).otherwise(s["weight"]) / ratio(k))
            chance = F.pmod(F.xxhash64(g["seed"], k), F.lit(2 ** 53)) / float(2 ** 53)
            return F.struct(weight.alias("weight"), (s["sum"] + weight).alias("sum"),
                            F.when(chance * (s["sum"] + weight) < weight, k).otherwise(s["at"]).alias("at"))

        none = F.array().cast("array<long>")
        most = F.least(g["draws"], g["marked"], g["mode"] + g["reach"])
        least = F.greatest(F.lit(0), g["draws"] + g["marked"] - g["rows"], g["mode"] - g["reach"])
        numbers = F.concat(F.when(most > g["mode"], F.sequence(g["mode"] + 1, most)).otherwise(none),
                           F.when(least < g["mode"], F.sequence(g["mode"] - 1, least)).otherwise(none))
        start = F.struct(F.lit(1.0).alias("weight"), F.lit(1.0).alias("sum"), g["mode"].alias("at"))
        return F.aggregate(numbers, start, step, lambda s: s["at"])

    return F.element_at(F.transform(F.array(given), draw), 1)


def _entries_below(running: str, place: str, length: int) -> Column:
    """How many entries of an ascending array are below ``place``, by halving."""
    steps = F.array(*[F.lit(2 ** k) for k in range(length.bit_length() - 1, -1, -1)])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        (at + step <= length) & (F.get(F.col(running), at + step - 1) < F.col(place)), at + step).otherwise(at))
