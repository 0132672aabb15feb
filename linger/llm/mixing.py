"""Mixes sources to target weights in an order that keeps the weights everywhere.

Each source's documents are shuffled into a stream of words and cut into blocks of
equal length. A schedule of slots says which source gives the next block: multiples
of the golden ratio, modulo 1, fall evenly into the sources' shares, so every
stretch of the mix is close to the target weights. The k-th slot of a source takes
its k-th block. Only Spark's own functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Weights of the sources in order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
# The mix's size as a share of all words, and how often a document may be taken.
MIX_SHARE = 1.5
MAX_COPIES = 2
BLOCK_WORDS = 4096
# A source's stream is ranked in this many parts, so that no task orders all of it.
STREAM_PARTS = 4096
SLOTS_PER_PART = 65536
# The shares' interval is cut into so many bins to find the source of a point.
BINS = 1024
GOLDEN = 0.6180339887498949
# Columns that the mix adds; columns of the same names are replaced.
NEW_COLUMNS = ("source_size", "target", "copy", "taken", "slot", "place")
WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words to take from each source: source, source_size, target and number, its place by name.

    The mix is shared out by weight; a source stops at ``MAX_COPIES`` times its size
    and the others share what it leaves, again by weight. The null source is last.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.lit(list(WEIGHTS)).cast("array<double>"), (F.pmod(F.col("number"), F.lit(len(WEIGHTS))) + 1).cast("int"))
    rows = sources.withColumn("number", F.row_number().over(by_name) - 1).withColumn("weight", weight)
    limit = MAX_COPIES * F.col("source_size")
    # Sources in the order in which they reach their limit as the words per weight
    # rise; the level at which the whole mix is shared out is the highest of these.
    fill = Window.orderBy(limit / F.col("weight"), "number")
    full = F.coalesce(F.sum(limit).over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (MIX_SHARE * F.sum("source_size").over(everything) - full) / open_weight
    levelled = rows.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return levelled.select("source", "source_size", "number", F.least(limit.cast("double"), F.col("weight") * F.col("level")).alias("target"))


def schedule(targets: DataFrame) -> DataFrame:
    """The slots of the mix: number (of the source), block and slot."""
    spark = targets.sparkSession
    ends = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    shares = targets.where("target > 0").withColumn("high", F.sum("target").over(ends) / F.lit(total or 1.0))
    shares = shares.withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("number")), F.lit(0.0)))
    shares = shares.select("number", "low", "high", F.explode(F.sequence(F.floor(F.col("low") * BINS), F.floor(F.col("high") * BINS))).alias("bin"))
    slots = spark.range(int(total // BLOCK_WORDS) + 1).select(F.col("id").alias("slot"), ((F.col("id") + 0.5) * GOLDEN % 1).alias("point"))
    drawn = slots.withColumn("bin", F.floor(F.col("point") * BINS)).join(shares, "bin").where("point >= low AND point < high")
    drawn = drawn.select("number", "slot", F.floor(F.col("slot") / SLOTS_PER_PART).alias("part"))
    before = Window.partitionBy("number").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = drawn.groupBy("number", "part").agg(F.count("*").alias("n"))
    parts = parts.select("number", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    rank = F.row_number().over(Window.partitionBy("number", "part").orderBy("slot")) - 1
    return drawn.withColumn("rank", rank).join(parts, ["number", "part"]).select("number", (F.col("base") + F.col("rank")).alias("block"), "slot")


def mix_sources(docs: DataFrame, work: str, seed: int = 0) -> DataFrame:
    """One row per document and time it is taken, with all columns of ``docs``.

    ``docs`` has doc_id, source and size (in words). New columns: source_size,
    target, copy, taken (words taken this time, less than the size only for the one
    document at which a source meets its target), slot (the place in the mix of the
    block in which the document starts) and place (the word of the mix at which it
    starts; the mix is read in this order). A document that is not taken has one row
    with null copy, slot and place and taken 0. Repeated rows are separate documents.
    The same input and seed give the same mix.
    """
    spark = docs.sparkSession
    source_targets(docs.select("source", "size")).write.parquet(f"{work}/targets")
    targets = spark.read.parquet(f"{work}/targets")
    key = F.xxhash64("doc_id", F.lit(seed))
    # The row travels as one value, so its column names can't clash with the new ones.
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source", "size", key.alias("key"), F.pmod(key, F.lit(STREAM_PARTS)).alias("part"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("n")).withColumn("base", F.coalesce(F.sum("n").over(before), F.lit(0)))
    parts = parts.join(targets, parts["source"].eqNullSafe(targets["source"])).select(
        parts["source"].alias("part_source"), F.col("part").alias("part_number"), "base", "number", "source_size", "target")
    inside = Window.partitionBy("source", "part").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(
        parts, F.col("source").eqNullSafe(F.col("part_source")) & (F.col("part") == F.col("part_number")))
    start = F.col("base") + F.col("before")
    takes = F.array(*(
        F.struct(
            F.lit(copy).alias("copy"), (start + copy * F.col("source_size")).alias("at"),
            F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - copy * F.col("source_size") - start)).alias("taken"),
        ) for copy in range(MAX_COPIES)
    ))
    taken = placed.withColumn("take", F.explode_outer(F.filter(takes, lambda t: t["taken"] > 0)))
    slots = schedule(targets).withColumnRenamed("number", "slot_source")
    last = F.lit(targets.agg(F.sum("target")).first()[0] or 0.0)
    block = F.floor(F.col("take.at") / BLOCK_WORDS)
    joined = taken.join(slots, (F.col("number") == F.col("slot_source")) & (block == F.col("block")), "left")
    # The even spread can leave a source a slot or two short; such blocks end the mix.
    slot = F.coalesce("slot", F.floor(last / BLOCK_WORDS) + 1 + block)
    place = slot * BLOCK_WORDS + F.col("take.at") % BLOCK_WORDS
    return joined.select(
        *(F.col("row")[c].alias(c) for c in docs.columns if c not in NEW_COLUMNS), "source_size", "target", "take.copy",
        F.coalesce("take.taken", F.lit(0)).cast("long").alias("taken"), F.when(F.col("take").isNotNull(), slot).alias("slot"),
        F.when(F.col("take").isNotNull(), place).alias("place"),
    )
