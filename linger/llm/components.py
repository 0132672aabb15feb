"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, work: str) -> DataFrame:
    """Map every linked node to the smallest node it is connected with.

    ``links`` has long columns a and b. Each round hangs the neighbours of every
    node under its smallest neighbour, first the larger ones, then the smaller
    ones, until all components are stars; the number of rounds grows with the
    logarithm of the longest path. Returns node and root, without the roots.
    """
    spark = links.sparkSession
    ordered = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v")
    before, round_ = None, 0
    while True:
        ordered.distinct().write.parquet(f"{work}/links-{round_}")
        edges = spark.read.parquet(f"{work}/links-{round_}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before, round_ = now, round_ + 1
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        ordered = smaller.unionByName(lowest.select("u", F.col("m").alias("v")))
