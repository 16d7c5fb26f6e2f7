"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hidrored.llm.common import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected(links: DataFrame) -> DataFrame:
    """Component of every node in ``links`` (a, b long): columns node, component.

    The component is its smallest node. Alternates two steps until nothing changes: each
    node links its larger neighbours to the smallest one it knows, then does the same for
    its smaller neighbours. Rounds grow with the logarithm of the longest path, each is a
    grouped minimum and a join, and each ends in a stored table. Null ends and self-links
    are ignored; an empty table has no components.
    """
    edges = stored(links.select("a", "b").where(F.col("a") != F.col("b"))
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while True:
        both = _both_ways(edges)
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = (both.where(F.col("b") > F.col("a")).join(least, "a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        large = stored(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a")
                 .select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
                 .where(F.col("a") != F.col("b")).distinct())
        edges = stored(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
                         .distinct()))
