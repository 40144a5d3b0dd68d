"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """For every node of ``edges`` (columns a, b) the smallest node it is connected to: columns node, root.

    Alternates two steps until nothing changes: link each node's larger
    neighbours to its smallest one, then each node's smaller neighbours. Both
    keep the components and shorten paths, so few rounds are needed. The
    smallest neighbour is found by an aggregate that combines before the
    shuffle, so a node may have any number of links.
    """
    pairs = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        linked = both.join(smallest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smallest = linked.groupBy("a").agg(F.min("b").alias("least"))
        moved = linked.join(smallest, "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        pairs = moved.union(smallest).distinct().checkpoint()
        after = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(pairs.select("b", "b")).distinct()
        before = after
