"""Connected groups of a graph, by joins and grouped minima alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oenolab.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that links lead to, for each node of ``links`` (``a``, ``b``).

    Every round ties each node's larger neighbours to its smallest one, then its smaller neighbours,
    until each group is a star around its smallest node. That takes about as many rounds as the
    logarithm of the longest chain. Minima combine before they are shuffled, and the joins that spread
    them can be split, so a node with very many links is no burden to one task. NULL ends are ignored.
    """
    both = F.col("a") != F.col("b")
    edges = checkpointed(links.where(both).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        ways = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = ways.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        wide = ways.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = wide.groupBy("a").agg(F.min("b").alias("m"))
        narrow = wide.join(least, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("x"))
        edges = checkpointed(narrow.select(F.col("x.a").alias("a"), F.col("x.m").alias("b")).where(both).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
