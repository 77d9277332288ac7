"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewright.session import checkpoint_root


def pin(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder, so that later jobs and retries read it back."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a, b``, both bigint); the root is the smallest node reachable.

    Every round ties each node's neighbours to the smallest of them, first those above the
    node and then those below it, until every component is a star around its root.  The
    number of rounds grows with the logarithm of the largest component.  Minima combine
    before they are shuffled, and a node with very many neighbours only skews a join, which
    adaptive execution splits.
    """
    stars = pin(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(stars.select("b", "b").distinct())
        before = now
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        above = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = above.groupBy("a").agg(F.min("b").alias("least"))
        below = above.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = pin(below.union(least.select("a", "least")).distinct())
