"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.workspace import shared_root


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of the edges ``a``, ``b`` (longs) but the roots themselves.

    The root is the smallest node that can be reached. Rounds of large and small stars
    hook every node onto the smallest neighbour known so far until nothing changes; the
    number of rounds grows with the logarithm of the longest path. A node with very many
    neighbours costs no more than its edges: minima are taken before the shuffle, and the
    joins hold one row per node on one side, so that adaptive execution can split the other.
    Each round is checkpointed, so a lost executor repeats one round at most.
    """
    shared_root(edges.sparkSession)
    ordered = lambda a, b: (F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    stars = edges.where("a <> b").select(*ordered("a", "b")).distinct().checkpoint()
    state = None
    while state != (state := _state(stars)):
        both = stars.union(stars.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")).checkpoint()
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct().checkpoint()
        low = large.groupBy("a").agg(F.min("b").alias("low")).checkpoint()
        small = large.join(low, "a").where("b <> low").select(*ordered("b", "low"))
        stars = small.union(low).distinct().checkpoint()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _state(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
