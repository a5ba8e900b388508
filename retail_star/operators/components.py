"""Connected components of a graph given as links, in a number of passes that grows
with the logarithm of the longest chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_star.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) for every end of ``links`` (``a``, ``b``).

    Each pass points all neighbours of a node to the smallest among them, first
    the larger ones, then the smaller ones, which halves chains until every
    node is linked to its component's smallest.  Links with a null end are
    ignored.  A node of very many links is joined with one row, so the join can
    be split.
    """
    def pointed(pairs: DataFrame) -> tuple[DataFrame, tuple]:
        pairs = materialize(pairs.where("a > b").distinct(), "links")
        return pairs, tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = links.where("a is not null and b is not null")
    ends = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    alone = ends.where("a = b").select("a")
    ends, state = pointed(ends)
    while True:
        both = ends.union(ends.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = materialize(larger.distinct(), "larger")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        ends, now = pointed(smaller.union(least))
        if now == state:
            break
        state = now
    roots = ends.select(F.col("b").alias("id"), F.col("b").alias("component")).union(
        alone.select("a", "a").join(ends.select("a"), "a", "left_anti").select("a", "a"))
    return ends.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots.distinct())
