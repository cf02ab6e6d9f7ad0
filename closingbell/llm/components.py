"""Connected components of a graph of links, without a task per component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.llm.frames import saved


def smallest_neighbours(links: DataFrame) -> DataFrame:
    """For each node a of `links` (a, b) the smallest of itself and its neighbours."""
    return links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """node and root, the smallest node that it is linked to over any number of
    `links` (a, b: long). Nodes without a link to another don't appear.

    Alternates two steps until nothing changes: each node links its larger
    neighbours, then its smaller ones, to the smallest node it sees. Links of
    a component thus turn into a star in few rounds, and a node with very many
    links is only ever reduced by a minimum and joined.
    """
    links = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                  "links")
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (both.join(smallest_neighbours(both), "a").where("b > a")
                  .select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct())
        least = smallest_neighbours(larger)
        smaller = (larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                   .unionAll(least.select("a", F.col("least").alias("b"))).where("a != b").distinct())
        following = saved(smaller, "links")
        # A star links each node to its root and no root to another node.
        roots = following.select(F.col("b").alias("a")).distinct()
        several = following.groupBy("a").agg(F.count("*").alias("n")).where("n > 1")
        links = following
        if following.join(roots, "a", "left_semi").isEmpty() and several.isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
                roots.select(F.col("a").alias("node"), F.col("a").alias("root")))
