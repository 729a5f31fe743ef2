"""Connected groups of linked nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kasaflow.session import checkpointed


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and the lowest node ``root`` of its connected group, for links ``a``, ``b``.

    Every node in turn hands the lowest node it knows to its higher and its
    lower neighbours, until all links of a group lead to its lowest node.
    Roots themselves have no row.
    """
    links = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    while not lead_to_roots(links):
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        higher = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = higher.groupBy("a").agg(F.min("b").alias("low"))
        lower = higher.join(lowest, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("l"))
        links = checkpointed(lower.select("l.a", "l.b").where("a > b").distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def lead_to_roots(links: DataFrame) -> bool:
    """Whether each ``a`` has one ``b`` only, which is no ``a`` itself."""
    ends = links.select("a", F.lit(1).alias("links")).union(links.select("b", F.lit(0)))
    nodes = ends.groupBy("a").agg(F.sum("links").alias("links"), F.min("links").alias("least"))
    return nodes.where("links > 1 OR links = 1 AND least = 0").isEmpty()
