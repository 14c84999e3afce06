"""Connected components of a link table, entirely as distributed joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoremart.llm.storage import stored


def _lowest(pairs: DataFrame) -> DataFrame:
    """Each pair (node, other) with ``low``, the lowest of the node and all its others."""
    lows = pairs.groupBy("node").agg(F.min("other").alias("low"))
    return pairs.join(lows.select("node", F.least("node", "low").alias("low")), "node")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b: longs); component is its lowest node.

    Nodes first point their higher neighbours to the lowest node they know, then their
    lower ones, again and again, until every link leads straight to the lowest node. The
    number of rounds grows with the logarithm of the longest chain, and the links never
    grow in number. Null ends and links from a node to itself are ignored.
    """
    links = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
                   .where("a is not null and b is not null and a <> b").distinct(), "links")
    seen = None
    while True:
        both = links.union(links.select("other", "node"))
        large = _lowest(both).where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))
        down = _lowest(large.where("node > other").distinct())
        small = (down.select(F.col("other").alias("node"), F.col("low").alias("other"))
                 .union(down.select("node", F.col("low").alias("other"))).where("node > other").distinct())
        links = stored(small, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return links.select("node", F.col("other").alias("component")).union(
        links.select("other", "other").distinct())
