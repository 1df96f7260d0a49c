"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.common import stored


def _lowest(links: DataFrame) -> DataFrame:
    """Links ``(a, b)`` with ``low``: the lowest of ``a`` and all it is linked to."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low")).select(
        F.col("a").alias("_a"), F.least("a", "low").alias("low"))
    return links.join(lowest, F.col("a") == F.col("_a")).drop("_a")


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (``a``, ``b``): ``node`` and ``component``.

    A component is named by its lowest node.  In turn, every node's higher
    neighbours, then all its lower ones, are linked to its lowest neighbour,
    until nothing changes; that takes few rounds even for long chains.  A node
    with very many links is only summed up and joined, never gathered.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        higher = (_lowest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                  .unionByName(_lowest(both).where("b < a and low = b").select("a", "b"))
                  .where("a != b").distinct())
        lower = _lowest(higher)
        links = stored(lower.select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .unionByName(lower.select("a", F.col("low").alias("b")))
                       .where("a != b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
