"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlpulse.llm.storage import settled


def _links(df: DataFrame, a: str, b: str) -> DataFrame:
    return df.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).filter("node != root").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for each node of ``links`` (``a``, ``b``) but the roots, root being the least node reachable.

    Each round ties every node's larger neighbours to its least neighbour,
    then does the same for the smaller ones, until every component is a star.
    The number of rounds grows with the logarithm of the longest chain.
    Links from a node to itself or to null are ignored.
    """
    stars, before = settled(_links(links, "a", "b")), None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == before:
            return stars
        before = state
        both = stars.select("node", F.col("root").alias("near")).union(stars.select("root", "node"))
        least = both.groupBy("node").agg(F.min("near").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        larger = _links(both.filter("near > node").join(least, "node"), "near", "least")
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node")
        stars = settled(_links(smaller.select("root", "least").union(smaller.select("node", "least")), "root", "least"))
