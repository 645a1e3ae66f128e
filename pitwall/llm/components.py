"""Connected components of a graph given as a table of links.

Alternating star contraction: each round links every node's larger neighbours to its smallest one
("large star"), then its smaller neighbours and itself to the smallest ("small star"), until every
component is a star around its smallest node.  The number of rounds grows with the logarithm of the
longest path.  Only links move, combined before each shuffle; each round is checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    others = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return others.union(least.select("a", F.col("m").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its component's smallest node, for every node that has a link.

    ``links`` has two integer columns ``a`` and ``b``; order, repeats and links of a node to itself don't
    matter, links to null are left out.  The smallest nodes are in the result too.
    """
    links = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    state = None
    while True:
        links = _small_star(_large_star(links).distinct()).distinct().checkpoint()
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
