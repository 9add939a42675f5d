"""Connected components of a link table that is too large for one machine.

Alternates two star contractions until nothing changes: every node links its
larger neighbours to the smallest node it knows, then its smaller ones.  The
number of links never grows, and rounds grow with the logarithm of the longest
chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transferwatch.llm.common import split_join, stored


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    return split_join(both, least, "a").filter("b > a").select(F.col("low").alias("a"), "b").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("b").agg(F.min("a").alias("low"))
    moved = split_join(links, least, "b").filter("a != low").select(F.col("low").alias("a"), F.col("a").alias("b"))
    return moved.union(least.select(F.col("low").alias("a"), "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` (its smallest node) for every node in ``links`` (``a``, ``b``).

    Links of a node to itself and links with a null end are ignored.
    """
    links = stored(
        links.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links"
    )

    def state(df: DataFrame) -> tuple:
        # The sum of hashes tells whether the set of links is the same as before.
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    before, now = None, state(links)
    while now != before:
        links = stored(_small_star(_large_star(links)), "links")
        before, now = now, state(links)
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    )
