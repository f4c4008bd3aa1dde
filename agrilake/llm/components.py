"""Connected components of a graph that is only ever held as a distributed table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilake.storage import saved


def stars(links: DataFrame, large: bool) -> DataFrame:
    """Tie neighbours to the smallest node in reach. large: those above each node; else those below it, and itself."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else links
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    tied = both.join(least, "a")
    if large:
        tied = tied.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        tied = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    return tied.filter("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """node and component, the smallest node in it, for every node that has a link.

    links: columns a and b of one type that can be ordered. Large and small stars take turns until nothing
    changes, which takes few rounds even for long chains. Each round is a checkpoint.
    """
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().transform(saved)
    before = None
    while True:
        links = stars(stars(links, large=True), large=False).transform(saved)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
