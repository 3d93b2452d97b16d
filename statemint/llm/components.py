"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statemint.config import stored


def _sum_of_links(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def _with_least(links: DataFrame, least: DataFrame) -> DataFrame:
    """Each link with the least neighbour of its node ``a``.

    A join key of its own makes Spark exchange both sides for the join, so it
    can deal the links of a hub out to many tasks.
    """
    key = F.xxhash64("a").alias("key")
    return links.select("*", key).join(least.select("*", key), ["key", "a"]).drop("key")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every node of the links ``a``, ``b``.

    Alternates two steps until nothing changes. First every node links its
    larger neighbours to its smallest neighbour, then its smaller ones. Each
    step keeps at most one link per old link, and the number of rounds grows
    with the logarithm of the component's size. A hub's least neighbour is found by
    partial minima and its links are spread over tasks.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(links), None
    while (now := _sum_of_links(links)) != before:
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        # Links from a node to its larger neighbours move to its smallest one.
        large = links.select(F.col("b").alias("a"), F.col("a").alias("far"))
        large = _with_least(large, least)
        links = large.select(F.col("far").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        small = _with_least(links, least)
        links = small.select(F.col("b").alias("a"), F.col("least").alias("b")).union(small.select("a", F.col("least").alias("b")))
        links = stored(links.where("a <> b").distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
