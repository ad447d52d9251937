"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.sources.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``, where component
    is the smallest node that links lead to.

    Alternates two steps on the table of links until nothing changes: each node
    links its larger neighbours to the smallest node around it, then its smaller
    ones. Both keep the components, and end in stars around the smallest nodes.
    The table never outgrows the number of links. Every round is written to the
    checkpoint folder, so a lost executor repeats one round at most.
    """
    stars = stage(_down(links.filter("a != b")), "components")
    before = None
    while (now := _state(stars)) != before:
        before = now
        stars = stage(_small_star(_large_star(stars)), "components")
    heads = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(heads)


def _down(links: DataFrame) -> DataFrame:
    """Every link once, from its larger node ``a`` to the smaller ``b``."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return _down(both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(smallest, "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _down(moved.unionByName(smallest.withColumnRenamed("low", "b")))
