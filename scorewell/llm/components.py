"""Connected components of a graph whose links lie in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewell.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node with a link in columns ``a, b``.

    The component is the smallest node reachable. Each round hangs the larger
    neighbours of every node, then the smaller ones, on the smallest of them,
    until each component is a star; the rounds grow with the logarithm of a
    component's size. Minima are taken before the shuffle, so a node with very
    many links costs no task more than others.
    """
    edges = saved(_ordered(links.select("a", "b")), "links")
    state = None
    while (found := _state(edges)) != state:
        state = found
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        least = least.select("a", F.least("a", "least").alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = saved(_ordered(larger), "links")
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        smaller = edges.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = saved(_ordered(smaller.unionAll(least.select("a", F.col("least").alias("b")))), "links")
    stars = edges.groupBy("a").agg(F.min("b").alias("b"))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from the larger to the smaller node, without loops."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
