"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns ``a``, ``b``); the root is the smallest node reachable.

    Alternates two steps that each hang nodes on a smaller neighbour until every component is a
    star around its root. The number of rounds grows with the logarithm of the longest path, and
    no task ever holds a component. The links of every round are written to the checkpoint folder.
    """
    edges = _distinct(links.select(F.col("a").cast("long"), F.col("b").cast("long"))).checkpoint()
    before = None
    while (now := _state(edges)) != before:
        before = now
        edges = _small_star(_large_star(edges)).checkpoint()
    leaves = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return leaves.union(leaves.select("root", "root").distinct())


def _distinct(edges: DataFrame) -> DataFrame:
    """Each link once, larger node first, without loops."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang the larger neighbours of every node on its smallest neighbour (or on the node itself)."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("m"))
    return _distinct(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang every node and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _distinct(moved.union(least))
