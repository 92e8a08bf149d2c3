"""Connected components of a graph of links, for groups of near duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..session import checkpoint_dir


def _fingerprint(edges: DataFrame) -> tuple:
    """Changes whenever the set of (distinct) edges changes."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def component_roots(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a``, ``b``).

    Alternates two steps until nothing changes: every node points its larger
    neighbours, then its smaller ones, at the smallest neighbour.  Each step
    is a grouped minimum and a join, so no task holds all links of a node.
    Edges are checkpointed after each round.
    """
    checkpoint_dir(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = edges.distinct().checkpoint()
    before = _fingerprint(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("root"))
        pointed = edges.join(least, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = pointed.union(least).distinct().checkpoint()
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(edges.select("b", "b")).distinct()
