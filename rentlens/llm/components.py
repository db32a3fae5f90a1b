"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node of its component.

    `links` has columns `a` and `b` of one orderable type; direction, repeats and self
    links do not matter, and links with a null end are ignored. Returns (node, component)
    for every node but the smallest of each component. Alternates the two star
    contractions of Kiveris et al. ("Connected Components in MapReduce and Beyond"): each
    round moves links towards the smallest neighbour, so no node's neighbours are ever
    gathered in one place and rounds grow with the logarithm of the component size.
    """
    edges = links.select("a", "b").where("a <> b")
    before = None
    while True:
        edges = stored(_small_star(_large_star(edges)), "component-links")
        now = edges.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; expects a > b."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()
