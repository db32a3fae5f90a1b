"""Values of whole groups on each of their rows, and connected components, also for groups that hold much of a table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.session import stored

#: Parts that the rows of one group are dealt to.
PARTS = 1024


def with_group_value(rows: DataFrame, key: str, spread_by: str, name: str, of_part: Column, whole: Callable[[str], Column]) -> DataFrame:
    """`rows` with a column `name`: an aggregate over all rows with the same `key`.

    `of_part` aggregates the rows of a part of a group, and `whole` (such as `F.sum`) the values of its parts. Rows are
    dealt to parts by `spread_by`, so no task gets all rows of a large group. Rows with a null in either column are dropped.
    """
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(PARTS)))
    parts = rows.groupBy(key, "_part").agg(of_part.alias(name))
    parts = parts.withColumn(name, whole(name).over(Window.partitionBy(key)))
    return rows.join(parts, [key, "_part"]).drop("_part").where(F.col(spread_by).isNotNull())


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node of its component.

    `links` has columns `a` and `b` of one orderable type; direction, repeats and self links do not matter, and links
    with a null end are ignored. Returns (node, component) for every node but the smallest of each component.

    Alternates the two star contractions of Kiveris et al. ("Connected Components in MapReduce and Beyond"), which
    move links towards the smallest neighbour. Rounds grow with the logarithm of the component size, and the links of
    a node with very many are spread over tasks.
    """
    edges = links.select("a", "b").where("a <> b")
    before = None
    while True:
        edges = stored(_small_star(_large_star(edges)), "component-links")
        now = edges.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now


def _with_least(edges: DataFrame) -> DataFrame:
    """`edges` with `least`, the smallest neighbour `b` of each node `a`."""
    return with_group_value(edges, "a", "b", "least", F.min("b"), F.min)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = _with_least(edges.union(edges.select("b", "a")))
    return both.where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; expects a > b."""
    ends = _with_least(edges).select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return ends.where("a <> b").distinct()
