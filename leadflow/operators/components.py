"""Connected components of a graph held as a table of edges.

Each round runs a *large-star* step (every node hands its larger neighbours to
the smallest node next to it) and a *small-star* step (every node hands its
smaller neighbours to the smallest of them). Both keep the components as they
are and roughly halve the distance of every node from the smallest node of its
component, so a chain of n nodes needs a number of rounds that grows with the
logarithm of n. There is no limit on the rounds: the loop ends when a round
changes nothing, at which point every component is a star around its smallest
node.

A node with very many neighbours costs one partial row per task in the grouped
minimum. The minima are checkpointed before they are joined back, so the join
has a plain shuffle on both sides and adaptive execution can split the hot
node's rows. Every step is checkpointed into the cluster's shared checkpoint
folder, so a lost executor costs one step, not the chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    near = _both_ways(edges)
    centre = near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("centre")).checkpoint()
    return (
        near.filter(F.col("b") > F.col("a"))
        .join(centre, "a")
        .select(F.col("b").alias("a"), F.col("centre").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` point from the larger to the smaller node, and so does the result."""
    centre = edges.groupBy("a").agg(F.min("b").alias("centre")).checkpoint()
    moved = (
        edges.join(centre, "a")
        .filter(F.col("b") != F.col("centre"))
        .select(F.col("b").alias("a"), F.col("centre").alias("b"))
    )
    return moved.unionAll(centre.select("a", F.col("centre").alias("b"))).distinct()


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, component) for every node of ``edges``; component is the smallest
    node that can be reached, the node itself included.

    ``edges`` has one row per link in columns ``left`` and ``right`` of one
    sortable type. Direction and repeats do not matter, links with a NULL end
    are ignored, and a link of a node to itself only makes the node appear.
    """
    a, b = F.col(left), F.col(right)
    links = edges.filter(a.isNotNull() & b.isNotNull())
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint()
    alone = links.filter(F.col("a") == F.col("b")).select("a")
    stars = links.filter(F.col("a") != F.col("b"))
    mark = F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a")))
    before = stars.select(mark).first()
    while True:
        stars = _small_star(_large_star(stars)).checkpoint()
        after = stars.select(mark).first()
        if after == before:
            break
        before = after
    members = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centres = stars.select(F.col("b").alias("node"), F.col("b").alias("component"))
    selves = alone.join(stars, "a", "left_anti").join(
        stars.select(F.col("b").alias("a")), "a", "left_anti"
    ).select(F.col("a").alias("node"), F.col("a").alias("component"))
    return members.unionAll(centres.distinct()).unionAll(selves)
