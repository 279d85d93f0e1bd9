"""Connected components of an undirected edge list of any size.

Edges are rewired in alternating steps: every node hands its larger
neighbours to its smallest neighbour (large star), then its smaller ones
(small star). Each step keeps the components as they are and shortens paths,
so the number of rounds grows with the logarithm of the longest path, and
the loop ends only when a round changes nothing. Minima are combined before
the shuffle and spread before they are joined, so that adaptive execution can
split the partition of a node with very many edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from socialframe.operators.joins import spread
from socialframe.session import SavedTable


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("dst"), F.col("src")))
    low = spread(both.groupBy("src").agg(F.least(F.col("src"), F.min("dst")).alias("low")))
    return (both.where("dst > src").join(low, "src")
            .select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    low = spread(edges.groupBy("src").agg(F.min("dst").alias("low")))
    moved = (edges.join(low, "src").where("dst <> low")
             .select(F.col("dst").alias("src"), F.col("low").alias("dst")))
    return moved.union(low.select("src", F.col("low").alias("dst"))).distinct()


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first())


def component_of_nodes(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Return ``(node, component)`` for every node that has an edge to another
    node; ``component`` is the smallest node reachable from it.

    Edges may repeat and point either way. Self-loops and edges with a null
    end are ignored, so nodes without a real edge do not appear.
    """
    start = (edges.select(F.greatest(left, right).alias("src"), F.least(left, right).alias("dst"))
             .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
             .distinct())
    current = SavedTable(start, "components")
    before = _signature(current.df)
    while before[0]:
        stars = SavedTable(_large_star(current.df), "components")
        current.remove()
        current = SavedTable(_small_star(stars.df), "components")
        stars.remove()
        after = _signature(current.df)
        if after == before:
            break
        before = after
    return current.df.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(
        current.df.select("dst", "dst").distinct())
