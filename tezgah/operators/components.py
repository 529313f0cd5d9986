"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tezgah.session import stored


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """For every node with a link, the smallest node that it reaches: columns node, component.

    Each round hangs the larger neighbours of every node, then its smaller ones, below the
    smallest neighbour.  Paths shorten by a constant factor a round, so the number of rounds
    grows with the logarithm of the longest chain.  Links with a null end are ignored.
    """
    a, b = F.col(left), F.col(right)
    edges = (
        links.where(a != b)
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct()
    )
    edges, seen = _round_stored(edges)
    while seen[0]:
        before = seen
        edges, seen = _round_stored(_smaller_star(_larger_star(edges)))
        if seen == before:
            break
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select("low", "low").distinct()
    )


def _round_stored(edges: DataFrame) -> tuple[DataFrame, tuple]:
    edges = stored(edges, "components")
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
    return edges, tuple(row)


def _larger_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
        edges.select("low", "high")
    )
    smallest = both.groupBy("node").agg(F.min("other").alias("low"))
    return (
        both.where(F.col("other") > F.col("node"))
        .join(smallest, "node")
        .select(F.col("other").alias("high"), F.least("node", "low").alias("low"))
        .distinct()
    )


def _smaller_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("high").agg(F.min("low").alias("top"))
    moved = edges.join(smallest, "high").where(F.col("low") != F.col("top"))
    return smallest.select("high", F.col("top").alias("low")).union(
        moved.select(F.col("low").alias("high"), F.col("top").alias("low"))
    ).distinct()
