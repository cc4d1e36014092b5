"""Connected components of a graph given as a table of links.

Rounds of two steps reshape the links until every component is a star around
its smallest node: each node's larger neighbours are linked to its smallest
neighbour, then its smaller neighbours are. The number of rounds grows with the
logarithm of the longest chain, each round is a few joins, and only a count and
a checksum of the links reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, as (larger node, smaller node)."""
    return (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _link_larger(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _link_smaller(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    around = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return around.union(smallest.select("a", F.col("m").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``; the component is its smallest node.

    ``links`` has two columns of one orderable type. Links of a node to itself
    and links with a null end are ignored; repeated links are harmless.
    """
    first, second = links.columns[:2]
    edges = _ordered(links.select(F.col(first).alias("a"), F.col(second).alias("b"))).checkpoint()
    state = None
    while True:
        seen = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(seen) == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = tuple(seen)
        edges = _ordered(_link_smaller(_ordered(_link_larger(edges)))).checkpoint()
