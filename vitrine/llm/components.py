"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import discard, stored


def _distinct(df: DataFrame) -> DataFrame:
    return df.filter("a != b").distinct()


def _least_of(edges: DataFrame) -> DataFrame:
    """The least b of each a.

    Stored before it is joined: the join then shuffles both of its sides by itself, and a
    node with very many edges can be split over tasks.
    """
    return stored(edges.groupBy("a").agg(F.min("b").alias("least")), "least-neighbours")


def components(links: DataFrame) -> DataFrame:
    """Nodes of undirected ``links`` (a, b), each with the least node it can reach.

    Works by alternating star contractions: every node hands its larger
    neighbours, then its smaller ones, to the least node it knows, until all
    edges point at the root. A node without links is in no row. The result is a
    stored table (node, root); the tables of each pass go when the next is written.
    """
    edges = stored(_distinct(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))), "links")
    mark = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == mark:
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            named = edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
            return stored(named, "components", instead_of=edges)
        mark = state
        both = edges.union(edges.select("b", "a"))
        least = _least_of(both)
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        down = stored(_distinct(large), "links", instead_of=edges)
        discard(least)
        least = _least_of(down)
        near = down.join(least, "a")
        small = near.select(F.col("b").alias("a"), F.col("least").alias("b")).union(near.select("a", "least"))
        edges = stored(_distinct(small), "links", instead_of=down)
        discard(least)
