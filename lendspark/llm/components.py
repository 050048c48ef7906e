"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.llm._support import stage


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Return ``(node, component)`` for every node of ``links(a, b)``; component is its smallest node.

    Alternates the large-star and small-star steps: each node's neighbours are
    hung under the smallest node seen near it, until nothing changes.  Every
    step is a partially aggregated minimum and a join, so a node with very
    many neighbours is never gathered in one place.  Each round is written to
    the shared folder.  Links of a node with itself and nulls are ignored; an
    empty table gives an empty result.

    Raises ``RuntimeError`` if ``max_rounds`` do not suffice (the number of
    rounds grows with the logarithm of the longest chain).
    """
    edges = stage(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links"
    )
    before = _signature(edges)
    for _ in range(max_rounds):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a > b").distinct()
        nearest = large.groupBy("a").agg(F.min("b").alias("m"))
        hung = large.join(nearest, "a")
        small = hung.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            nearest.select("a", F.col("m").alias("b"))
        )
        edges = stage(small.where("a > b").distinct(), "links")
        after = _signature(edges)
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = after
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")


def _signature(edges: DataFrame) -> tuple:
    row = edges.agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")
    ).first()
    return row["n"], row["h"]
