"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.tables import FEW_ROWS, stored


def _mark(edges: DataFrame) -> tuple:
    """Number of edges and a checksum that doesn't depend on their order."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of the edges ``a``, ``b`` with the smallest node it can reach.

    Returns ``node`` and ``component`` for all nodes but the smallest of each
    component. Nodes point to ever smaller neighbours until all of a component
    points to its smallest node: each round first links every larger neighbour of
    a node to the smallest one, then every smaller. No task gathers the neighbours
    of a node; only their minimum is computed. Null ends and loops are ignored. Few edges
    are worked on in one partition, without a shuffle.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    mark = _mark(edges)
    while True:
        parts = (lambda df: df.coalesce(1)) if mark[0] <= FEW_ROWS else (lambda df: df)
        both = parts(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        larger = parts(stored(larger, "components"))
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(parts(smaller.unionByName(least.withColumnRenamed("m", "b"))).distinct(), "components")
        before, mark = mark, _mark(edges)
        if mark == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
