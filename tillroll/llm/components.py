"""Connected components of a graph that no single machine has to hold.

Alternates two steps on the edges until they stay the same: every node's larger
neighbours, then its smaller ones, are linked to its smallest neighbour. Each
component ends as a star around its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import stored


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def _smallest(edges: DataFrame) -> DataFrame:
    return stored(edges.groupBy("node").agg(F.min("root").alias("least")), "smallest-neighbours")


def _link_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = _smallest(both).select("node", F.least("node", "least").alias("least"))
    return (
        both.join(least, "node")
        .where(F.col("root") > F.col("node"))
        .select(F.col("root").alias("node"), F.col("least").alias("root"))
    )


def _link_smaller(edges: DataFrame) -> DataFrame:
    least = _smallest(edges)
    others = (
        edges.join(least, "node")
        .where(F.col("root") > F.col("least"))
        .select(F.col("root").alias("node"), F.col("least").alias("root"))
    )
    return others.unionByName(least.withColumnRenamed("least", "root"))


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (node, root) but the smallest of each component.

    ``root`` is the smallest node that can be reached. Edges from a node to itself
    and repeated edges change nothing; no edge gives no row.
    """
    low, high = F.least("node", "root"), F.greatest("node", "root")
    edges = edges.where(F.col("node") != F.col("root")).select(high.alias("node"), low.alias("root"))
    edges = stored(edges.distinct(), "component-edges")
    before = None
    while (now := _state(edges)) != before:
        before = now
        larger = stored(_link_larger(edges).distinct(), "component-edges")
        edges = stored(_link_smaller(larger).distinct(), "component-edges")
    return edges
