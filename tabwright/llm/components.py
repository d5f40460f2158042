"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm.common import written


def _nearest(links: DataFrame) -> DataFrame:
    """Each node with its smallest neighbour."""
    return links.groupBy("a").agg(F.min("b").alias("least"))


def components(links: DataFrame) -> DataFrame:
    """One row (``node``, ``root``) for each node of ``links`` (columns ``a`` and ``b``), where
    ``root`` is the smallest node reachable from it.

    Alternates two steps until nothing changes: every node hands its larger neighbours to its
    smallest one, then its smaller neighbours. The links never outnumber those given, and the
    rounds grow with the logarithm of the longest path. Each round is written to the shared
    folder.
    """
    current = written(links.where("a <> b").select("a", "b").distinct(), "links")
    before = None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (
            both.join(_nearest(both), "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("least", "a").alias("b"))
            .distinct()
        )
        large = written(large, "links")
        least = _nearest(large)
        small = (
            large.join(least, "a")
            .where("b <> least")
            .select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(least.withColumnRenamed("least", "b"))
            .distinct()
        )
        current = written(small, "links")
        state = current.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if state == before:
            break
        before = state
    nodes = current.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.unionByName(nodes.select(F.col("root").alias("node"), "root").distinct())
