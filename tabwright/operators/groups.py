"""Groups of rows that links connect."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.session import fresh_dir


def _kept(df: DataFrame, folder: str, step: int | str) -> DataFrame:
    path = os.path.join(folder, str(step))
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _merged(links: DataFrame, step: int) -> DataFrame:
    """Each ``node`` with the one it is merged ``into``: the first of itself and its neighbours in the order of ``step``."""

    def place(node: str) -> Column:
        return F.struct(F.xxhash64(F.lit(step), node).alias("at"), F.col(node).alias("node"))

    first = links.groupBy("a").agg(F.min(place("b")).alias("b"))
    return first.select(F.col("a").alias("node"), F.least(place("a"), "b")["node"].alias("into"))


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``group``, the smallest node it is linked to directly or through others.

    ``links`` has columns ``a`` and ``b``; only nodes that occur there are returned, and links with a
    NULL end are ignored. In every round each node is merged into the first of itself and its neighbours,
    and only the links between merged nodes are kept. "First" follows an order shuffled anew each round,
    which merges a fair share of the nodes whatever the links look like: the rounds grow with the logarithm
    of the nodes, and all of them together handle little more than the first. Each round is written to the
    shared folder, so a lost executor costs one round at most. Joins are merges, so no table of nodes passes
    through the driver to be broadcast, however many rounds there are.
    """
    folder = fresh_dir(links.sparkSession, "linked-groups")
    links = links.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = _kept(both.distinct(), folder, 0)
    rounds = [_merged(links, 0)]
    while True:
        ends = rounds[-1].hint("merge")
        links = (
            links.join(ends.select(F.col("node").alias("a"), F.col("into").alias("c")), "a")
            .join(ends.select(F.col("node").alias("b"), F.col("into").alias("d")), "b")
            .where("c <> d")
            .select(F.col("c").alias("a"), F.col("d").alias("b"))
        )
        links = _kept(links.distinct(), folder, len(rounds))
        if links.isEmpty():
            break
        rounds.append(_merged(links, len(rounds)))

    merged = rounds.pop()
    while rounds:
        farther = merged.select(F.col("node").alias("into"), F.col("into").alias("last"))
        merged = rounds.pop().join(farther.hint("merge"), "into", "left").select("node", F.coalesce("last", "into").alias("into"))
    merged = _kept(merged, folder, "merged")
    names = merged.groupBy("into").agg(F.min("node").alias("group"))
    return merged.join(names.hint("merge"), "into").select("node", "group")
