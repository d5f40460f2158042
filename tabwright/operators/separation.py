"""How far members of groups are from one of them, by shared groups."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.session import fresh_dir


def degrees_from(start: DataFrame, memberships: DataFrame, member: str, group: str) -> DataFrame:
    """``member`` and ``degree``, the fewest shared groups in a chain from the members of
    ``start``, for every member that a chain reaches.

    Each round goes from the members found last to their groups and on to those groups' members,
    so a group of n members costs n rows, not its pairs. Rounds are stored one partition each; as
    many run as the farthest member is away, and only their row counts reach the driver.
    """
    spark = start.sparkSession
    path = fresh_dir(spark, "degrees")
    links = memberships.select(member, group).dropna().distinct()
    links_path = os.path.join(path, "links")
    links.write.parquet(links_path)
    links = spark.read.schema(links.schema).parquet(links_path)
    reached_path = os.path.join(path, "reached")
    newest, degree = start.select(member).distinct(), 0
    schema = newest.withColumn("degree", F.lit(0)).schema
    while True:
        newest.write.parquet(os.path.join(reached_path, f"degree={degree}"))
        reached = spark.read.schema(schema).parquet(reached_path)
        last = reached.where(F.col("degree") == degree).select(member)
        if last.isEmpty():
            return reached
        groups = links.join(last, member, "left_semi").select(group).distinct()
        newest = links.join(groups, group, "left_semi").select(member).distinct().join(reached, member, "left_anti")
        degree += 1
