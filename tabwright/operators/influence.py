"""How central the members of overlapping groups are."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.session import fresh_dir


class _Folder:
    """Tables of one run in the shared folder."""

    def __init__(self, spark, job: str):
        self.path, self.tables = fresh_dir(spark, job), 0

    def keep(self, df: DataFrame) -> DataFrame:
        self.tables += 1
        path = os.path.join(self.path, str(self.tables))
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)


def influence(members: DataFrame, links: DataFrame, damping: float = 0.85, precision: float = 1e-7) -> DataFrame:
    """``member`` and ``influence`` for every row of ``members``.

    Everyone has an equal base share, and passes ``damping`` of the own influence on to others, to each by
    the number of groups shared; members without company pass it to all alike. ``links`` holds the
    distinct pairs of ``member`` and ``group``. The relative error is at most ``precision``.

    Shared groups weigh the same both ways, so the influences solve a symmetric system, and conjugate
    gradients reach them in a few dozen rounds at most. What a group hands round is summed once and shared
    out, so a group of n members costs n rows a round, not its pairs. A round is one table in
    the shared folder; only sums reach the driver.
    """
    folder = _Folder(members.sparkSession, "influence")
    sizes = links.groupBy("group").agg((F.count(F.lit(1)) - 1).alias("others"))
    company = links.join(sizes, "group").groupBy("member").agg(
        F.sum("others").cast("double").alias("weight"), F.count(F.lit(1)).alias("groups")
    )
    links = folder.keep(links.select("member", "group"))
    nodes = folder.keep(members.select("member").join(company.where("weight > 0"), "member", "left"))
    n, alone = nodes.agg(F.count(F.lit(1)), F.count_if(F.col("weight").isNull())).first()
    if not n:
        return nodes.select("member", F.lit(0.0).alias("influence"))
    base = (1 - damping) / n
    base += damping / n * alone * base / (1 - damping * alone / n)

    # found: influence by weight; left: what is missing from the base share; step: the next direction
    state = nodes.where("weight > 0").select(
        "*", F.lit(0.0).alias("found"), F.lit(base).alias("left"), (F.lit(base) / F.col("weight")).alias("step")
    )
    while True:
        shared = links.join(state.select("member", "step"), "member").groupBy("group").agg(F.sum("step").alias("total"))
        near = links.join(shared, "group").groupBy("member").agg(F.sum("total").alias("near"))
        given = F.col("weight") * F.col("step") - damping * (F.col("near") - F.col("groups") * F.col("step"))
        state = folder.keep(state.join(near, "member").withColumn("given", given).drop("near"))
        sums = state.agg(
            F.max(F.abs("left")).alias("worst"),
            F.sum(F.expr("left * left / weight")).alias("before"),
            F.sum(F.expr("left * given / weight")).alias("both"),
            F.sum(F.expr("given * given / weight")).alias("square"),
            F.sum(F.expr("step * given")).alias("bend"),
        ).first()
        if sums.worst is None or sums.worst <= precision * base:
            break
        length = sums.before / sums.bend
        after = sums.before - 2 * length * sums.both + length * length * sums.square
        rest = F.col("left") - length * F.col("given")
        state = state.select(
            "member",
            "weight",
            "groups",
            (F.col("found") + length * F.col("step")).alias("found"),
            rest.alias("left"),
            (rest / F.col("weight") + max(after, 0.0) / sums.before * F.col("step")).alias("step"),
        )
    found = state.select("member", (F.col("found") * F.col("weight")).alias("influence"))
    return nodes.select("member").join(found, "member", "left").fillna(base, ["influence"])


def company(links: DataFrame, large: int = 1000) -> DataFrame:
    """``member`` and ``others``, with how many others each shares a group; none for those who share none.

    ``links`` holds distinct pairs of ``member`` (a whole number) and ``group``. Members of groups of up to
    ``large`` are paired. Larger groups, of which there are few, are kept as bitmaps of their members,
    which are united for each member, and pairs that also meet in one of them are not counted again.
    """
    folder = _Folder(links.sparkSession, "company")
    sizes = links.groupBy("group").agg(F.count(F.lit(1)).alias("size"))
    sized = folder.keep(links.join(sizes.where("size > 1"), "group"))
    other = lambda rows: rows.select(F.col("member").alias("other"), "group")
    small, big = sized.where(F.col("size") <= large).drop("size"), sized.where(F.col("size") > large).drop("size")
    pairs = small.join(other(small), "group").where("member <> other").select("member", "other").distinct()
    met = pairs.join(big, "member").join(other(big), ["other", "group"]).select("member", "other").distinct()
    apart = pairs.join(met, ["member", "other"], "left_anti").groupBy("member").agg(F.count(F.lit(1)).alias("others"))
    bits = big.groupBy("group", F.bitmap_bucket_number("member").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("member")).alias("bits")
    )
    united = big.join(bits, "group").groupBy("member", "bucket").agg(F.bitmap_count(F.bitmap_or_agg("bits")).alias("n"))
    together = united.groupBy("member").agg((F.sum("n") - 1).alias("others"))
    return apart.unionByName(together).groupBy("member").agg(F.sum("others").alias("others"))
