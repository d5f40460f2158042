"""Row order without a single partition: ordinals, first and last rows, top-n per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def first_n(df: DataFrame, order_by: Sequence, n: int) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (ascending). Spark plans this as a per-partition
    top-n followed by a merge of at most ``n`` rows per partition, never a full sort."""
    return df.orderBy(*_cols(order_by)).limit(n)


def last_n(df: DataFrame, order_by: str, n: int) -> DataFrame:
    """The last ``n`` rows by ``order_by``, returned in ascending order."""
    return df.orderBy(F.col(order_by).desc()).limit(n).orderBy(order_by)


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    ties: str = "row_number",
    rank_col: str = "rank",
) -> DataFrame:
    """Rank rows within each group and keep ranks up to ``n``.

    ``ties`` picks ``row_number`` (no ties), ``rank`` or ``dense_rank``. Filtering directly on
    the rank lets Spark insert a group limit before the shuffle, so a very large group sends
    only its best ``n`` rows per partition across the network.
    """
    fn = {"row_number": F.row_number, "rank": F.rank, "dense_rank": F.dense_rank}[ties]
    w = Window.partitionBy(*_cols(by)).orderBy(*order_by)
    return df.withColumn(rank_col, fn().over(w)).filter(F.col(rank_col) <= n)


def with_ordinal(
    df: DataFrame,
    order_col: str,
    out: str = "ordinal",
    bucket_width: int = 1 << 20,
    materialize: bool = False,
) -> DataFrame:
    """Number rows 1, 2, 3, ... over the whole table in order of a unique integer column.

    A window without a partition would pull every row into one task. Instead rows are cut
    into ranges of ``bucket_width`` key values; since the key is unique, a range holds at
    most ``bucket_width`` rows. A ``row_number`` within each range is read off one
    shuffle; the range sizes, taken from that same output, form a small table whose
    prefix sums give each range's offset. With ``materialize`` the numbered rows are
    checkpointed first, so an expensive input (such as parsed raw lines) is computed once
    for both uses.
    """
    bucket = "__ord_bucket"
    ranked = df.withColumn(bucket, F.floor(F.col(order_col) / F.lit(bucket_width))).withColumn(
        "__rn", F.row_number().over(Window.partitionBy(bucket).orderBy(order_col))
    )
    if materialize:
        from tabwright.session import shared_dir

        shared_dir(df.sparkSession)
        ranked = ranked.checkpoint(eager=True)
    sizes = ranked.groupBy(bucket).agg(F.max("__rn").alias("__n"))
    offsets = sizes.select(
        bucket,
        F.coalesce(
            F.sum("__n").over(
                Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("__offset"),
    )
    return (
        ranked.join(offsets, bucket)
        .withColumn(out, (F.col("__offset") + F.col("__rn")).cast("bigint"))
        .drop(bucket, "__offset", "__rn")
    )


def ordinal_by_sort(
    df: DataFrame,
    order_by: str,
    out: str = "ordinal",
    checkpoint: bool = True,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number rows 1, 2, 3, ... in order of any sortable column (text included).

    Rows are range-partitioned and sorted within partitions, so partition i holds a
    contiguous run of the order. ``monotonically_increasing_id`` then encodes (partition,
    position); the per-partition counts (one row per partition) give each partition's
    offset. The tagged rows are checkpointed to the shared checkpoint folder so both uses
    see the same assignment even if a task is retried.
    """
    from tabwright.session import shared_dir

    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(parts, F.col(order_by))
        .sortWithinPartitions(order_by)
        .withColumn("__mid", F.monotonically_increasing_id())
    )
    if checkpoint:
        shared_dir(spark)
        tagged = tagged.checkpoint(eager=True)
    part = F.shiftright(F.col("__mid"), 33)
    pos = F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1))
    counts = tagged.groupBy(part.alias("__p")).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__p",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__off"),
    )
    return (
        tagged.withColumn("__p", part)
        .join(offsets, "__p")
        .withColumn(out, (F.col("__off") + pos + 1).cast("bigint"))
        .drop("__p", "__off", "__mid")
    )
